"""Feature jobs: seeded record splits, the state encoder, min-max ranges, scaled features,
supervised frames and the model input tables of training and scoring.

Encoders and scalers are fitted on training-split rows only and reused unchanged for
validation and scoring rows."""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.functions.series import WEATHER_VARIABLES, variable_values
from fieldcast.operators import frames as FR
from fieldcast.operators.metrics import regression_metrics
from fieldcast.operators.panel import broadcast_if_small
from fieldcast.operators.positions import global_positions, shuffled_positions, split_by_count
from fieldcast.operators.scaling import apply_label_codes, fit_extremes, fit_label_codes, ranges_dict, scale, unscale
from fieldcast.plans import sql_parts as P
from fieldcast.plans.common import traits_current, weather_valid, yields_current
from fieldcast.plans.tables import (_TRAIN_DAILY_SQL, TRAINING_COLUMNS, _daily_with_attributes, labelled_records,
                                    scoring_records)
from fieldcast.session import write_table
from fieldcast.sources.tables import read_table
from fieldcast.sources.weather import daily_rows

W = WEATHER_VARIABLES
# Seed of the record shuffle and the share of shuffled records that train.
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
# Records of the unshuffled record-level split that train.
COUNT_SPLIT_TRAIN = 30_000
# Inputs of the daily yield model, in order, and its label.
MODEL_FEATURES = ["arh", "max_sur", "min_sur", "day", "maturity_group", "state_code", "year", "cluster"]
LABEL = "yield_value"
SCALED = [*MODEL_FEATURES, LABEL]


def fraction_cut(total: int, fraction: float) -> int:
    """``floor(fraction * total)`` in exact arithmetic."""
    return math.floor(Fraction(str(fraction)) * total)


# ---------------------------------------------------------------- splits

def record_shuffle_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded permutation of valid training records: MD5 shuffle key and dense position."""
    pos, _ = shuffled_positions(weather_valid(spark, data_dir).select("record_id"), seed=SPLIT_SEED)
    return pos.select("record_id", "shuffle_key", "position")


def record_split(spark: SparkSession, data_dir: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Whole training records tagged ``train`` (first share in shuffle order) or ``validation``."""
    pos, total = shuffled_positions(weather_valid(spark, data_dir).select("record_id", "n_days"), seed=SPLIT_SEED)
    cut = fraction_cut(total, fraction)
    split = F.when(F.col("position") < F.lit(cut), F.lit("train")).otherwise(F.lit("validation"))
    return pos.select("record_id", "position", split.alias("split"), "n_days")


def count_split(spark: SparkSession, data_dir: str, n_train: int = COUNT_SPLIT_TRAIN) -> DataFrame:
    """Unshuffled split of training trait records: the first ``n_train`` by record id train."""
    recs = read_table(spark, data_dir, "traits_train").select("record_id").distinct()
    pos, _ = global_positions(recs, ["record_id"])
    return split_by_count(pos, n_train).select("record_id", "position", "split")


_SPLIT_CTE = (
    "rs AS (SELECT record_id, n_days, md5('42:' || CAST(record_id AS VARCHAR)) AS shuffle_key, "
    "row_number() OVER (ORDER BY md5('42:' || CAST(record_id AS VARCHAR)), record_id) - 1 AS position, "
    "count(*) OVER () AS total FROM w_valid), rsplit AS (SELECT record_id, n_days, shuffle_key, position, "
    "CASE WHEN position < floor(0.8 * total) THEN 'train' ELSE 'validation' END AS split FROM rs)")

RECORD_SHUFFLE_ORDER_SQL = (f"WITH {P.weather_valid_cte()}, {_SPLIT_CTE} "
                            f"SELECT record_id, shuffle_key, position FROM rsplit")
RECORD_SPLIT_SQL = f"WITH {P.weather_valid_cte()}, {_SPLIT_CTE} SELECT record_id, position, split, n_days FROM rsplit"
COUNT_SPLIT_SQL = (
    "WITH r AS (SELECT DISTINCT record_id FROM traits_train) SELECT record_id, "
    "row_number() OVER (ORDER BY record_id) - 1 AS position, CASE WHEN row_number() OVER (ORDER BY record_id) "
    "<= 30000 THEN 'train' ELSE 'validation' END AS split FROM r")


# ---------------------------------------------------------------- fitted features

# The weather among the model features, and its places in a day of a series.
_MODEL_WEATHER = {c: W.index(c) for c in MODEL_FEATURES if c in W}


class DailyFeatures:
    """The daily model's features over one folder of raw tables.

    Everything is worked out on records with their whole series: ranges come from each series'
    extremes, and a day's features from the element before it, so daily rows appear only in the
    result. Intermediate tables are written once under the session's shared folder. The encoder
    and ranges are fitted on training-split records, unless those of a saved model are given."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None = None,
                 state_codes: DataFrame | None = None, range_values: dict | None = None):
        self.spark, self.data_dir, self.output_dir = spark, data_dir, output_dir
        if state_codes is not None:
            self.state_codes, self.range_values = state_codes, range_values

    @cached_property
    def split(self) -> DataFrame:
        return write_table(record_split(self.spark, self.data_dir), "record_split", self.output_dir)

    @property
    def training(self) -> DataFrame:
        """The labelled daily training table with each record's ``split`` and shuffle ``position``."""
        recs = labelled_records(self.spark, self.data_dir).join(
            self.split.select("record_id", "split", "position"), "record_id")
        attrs = ["maturity_group", "state", "year", "cluster", "yield_value", "split", "position"]
        return _daily_with_attributes(recs, attrs).select(*TRAINING_COLUMNS, "split", "position")

    def train_records(self) -> DataFrame:
        return self.split.where(F.col("split") == "train").select("record_id")

    @cached_property
    def state_codes(self) -> DataFrame:
        traits = traits_current(self.spark, self.data_dir).select("record_id", "state")
        train = traits.join(self.train_records(), "record_id")
        return write_table(fit_label_codes(train, "state"), "state_codes", self.output_dir)

    def with_state_code(self, df: DataFrame) -> DataFrame:
        return apply_label_codes(df, "state", self.state_codes, "state_code")

    @cached_property
    def records(self) -> DataFrame:
        """Training records with their split, label and model features; ``series`` holds the
        model's weather variables alone."""
        recs = labelled_records(self.spark, self.data_dir).join(
            self.split.select("record_id", "split", "position"), "record_id")
        return write_table(self.encoded(recs, ["split", "position", LABEL]), "model_records", self.output_dir)

    def encoded(self, recs: DataFrame, keep=()) -> DataFrame:
        """Records with a whole weather series and traits, reduced to the model's inputs."""
        series = F.transform("series", lambda day: F.array(*[F.get(day, i) for i in _MODEL_WEATHER.values()]))
        return self.with_state_code(recs).select(
            "record_id", *keep, series.alias("series"), *[c for c in MODEL_FEATURES if c != "day" and c not in _MODEL_WEATHER])

    @cached_property
    def ranges(self) -> DataFrame:
        train = self.records.where(F.col("split") == "train")
        extremes = {}
        for c in SCALED:
            if c == "day":
                extremes[c] = F.lit(1), F.size("series")
            elif c in _MODEL_WEATHER:
                values = variable_values("series", list(_MODEL_WEATHER).index(c))
                extremes[c] = F.array_min(values), F.array_max(values)
            else:
                extremes[c] = F.col(c), F.col(c)
        return write_table(fit_extremes(train, extremes), "feature_ranges", self.output_dir)

    @cached_property
    def range_values(self) -> dict:
        return ranges_dict(self.ranges)

    def _scaled_days(self, recs: DataFrame, keep, days) -> DataFrame:
        """Records exploded to ``days`` of their series (an array of days), with the 1-based day
        number as ``_day`` and ``<feature>_scaled`` for each model feature."""
        static = [c for c in MODEL_FEATURES if c != "day" and c not in _MODEL_WEATHER]
        r = self.range_values
        rows = recs.select("record_id", *keep, *[scale(c, *r[c]).alias(f"{c}_scaled") for c in static],
                           F.posexplode(days).alias("_pos", "_values"))
        rows = rows.withColumn("_day", (F.col("_pos") + 1).cast("int"))
        weather = [scale(F.get("_values", F.lit(i)), *r[c]).alias(f"{c}_scaled") for i, c in enumerate(_MODEL_WEATHER)]
        return rows.select("*", *weather, scale("_day", *r["day"]).alias("day_scaled"))

    @property
    def scaled_training(self) -> DataFrame:
        """Every daily training row's features and label, scaled."""
        rows = self._scaled_days(self.records, [LABEL], F.col("series"))
        label = scale(LABEL, *self.range_values[LABEL]).alias(f"{LABEL}_scaled")
        return rows.select("record_id", F.col("_day").alias("day"), *[f"{c}_scaled" for c in MODEL_FEATURES], label)

    def previous_day_features(self, recs: DataFrame, keep=()) -> DataFrame:
        """Rows of day ``d >= 2`` with ``features``, the scaled features of day ``d - 1`` of the
        same record as floats; rows with a null feature are dropped."""
        rows = self._scaled_days(recs, keep, F.slice("series", F.lit(1), F.size("series") - 1))
        values = [F.col(f"{c}_scaled") for c in MODEL_FEATURES]
        complete = F.greatest(*[v.isNull() for v in values]) == F.lit(False)
        return rows.where(complete).select("record_id", (F.col("_day") + 1).alias("day"), *keep,
                                           F.array(*[v.cast("float") for v in values]).alias("features"))

    def labelled(self, recs: DataFrame) -> DataFrame:
        """Records with a yield, and that scaled as ``label``."""
        return recs.where(F.col(LABEL).isNotNull()).withColumn("label", scale(LABEL, *self.range_values[LABEL]).cast("float"))

    @cached_property
    def model_rows(self) -> DataFrame:
        """The written model input, with each row's shuffle position for batch order."""
        rows = self.previous_day_features(self.labelled(self.records), ["split", "position", "label"])
        return write_table(rows.select("record_id", "day", "split", "position", "features", "label"), "model_input", self.output_dir)

    @property
    def model_input(self) -> DataFrame:
        return self.model_rows.select("record_id", "day", "split", "features", "label")

    def window_rows(self, days: int) -> DataFrame:
        """The written input of a model that reads the ``days`` days before the predicted one:
        ``features`` has one array of scaled features for each of them, none null."""
        r = self.range_values
        static = {c: scale(c, *r[c]).cast("float") for c in MODEL_FEATURES if c != "day" and c not in _MODEL_WEATHER}
        weather = {c: i for i, c in enumerate(_MODEL_WEATHER)}

        def vector(day, pos):
            cells = {"day": scale(pos + 1, *r["day"]), **{c: scale(F.get(day, F.lit(i)), *r[c]) for c, i in weather.items()}}
            return F.array(*[static[c] if c in static else cells[c].cast("float") for c in MODEL_FEATURES])

        recs = self.labelled(self.records).select("record_id", "split", "position", "label", F.transform("series", vector).alias("_days"))
        starts = F.when(F.size("_days") > days, F.sequence(F.lit(1), F.size("_days") - days)).otherwise(F.array().cast("array<int>"))
        rows = recs.select("record_id", "split", "position", "label", "_days", F.explode(starts).alias("_start"))
        rows = rows.select("record_id", (F.col("_start") + days).alias("day"), "split", "position",
                           F.slice("_days", F.col("_start"), F.lit(days)).alias("features"), "label")
        return write_table(rows.where(F.forall("features", lambda v: F.forall(v, lambda x: x.isNotNull()))), "window_model_input",
                           self.output_dir)

    @cached_property
    def scoring_input(self) -> DataFrame:
        rows = self.previous_day_features(self.encoded(scoring_records(self.spark, self.data_dir)))
        return write_table(rows, "scoring_input", self.output_dir)


def state_label_codes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """State encoder fitted on training-split records, saved as a table for scoring."""
    return DailyFeatures(spark, data_dir, output_dir).state_codes


def feature_scaler_ranges(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Min-max ranges of the model features and yield over training-split daily rows, saved
    as a table for scoring and unscaling."""
    return DailyFeatures(spark, data_dir, output_dir).ranges


def minmax_scaled_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every daily training row's model features and yield scaled to the training-split range."""
    return DailyFeatures(spark, data_dir, output_dir).scaled_training


def model_input_frame(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily model's input table: previous-day scaled features, scaled label and split."""
    return DailyFeatures(spark, data_dir, output_dir).model_input


def scoring_input_frame(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Model input of test records, encoded and scaled with the training fit."""
    return DailyFeatures(spark, data_dir, output_dir).scoring_input


def minmax_inverse_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split record's yield scaled with the fitted yield range and mapped back."""
    feats = DailyFeatures(spark, data_dir)
    lo, hi = feats.range_values[LABEL]
    recs = feats.split.select("record_id").join(yields_current(spark, data_dir), "record_id")
    recs = recs.where(F.col(LABEL).isNotNull())
    scaled = recs.select("record_id", LABEL, scale(LABEL, lo, hi).alias("yield_scaled"))
    return scaled.select("*", unscale("yield_scaled", lo, hi).alias("yield_restored"))


def baseline_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics of the state-mean predictor: each validation record is predicted by
    the mean yield of training records of its state, or of all training records."""
    split = record_split(spark, data_dir).select("record_id", "split")
    recs = split.join(yields_current(spark, data_dir).where(F.col(LABEL).isNotNull()), "record_id")
    recs = recs.join(traits_current(spark, data_dir).select("record_id", "state"), "record_id", "left")
    train = recs.where(F.col("split") == "train")
    state_means = train.where(F.col("state").isNotNull()).groupBy("state").agg(F.avg(LABEL).alias("_state_mean"))
    overall = train.agg(F.avg(LABEL).alias("_all_mean")).first()["_all_mean"]
    valid = recs.where(F.col("split") == "validation").join(broadcast_if_small(state_means), "state", "left")
    pred = F.coalesce(F.col("_state_mean"), F.lit(overall).cast("double"))
    return regression_metrics(valid.withColumn("prediction", pred), LABEL, "prediction")


# ---------------------------------------------------------------- reference SQL of the fitted features

_FIT_CTE = (
    f"{_TRAIN_DAILY_SQL}, {_SPLIT_CTE}, "
    f"codes AS (SELECT state, CAST(row_number() OVER (ORDER BY state) - 1 AS INTEGER) AS code, n_records FROM "
    f"(SELECT t.state, count(*) AS n_records FROM rsplit r JOIN t_typed t USING (record_id) "
    f"WHERE r.split = 'train' AND t.state IS NOT NULL GROUP BY t.state)), "
    f"tdc AS (SELECT td.*, CASE WHEN td.state IS NULL THEN NULL ELSE coalesce(c.code, (SELECT count(*) FROM codes)) "
    f"END AS state_code, r.split FROM td LEFT JOIN codes c USING (state) LEFT JOIN rsplit r USING (record_id)), "
    f"rg AS (SELECT {', '.join(f'min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}' for c in SCALED)} "
    f"FROM tdc WHERE split = 'train')")


def _scaled_sql(c: str) -> str:
    return (f"CASE WHEN rg.hi_{c} = rg.lo_{c} THEN (CASE WHEN {c} IS NULL THEN NULL ELSE 0.0 END) "
            f"ELSE ({c} - rg.lo_{c}) / (rg.hi_{c} - rg.lo_{c}) END")


STATE_LABEL_CODES_SQL = f"WITH {_FIT_CTE} SELECT state, code, n_records FROM codes"
FEATURE_SCALER_RANGES_SQL = f"WITH {_FIT_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, lo_{c} AS min_value, hi_{c} AS max_value FROM rg"
    for i, c in enumerate(SCALED))
MINMAX_SCALED_FEATURES_SQL = (
    f"WITH {_FIT_CTE} SELECT record_id, day, "
    + ", ".join(f"{_scaled_sql(c)} AS {c}_scaled" for c in SCALED) + " FROM tdc, rg")
MODEL_INPUT_FRAME_SQL = (
    f"WITH {_FIT_CTE}, sc AS (SELECT record_id, day, split, "
    + ", ".join(f"{_scaled_sql(c)} AS {c}_s" for c in SCALED) + " FROM tdc, rg), "
    f"fr AS (SELECT record_id, day, split, CAST(yield_value_s AS FLOAT) AS label, "
    + ", ".join(f"lag({c}_s) OVER (PARTITION BY record_id ORDER BY day) AS p_{c}" for c in MODEL_FEATURES)
    + " FROM sc) SELECT record_id, day, split, [" + ", ".join(f"CAST(p_{c} AS FLOAT)" for c in MODEL_FEATURES)
    + "] AS features, label FROM fr WHERE label IS NOT NULL AND "
    + " AND ".join(f"p_{c} IS NOT NULL" for c in MODEL_FEATURES))
SCORING_INPUT_FRAME_SQL = (
    f"WITH {_FIT_CTE}, {P.weather_valid_cte('weather_test', 'v2')}, "
    f"{P.daily_cte('v2', 'd2')}, {P.traits_cte('traits_test', 't2')}, "
    f"sd AS (SELECT d.*, t.maturity_group, t.year, g.cluster, CASE WHEN t.state IS NULL THEN NULL ELSE "
    f"coalesce(c.code, (SELECT count(*) FROM codes)) END AS state_code FROM d2 d LEFT JOIN t2 t USING (record_id) "
    f"LEFT JOIN genotype_cluster g ON g.genotype_id = t.genotype_id LEFT JOIN codes c ON c.state = t.state), "
    f"sc AS (SELECT record_id, day, " + ", ".join(f"{_scaled_sql(c)} AS {c}_s" for c in MODEL_FEATURES)
    + " FROM sd, rg), fr AS (SELECT record_id, day, "
    + ", ".join(f"lag({c}_s) OVER (PARTITION BY record_id ORDER BY day) AS p_{c}" for c in MODEL_FEATURES)
    + " FROM sc) SELECT record_id, day, [" + ", ".join(f"CAST(p_{c} AS FLOAT)" for c in MODEL_FEATURES)
    + "] AS features FROM fr WHERE " + " AND ".join(f"p_{c} IS NOT NULL" for c in MODEL_FEATURES))
MINMAX_INVERSE_ROUND_TRIP_SQL = (
    f"WITH {_FIT_CTE}, {P.yields_cte('yc')}, ys AS (SELECT r.record_id, yc.yield_value, "
    f"{_scaled_sql('yield_value')} AS yield_scaled, rg.lo_yield_value AS lo, rg.hi_yield_value AS hi "
    f"FROM rsplit r JOIN yc USING (record_id), rg WHERE yc.yield_value IS NOT NULL) "
    f"SELECT record_id, yield_value, yield_scaled, yield_scaled * (hi - lo) + lo AS yield_restored FROM ys")
BASELINE_HOLDOUT_METRICS_SQL = (
    f"WITH {P.weather_valid_cte()}, {_SPLIT_CTE}, {P.traits_cte()}, {P.yields_cte()}, "
    f"r AS (SELECT s.record_id, s.split, y.yield_value, t.state FROM rsplit s JOIN y_cur y USING (record_id) "
    f"LEFT JOIN t_typed t USING (record_id) WHERE y.yield_value IS NOT NULL), "
    f"sm AS (SELECT state, avg(yield_value) AS m FROM r WHERE split = 'train' AND state IS NOT NULL GROUP BY state), "
    f"v AS (SELECT r.yield_value AS y, coalesce(sm.m, (SELECT avg(yield_value) FROM r WHERE split = 'train')) AS p "
    f"FROM r LEFT JOIN sm USING (state) WHERE r.split = 'validation') "
    f"SELECT count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae, "
    f"coalesce(power({P.guarded_corr('y', 'p')}, 2), 0.0) AS r2 FROM v")


# ---------------------------------------------------------------- supervised frames of daily weather

def supervised_frame(spark: SparkSession, data_dir: str, n_in: int = 1, n_out: int = 1) -> DataFrame:
    """Each training day's seven values beside the same record's previous-day values."""
    return FR.supervised_frame(daily_rows(weather_valid(spark, data_dir)), W, n_in=n_in, n_out=n_out)


def lag_lead_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three model weather variables with three days of lags and one day of lead."""
    daily = daily_rows(weather_valid(spark, data_dir))
    return FR.supervised_frame(daily, ["arh", "max_sur", "min_sur"], n_in=3, n_out=2, by_offset=False)


def supervised_frame_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal framing: the whole daily training table as one series in record and day
    order, so a record's first day sits beside the previous record's last day."""
    landed = weather_valid(spark, data_dir)
    order, _ = global_positions(landed.select("record_id"), ["record_id"])
    last = landed.select("record_id", F.element_at("series", -1).alias("_last"))
    last = last.select("record_id", *[F.get(F.col("_last"), i).alias(c) for i, c in enumerate(W)])
    return FR.previous_row_frame(daily_rows(landed), order, W, last_values=last)


def packed_sequences(spark: SparkSession, data_dir: str, timesteps: int = 7) -> DataFrame:
    """Each training day with the six days before it as a seven-step window of daily vectors."""
    return FR.series_windows(weather_valid(spark, data_dir), timesteps, len(W))


_FR_VALUES = ", ".join(W)
SUPERVISED_FRAME_SQL = (
    f"WITH {P.weather_valid_cte()}, {P.daily_cte()}, f AS (SELECT record_id, day, "
    + ", ".join(f"lag({c}) OVER (PARTITION BY record_id ORDER BY day) AS {c}_lag1" for c in W)
    + f", {_FR_VALUES} FROM w_daily) SELECT * FROM f WHERE "
    + " AND ".join(f"{c}_lag1 IS NOT NULL AND {c} IS NOT NULL" for c in W))
_LL = ["arh", "max_sur", "min_sur"]
LAG_LEAD_FRAME_SQL = (
    f"WITH {P.weather_valid_cte()}, {P.daily_cte()}, f AS (SELECT record_id, day, "
    + ", ".join(f"lag({c}, 3) OVER w AS {c}_lag3, lag({c}, 2) OVER w AS {c}_lag2, lag({c}, 1) OVER w AS {c}_lag1, "
                f"{c}, lead({c}, 1) OVER w AS {c}_lead1" for c in _LL)
    + " FROM w_daily WINDOW w AS (PARTITION BY record_id ORDER BY day)) SELECT * FROM f WHERE "
    + " AND ".join(f"{c}_lag3 IS NOT NULL AND {c}_lag2 IS NOT NULL AND {c}_lag1 IS NOT NULL AND {c} IS NOT NULL "
                   f"AND {c}_lead1 IS NOT NULL" for c in _LL))
SUPERVISED_FRAME_GLOBAL_SQL = (
    f"WITH {P.weather_valid_cte()}, {P.daily_cte()}, f AS (SELECT record_id, day, "
    + ", ".join(f"lag({c}) OVER (ORDER BY record_id, day) AS {c}_lag1" for c in W)
    + f", {_FR_VALUES}, row_number() OVER (ORDER BY record_id, day) AS rn FROM w_daily) "
    f"SELECT * EXCLUDE (rn) FROM f WHERE rn > 1 AND "
    + " AND ".join(f"{c}_lag1 IS NOT NULL AND {c} IS NOT NULL" for c in W))
PACKED_SEQUENCES_SQL = (
    f"WITH {P.weather_valid_cte()}, fl AS (SELECT record_id, n_days, list_transform(series, lambda d: "
    f"coalesce(d, [NULL::DOUBLE, NULL, NULL, NULL, NULL, NULL, NULL])) AS s FROM w_valid) "
    f"SELECT record_id, CAST(i AS INTEGER) AS day, s[i - 6:i] AS window FROM fl, range(7, n_days + 1) t(i)")
