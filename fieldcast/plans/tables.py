"""Daily table jobs: flattened weather, calendar, the labelled training table, its wide form,
the unlabelled scoring table, trial subsets and CSV exports.

Traits, yields and clusters are joined at record level, before the series is exploded into
days, so each join handles one row per record and the explode runs inside each partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcast.functions import calendar as C
from fieldcast.functions.series import SEASON_DAYS, WEATHER_VARIABLES
from fieldcast.operators.panel import attach, replicate_rows
from fieldcast.operators.positions import global_prefix
from fieldcast.plans import sql_parts as P
from fieldcast.plans.common import (both_datasets, clusters, daily_weather, traits_current, weather_valid,
                                    yields_current)
from fieldcast.session import fresh_path, write_table
from fieldcast.sources.csv_io import read_csv, write_csv
from fieldcast.sources.tables import latest_rows, read_table
from fieldcast.sources.weather import current_weather, daily_rows, landed_weather

W = WEATHER_VARIABLES
_W_SQL = ", ".join(W)
# Rows of the trial-run subset of the daily table.
FIRST_ROWS = 500_000
# The sample record of the short weather table.
SAMPLE_RECORD = 0

TRAINING_COLUMNS = ["record_id", "day", *W, "month_day", "maturity_group", "state", "year", "cluster", "yield_value"]
WIDE_COLUMNS = ["record_id", *W, "day", "day_of_year", "month_day", "maturity_group", "genotype_id", "state",
                "year", "location", "yield_value", "cluster"]
SCORING_COLUMNS = ["record_id", "day", *W, "month_day", "maturity_group", "state", "year", "cluster"]


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid record and day, seven named weather columns, training and test."""
    return both_datasets(daily_weather, spark, data_dir)


FLATTEN_WEATHER_SQL = (
    f"WITH {P.weather_valid_cte('weather_train', 'v1')}, {P.daily_cte('v1', 'd1')}, "
    f"{P.weather_valid_cte('weather_test', 'v2')}, {P.daily_cte('v2', 'd2')} "
    f"SELECT 'train' AS dataset, * FROM d1 UNION ALL SELECT 'test' AS dataset, * FROM d2")


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar of the season day numbers present in valid training or test series.

    Every valid series covers days 1 to its length, so the days present are 1 to the longest
    valid series, found by one aggregation instead of exploding the series."""
    longest = both_datasets(weather_valid, spark, data_dir).agg(F.max("n_days").alias("m"))
    days = longest.where(F.col("m").isNotNull()).select(F.explode(F.sequence(F.lit(1), F.col("m"))).alias("day"))
    month, dom = C.split_month_day(C.month_day_label("day"))
    return days.select(F.col("day").cast("int").alias("day"), C.day_of_year("day").alias("day_of_year"),
                       C.month_day_label("day").alias("month_day"), month.alias("month"), dom.alias("day_of_month"))


DAILY_CALENDAR_SQL = (
    f"WITH {P.weather_valid_cte('weather_train', 'v1')}, {P.daily_cte('v1', 'd1')}, "
    f"{P.weather_valid_cte('weather_test', 'v2')}, {P.daily_cte('v2', 'd2')}, "
    f"d AS (SELECT DISTINCT day FROM d1 UNION SELECT DISTINCT day FROM d2) "
    f"SELECT day, day + 90 AS day_of_year, {P.month_day('day')} AS month_day, "
    f"CAST(split_part({P.month_day('day')}, '-', 1) AS INTEGER) AS month, "
    f"CAST(split_part({P.month_day('day')}, '-', 2) AS INTEGER) AS day_of_month FROM d")


def complete_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily training rows with all seven weather values present."""
    daily = daily_weather(spark, data_dir)
    return daily.where(F.greatest(*[F.col(c).isNull() for c in W]) == F.lit(False))


COMPLETE_DAILY_ROWS_SQL = (
    f"WITH {P.weather_valid_cte()}, {P.daily_cte()} SELECT * FROM w_daily WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in W))


def label_records(weather: DataFrame, traits: DataFrame, yields: DataFrame, dims: DataFrame) -> DataFrame:
    """Series with typed traits, cluster and yield, one row per record of ``weather``."""
    recs = attach(attach(weather.select("record_id", "series"), traits), yields, cols=["yield_value"])
    return attach(recs, dims, key="genotype_id")


def labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current training series with typed traits, cluster and yield, one row per record."""
    return label_records(weather_valid(spark, data_dir), traits_current(spark, data_dir),
                         yields_current(spark, data_dir), clusters(spark, data_dir))


def _daily_with_attributes(records: DataFrame, attrs: list[str]) -> DataFrame:
    daily = daily_rows(records.select("record_id", "series", *attrs).withColumn("n_days", F.size("series")),
                       ["record_id", *attrs])
    return daily.withColumn("month_day", C.month_day_label("day")).withColumn("day_of_year", C.day_of_year("day"))


def training_days(records: DataFrame, keep=()) -> DataFrame:
    """Labelled records as one row per day with the training table's columns, and ``keep``."""
    attrs = ["maturity_group", "state", "year", "cluster", "yield_value", *keep]
    return _daily_with_attributes(records, attrs).select(*TRAINING_COLUMNS, *keep)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled daily training table, not written."""
    return training_days(labelled_records(spark, data_dir))


def prepare_training_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the labelled daily training table: one row per valid record and day
    with weather, calendar label, traits, genotype cluster and yield."""
    return write_table(training_table(spark, data_dir), "training_table", output_dir)


_TRAIN_DAILY_SQL = (
    f"{P.weather_valid_cte()}, {P.daily_cte()}, {P.traits_cte()}, {P.yields_cte()}, "
    f"td AS (SELECT d.*, {P.month_day('d.day')} AS month_day, d.day + 90 AS day_of_year, t.maturity_group, "
    f"t.genotype_id, t.state, t.year, t.location, g.cluster, y.yield_value FROM w_daily d "
    f"LEFT JOIN t_typed t USING (record_id) LEFT JOIN y_cur y USING (record_id) "
    f"LEFT JOIN genotype_cluster g ON g.genotype_id = t.genotype_id)")
PREPARE_TRAINING_TABLE_SQL = f"WITH {_TRAIN_DAILY_SQL} SELECT {', '.join(TRAINING_COLUMNS)} FROM td"


def prepare_training_table_wide(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the wide labelled daily table with day number, day of year, calendar
    label, every trait, yield and cluster."""
    attrs = ["maturity_group", "genotype_id", "state", "year", "location", "yield_value", "cluster"]
    wide = _daily_with_attributes(labelled_records(spark, data_dir), attrs).select(*WIDE_COLUMNS)
    return write_table(wide, "training_table_wide", output_dir)


PREPARE_TRAINING_TABLE_WIDE_SQL = f"WITH {_TRAIN_DAILY_SQL} SELECT {', '.join(WIDE_COLUMNS)} FROM td"


def scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current series of test records with typed traits and cluster, one row per record."""
    recs = attach(weather_valid(spark, data_dir, "test").select("record_id", "series"),
                  traits_current(spark, data_dir, "test"))
    return attach(recs, clusters(spark, data_dir), key="genotype_id")


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled daily scoring table of test records, not written."""
    recs = scoring_records(spark, data_dir)
    attrs = ["maturity_group", "state", "year", "cluster"]
    return _daily_with_attributes(recs, attrs).select(*SCORING_COLUMNS)


def prepare_scoring_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the unlabelled daily scoring table from test weather, test traits and
    genotype clusters. Test record ids are never matched with training tables."""
    return write_table(scoring_table(spark, data_dir), "scoring_table", output_dir)


PREPARE_SCORING_TABLE_SQL = (
    f"WITH {P.weather_valid_cte('weather_test')}, {P.daily_cte()}, {P.traits_cte('traits_test')} "
    f"SELECT d.*, {P.month_day('d.day')} AS month_day, t.maturity_group, t.state, t.year, g.cluster "
    f"FROM w_daily d LEFT JOIN t_typed t USING (record_id) LEFT JOIN genotype_cluster g "
    f"ON g.genotype_id = t.genotype_id")


def attach_yield(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the trait-and-yield table: typed traits of every training record with its yield."""
    out = attach(traits_current(spark, data_dir), yields_current(spark, data_dir), cols=["yield_value"])
    cols = ["record_id", "maturity_group", "genotype_id", "state", "year", "location", "yield_value"]
    return write_table(out.select(*cols), "trait_yield", output_dir)


ATTACH_YIELD_SQL = (f"WITH {P.labelled_cte()} SELECT record_id, maturity_group, genotype_id, state, year, "
                    f"location, yield_value FROM ty")


def first_records(spark: SparkSession, data_dir: str, n_rows: int = FIRST_ROWS) -> DataFrame:
    """``record_id`` and ``start``, the number of daily rows before it, of the training records
    that hold the first ``n_rows`` daily rows in record and day order.

    ``start`` is a prefix sum of series lengths, computed without a single-partition window.
    Every record has a day, so there are at most ``n_rows`` of them, which bounds a broadcast."""
    lengths = weather_valid(spark, data_dir).select("record_id", "n_days")
    starts, _ = global_prefix(lengths, ["record_id"], weight="n_days", name="start")
    return starts.where(F.col("start") < F.lit(n_rows)).select("record_id", "start")


def first_daily_rows(spark: SparkSession, data_dir: str, n_rows: int = FIRST_ROWS) -> DataFrame:
    """The first ``n_rows`` daily training rows in record and day order.

    Deliveries of other records leave before the latest ones are picked, so their series are
    never shuffled. The cut may end inside a record."""
    kept = F.broadcast(first_records(spark, data_dir, n_rows))
    raw = read_table(spark, data_dir, "weather_train").join(kept.drop("start"), "record_id", "left_semi")
    landed = landed_weather(current_weather(raw)).join(kept, "record_id")
    daily = daily_rows(landed, ["record_id", "start"])
    return daily.where(F.col("start") + F.col("day") - 1 < F.lit(n_rows)).select("record_id", "day", *W)


FIRST_DAILY_ROWS_SQL = (f"WITH {P.weather_valid_cte()}, {P.daily_cte()} SELECT * FROM w_daily "
                        f"ORDER BY record_id, day LIMIT 500000")


def single_record_weather(spark: SparkSession, data_dir: str, record_id: int = SAMPLE_RECORD,
                          output_dir: str | None = None) -> DataFrame:
    """The daily weather of one training record as a short sample table, also written as a
    header CSV file. The record filter is pushed to the Parquet scan."""
    daily = daily_weather(spark, data_dir).where(F.col("record_id") == F.lit(record_id))
    path = fresh_path(spark, "sample_weather_csv", output_dir)
    write_csv(daily.coalesce(1), path)
    return daily


SINGLE_RECORD_WEATHER_SQL = (f"WITH {P.weather_valid_cte()}, {P.daily_cte()} SELECT * FROM w_daily "
                             f"WHERE record_id = 0")

TRAIT_CSV_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("maturity_group", T.StringType()),
    T.StructField("genotype_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("yield_value", T.DoubleType()),
])


def export_trait_csv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write current training traits, as stored text, with yield as header CSV files and read
    the folder back with a declared schema; quotes and blanks in state survive unchanged."""
    traits = latest_rows(read_table(spark, data_dir, "traits_train")).drop("loaded_at")
    rows = attach(traits, yields_current(spark, data_dir), cols=["yield_value"])
    path = fresh_path(spark, "traits_csv", output_dir)
    write_csv(rows.select(*TRAIT_CSV_SCHEMA.fieldNames()), path)
    return read_csv(spark, path, TRAIT_CSV_SCHEMA)


EXPORT_TRAIT_CSV_SQL = (
    f"WITH {P.yields_cte()} SELECT t.record_id, t.maturity_group, t.genotype_id, t.state, t.year, t.location, "
    f"y.yield_value FROM {P.latest('traits_train')} t LEFT JOIN y_cur y USING (record_id)")


def daily_trait_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training record's traits, yield and cluster once per season day, ready to stand
    beside daily weather, whatever weather the record has."""
    records = attach(traits_current(spark, data_dir), yields_current(spark, data_dir), cols=["yield_value"])
    records = attach(records, clusters(spark, data_dir), key="genotype_id")
    return replicate_rows(records, SEASON_DAYS, "day").select(
        "record_id", "day", "maturity_group", "genotype_id", "state", "year", "location", "yield_value", "cluster")


DAILY_TRAIT_ROWS_SQL = (
    f"WITH {P.labelled_cte()} SELECT ty.record_id, CAST(d AS INTEGER) AS day, ty.maturity_group, ty.genotype_id, "
    f"ty.state, ty.year, ty.location, ty.yield_value, g.cluster FROM ty "
    f"LEFT JOIN genotype_cluster g ON g.genotype_id = ty.genotype_id CROSS JOIN range(1, 215) t(d)")
