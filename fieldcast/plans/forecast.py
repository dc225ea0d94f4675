"""Yield regressors on records: forecasts of every season from the seasons before it, and one
model of all seasons that is saved for scoring."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcast.functions.series import WEATHER_VARIABLES, variable_means
from fieldcast.model.linear import Inputs, LinearModel, product_sums, solve
from fieldcast.operators.metrics import regression_metrics
from fieldcast.operators.panel import attach
from fieldcast.plans.common import clusters, traits_current, weather_valid, yields_current
from fieldcast.plans.explore import record_season, yielded_traits
from fieldcast.plans.features import record_split
from fieldcast.session import write_table
from fieldcast.sources.tables import read_table
from fieldcast.sources.weather import current_season, season_deliveries

log = logging.getLogger("fieldcast.forecast")

# Inputs of the record-level regressors, with typical season means and spreads of the weather.
INPUTS = Inputs(
    numbers={"adni": (450, 60), "ap": (3, 1), "arh": (70, 8), "mdni": (450, 60), "max_sur": (28, 4), "min_sur": (15, 4),
             "avg_sur": (21, 4), "maturity_group": (3, 2)},
    categories={"location": 192, "state": 48, "cluster": 32, "genotype_id": 64})
# Records without any effect that each weight is held against.
PRIOR_RECORDS = 20.0
# The last season day of every month from April to October.
MONTH_ENDS = [30, 61, 91, 122, 153, 183, 214]
# Parts that training records are dealt into to learn how far predictions miss, and the share of
# yields left out at each end of a range.
FOLDS, MISSED = 5, 0.05
# Yields count up to so many interquartile ranges beyond their season's quartiles.
OUTLIER_RANGES = 3.0


def yielded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a year and a yield, their traits, cluster and season weather; weather that
    is missing or invalid leaves nulls."""
    recs = yielded_traits(spark, data_dir).where(F.col("year").isNotNull()).drop("loaded_at")
    recs = attach(recs, record_season(spark, data_dir), cols=WEATHER_VARIABLES)
    return attach(recs, clusters(spark, data_dir), key="genotype_id")


def yield_sums(recs: DataFrame, group: str) -> tuple[dict, dict]:
    """Per value of ``group``, the sums a regression needs, and the (lowest, highest) yield that counts.

    Yields far beyond the quartiles of their own group are drawn in to those bounds, since a
    misplaced decimal point would outweigh hundreds of sound records."""
    quartiles = recs.groupBy(group).agg(F.percentile_approx("yield_value", [0.25, 0.75], 10_000).alias("q"))
    bounds = {r[group]: (r["q"][0] - OUTLIER_RANGES * (r["q"][1] - r["q"][0]), r["q"][1] + OUTLIER_RANGES * (r["q"][1] - r["q"][0]))
              for r in quartiles.collect()}
    if not bounds:
        return {}, {}
    limit = F.element_at(_lookup({g: F.array(F.lit(low), F.lit(high)) for g, (low, high) in bounds.items()}), F.col(group))
    label = F.greatest(F.least("yield_value", F.get(limit, F.lit(1))), F.get(limit, F.lit(0)))
    return product_sums(recs.withColumn("_yield", label), INPUTS, "_yield", group), bounds


def _lookup(values: dict) -> F.Column:
    return F.create_map(*[x if isinstance(x, F.Column) else F.lit(x) for pair in values.items() for x in pair])


def _fit(sums: dict, bounds: dict, groups) -> LinearModel:
    return solve(INPUTS, sum(sums[g] for g in groups), min(bounds[g][0] for g in groups), max(bounds[g][1] for g in groups), PRIOR_RECORDS)


def _predictions(rows: DataFrame, models: dict[int, LinearModel], group: str, *keep: str) -> DataFrame:
    """``keep`` and each row's prediction by its group's model."""
    rows = INPUTS.select(rows, *keep, F.col(group).alias("_group"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g in batch.column("_group").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("_group"), g))
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in keep), pa.array(models[g].predict(own))], names=[*keep, "prediction"])

    return rows.mapInArrow(predict, T.StructType([*rows.select(*keep).schema, T.StructField("prediction", T.DoubleType())]))


def _reported(out: DataFrame, name: str, by: str, output_dir: str | None) -> DataFrame:
    """``out`` written as a table, after writing and logging its errors by group."""
    out = write_table(out, name, output_dir)
    metrics = write_table(regression_metrics(out, "yield_value", "prediction", by=[by]), f"{name}_metrics", output_dir)
    for row in metrics.orderBy(by).collect():
        log.info("%s: %s", name, row.asDict())
    return out


def forecast_next_season(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every record's yield as a model of all earlier seasons predicts it, for each season but
    the first, with ``n_train``, the records of those seasons.

    One pass adds up each season's sums, from which all models follow. RMSE, MAE and r2 of each
    season are written as a table and logged."""
    recs = write_table(yielded_records(spark, data_dir), "forecast_records", output_dir)
    sums, bounds = yield_sums(recs, "year")
    years = sorted(sums)
    models = {y: _fit(sums, bounds, years[:i]) for i, y in enumerate(years) if i}
    n_train = {y: int(sum(sums[e][0, 0] for e in years[:i])) for i, y in enumerate(years)} or {0: 0}
    later = recs.where(F.col("year") > (years[0] if years else 0))
    out = _predictions(later, models, "year", "record_id", "year", "yield_value")
    out = out.select("record_id", "year", "yield_value", F.element_at(_lookup(n_train), F.col("year")).cast("bigint").alias("n_train"), "prediction")
    return _reported(out, "season_forecasts", "year", output_dir)


def _with_traits(spark: SparkSession, data_dir: str, recs: DataFrame, dataset: str = "train") -> DataFrame:
    """Records with their traits and cluster, null where a record has none."""
    recs = attach(recs, traits_current(spark, data_dir, dataset).drop("loaded_at"))
    return attach(recs, clusters(spark, data_dir), key="genotype_id")


def in_season_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every validation record's yield as forecast at the end of each month of the season, from
    its traits and the weather up to that day.

    A record becomes one row for each forecast day, with the means of its series until then. One
    pass over the training records serves the models of all days; validation records shape none.
    RMSE, MAE and r2 of each day are written as a table and logged."""
    yields = yields_current(spark, data_dir).where(F.col("yield_value").isNotNull()).select("record_id", "yield_value")
    recs = record_split(spark, data_dir).select("record_id", "split").join(yields, "record_id").join(
        weather_valid(spark, data_dir).select("record_id", "series"), "record_id", "left")
    so_far = F.array(*[F.struct(F.lit(day).alias("forecast_day"), *variable_means(F.slice("series", 1, day))) for day in MONTH_ENDS])
    recs = _with_traits(spark, data_dir, recs.select("record_id", "split", "yield_value", F.inline(so_far)))
    recs = write_table(recs, "in_season_records", output_dir)
    sums, bounds = yield_sums(recs.where(F.col("split") == "train"), "forecast_day")
    models = {day: _fit(sums, bounds, [day]) for day in sums}
    out = _predictions(recs.where(F.col("split") == "validation"), models, "forecast_day", "record_id", "forecast_day", "yield_value")
    return _reported(out, "in_season_forecasts", "forecast_day", output_dir)


def yield_ranges(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A prediction and a range that holds the yield nine times out of ten, for every validation
    record with a yield and every scoring record.

    Training records are dealt into folds, and each is predicted by a model of the other folds,
    whose sums are the whole less its own. How far these predictions miss gives the range: its ends
    are the ``MISSED`` and 1 - ``MISSED`` quantiles of the errors around the prediction."""
    yields = yields_current(spark, data_dir).where(F.col("yield_value").isNotNull()).select("record_id", "yield_value")
    known = record_split(spark, data_dir).select("record_id", "split").join(yields, "record_id")
    known = _with_traits(spark, data_dir, attach(known, record_season(spark, data_dir), cols=WEATHER_VARIABLES))
    known = write_table(known.withColumn("fold", F.pmod(F.xxhash64("record_id"), F.lit(FOLDS)).cast("int")), "range_records", output_dir)
    train = known.where(F.col("split") == "train")
    sums, bounds = yield_sums(train, "fold")
    if len(sums) < 2:
        raise ValueError(f"{data_dir}: too few training records for yield ranges")
    held_out = {fold: _fit(sums, bounds, [f for f in sums if f != fold]) for fold in sums}
    errors = _predictions(train, held_out, "fold", "yield_value").select(F.col("yield_value") - F.col("prediction"))
    low, high = errors.toDF("error").agg(F.percentile_approx("error", [MISSED, 1 - MISSED], 10_000)).first()[0]
    scoring = read_table(spark, data_dir, "traits_test").select("record_id").distinct()
    scoring = attach(scoring, current_season(season_deliveries(read_table(spark, data_dir, "weather_test"))), cols=WEATHER_VARIABLES)
    scoring = _with_traits(spark, data_dir, scoring, "test").withColumn("yield_value", F.lit(None).cast("double"))
    rows = known.where(F.col("split") == "validation").drop("split", "fold").withColumn("dataset", F.lit("validation")).unionByName(
        scoring.withColumn("dataset", F.lit("test")))
    out = _predictions(rows.withColumn("all", F.lit(0)), {0: _fit(sums, bounds, list(sums))}, "all", "dataset", "record_id", "yield_value")
    ends = [(F.col("prediction") + F.lit(end)).alias(name) for name, end in (("lower", min(low, 0.0)), ("upper", max(high, 0.0)))]
    return write_table(out.select("*", *ends), "yield_ranges", output_dir)


def fit_record_model(spark: SparkSession, data_dir: str, folder: str) -> LinearModel:
    """Fit the record-level regressor on all seasons and save it under a new folder."""
    sums, bounds = yield_sums(write_table(yielded_records(spark, data_dir), "model_records"), "year")
    if not sums:
        raise ValueError(f"{data_dir}: no training record has a year and a yield")
    model = _fit(sums, bounds, sorted(sums))
    model.save(spark, folder)
    return model
