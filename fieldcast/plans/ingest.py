"""Landing jobs: current, validated weather series, typed traits and current yields of both
datasets, with quarantine tables for rows that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.plans import sql_parts as P
from fieldcast.plans.common import both_datasets, weather_current, yields_current
from fieldcast.session import fresh_path, write_table
from fieldcast.sources.tables import DATASET_TABLES, latest_rows, read_table
from fieldcast.sources.traits import trait_rejects as _trait_rejects
from fieldcast.sources.traits import typed_traits
from fieldcast.sources.weather import weather_rejects as _weather_rejects

LANDED_WEATHER_COLUMNS = ["dataset", "record_id", "n_days", "series", "loaded_at"]
WEATHER_REJECT_COLUMNS = ["dataset", "record_id", "reason", "n_days", "loaded_at"]


def _weather_both(spark, data_dir):
    return both_datasets(weather_current, spark, data_dir)


def land_weather(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Land the current weather of both datasets in one pass.

    Current rows are written once, partitioned by ``status`` (``landed`` or ``quarantine``),
    and the two parts are returned as read back: the landed series and the quarantine with
    the first failed rule."""
    cur = _weather_both(spark, data_dir).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("landed")).otherwise(F.lit("quarantine")))
    path = fresh_path(spark, "weather_landing", output_dir)
    cur.write.partitionBy("status").parquet(path)
    stored = spark.read.schema(cur.schema).parquet(path)  # a partitioned write of no rows leaves no file to infer from
    landed = stored.where(F.col("status") == "landed").select(*LANDED_WEATHER_COLUMNS)
    rejected = stored.where(F.col("status") == "quarantine").select(*WEATHER_REJECT_COLUMNS)
    return landed, rejected


def ingest_weather_series(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Valid current weather series of every training and test record, NaN as null."""
    return land_weather(spark, data_dir, output_dir)[0]


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose current weather delivery fails validation, with the first failed rule."""
    return _weather_rejects(_weather_both(spark, data_dir), ["dataset", "record_id"]).select(*WEATHER_REJECT_COLUMNS)


def _weather_current_sql(table: str, dataset: str) -> str:
    return f"SELECT '{dataset}' AS dataset, * FROM {P.latest(table)} c"


_W_BOTH = (f"wc AS ({_weather_current_sql('weather_train', 'train')} UNION ALL "
           f"{_weather_current_sql('weather_test', 'test')})")

INGEST_WEATHER_SERIES_SQL = (
    f"WITH {_W_BOTH} SELECT dataset, record_id, CAST(len(series) AS INTEGER) AS n_days, "
    f"{P.clean_series()} AS series, loaded_at FROM wc WHERE {P.valid_series()}")

WEATHER_REJECTS_SQL = (
    f"WITH {_W_BOTH} SELECT dataset, record_id, CASE WHEN series IS NULL THEN 'null_series' "
    f"WHEN len(series) = 0 THEN 'no_days' WHEN len(series) > 214 THEN 'too_many_days' "
    f"ELSE 'bad_day_width' END AS reason, CAST(len(series) AS INTEGER) AS n_days, loaded_at FROM wc "
    f"WHERE NOT coalesce({P.valid_series()}, false)")


def _current_traits_both(spark, data_dir):
    def build(spark, data_dir, ds):
        return latest_rows(read_table(spark, data_dir, DATASET_TABLES[ds]["traits"]))
    return both_datasets(build, spark, data_dir)


def ingest_traits(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed current trait row of every training and test record, written as a table."""
    typed = typed_traits(_current_traits_both(spark, data_dir), ["dataset", "record_id"])
    return write_table(typed, "traits_typed", output_dir)


def _traits_both_sql() -> str:
    return (f"tc AS (SELECT 'train' AS dataset, * FROM {P.latest('traits_train')} a UNION ALL "
            f"SELECT 'test' AS dataset, * FROM {P.latest('traits_test')} b)")


INGEST_TRAITS_SQL = (
    f"WITH {_traits_both_sql()} SELECT dataset, record_id, {P.parse_int('maturity_group')} AS maturity_group, "
    f"{P.parse_int('genotype_id')} AS genotype_id, {P.strip_quotes('state')} AS state, "
    f"{P.parse_int('year')} AS year, {P.trim_ws('location')} AS location, loaded_at FROM tc")


def trait_rejects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current trait rows whose maturity group, genotype or year text is not a number."""
    rejects = _trait_rejects(_current_traits_both(spark, data_dir), ["dataset", "record_id"])
    return write_table(rejects, "traits_quarantine", output_dir)


def _fails(c: str) -> str:
    return f"({c} IS NULL OR NOT regexp_matches({P.trim_ws(c)}, '{P.DECIMAL_RE}'))"


TRAIT_REJECTS_SQL = (
    f"WITH {_traits_both_sql()} SELECT dataset, record_id, CASE WHEN {_fails('maturity_group')} THEN "
    f"'maturity_group' WHEN {_fails('genotype_id')} THEN 'genotype_id' ELSE 'year' END AS field, "
    f"CASE WHEN {_fails('maturity_group')} THEN maturity_group WHEN {_fails('genotype_id')} THEN genotype_id "
    f"ELSE year END AS raw_value, loaded_at FROM tc WHERE {_fails('maturity_group')} OR {_fails('genotype_id')} "
    f"OR {_fails('year')}")


def ingest_yields(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current yield delivery of every training record, written as a table."""
    return write_table(yields_current(spark, data_dir), "yields_current", output_dir)


INGEST_YIELDS_SQL = f"WITH {P.yields_cte()} SELECT record_id, yield_value, loaded_at FROM y_cur"
