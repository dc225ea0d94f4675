"""Current, typed inputs shared by the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fieldcast.operators.panel import broadcast_if_small
from fieldcast.sources.tables import DATASET_TABLES, read_table, with_dataset
from fieldcast.sources.traits import current_traits
from fieldcast.sources.weather import current_weather, daily_rows, landed_weather
from fieldcast.sources.yields import current_yields


def weather_current(spark: SparkSession, data_dir: str, dataset: str = "train") -> DataFrame:
    """Every record's current weather delivery with its validation result."""
    return current_weather(read_table(spark, data_dir, DATASET_TABLES[dataset]["weather"]))


def weather_valid(spark: SparkSession, data_dir: str, dataset: str = "train") -> DataFrame:
    """Valid current series: ``record_id, n_days, series, loaded_at``."""
    return landed_weather(weather_current(spark, data_dir, dataset))


def daily_weather(spark: SparkSession, data_dir: str, dataset: str = "train") -> DataFrame:
    """Daily rows of valid current series: ``record_id, day`` and the seven variables."""
    return daily_rows(weather_valid(spark, data_dir, dataset))


def traits_current(spark: SparkSession, data_dir: str, dataset: str = "train") -> DataFrame:
    """Typed current trait row of every record of a dataset."""
    return current_traits(read_table(spark, data_dir, DATASET_TABLES[dataset]["traits"]))


def yields_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current yield of every training record: ``record_id, yield_value, loaded_at``."""
    return current_yields(read_table(spark, data_dir, "yield_train"))


def clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genotype-to-cluster dimension, broadcast when its size allows."""
    return broadcast_if_small(read_table(spark, data_dir, "genotype_cluster"))


def both_datasets(build, spark: SparkSession, data_dir: str) -> DataFrame:
    """``build(spark, data_dir, dataset)`` for training and test, tagged and appended."""
    parts = [with_dataset(build(spark, data_dir, ds), ds) for ds in DATASET_TABLES]
    return reduce(DataFrame.unionByName, parts)
