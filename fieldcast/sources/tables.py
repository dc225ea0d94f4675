"""Reading raw tables and selecting each record's current delivery."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.sources.schemas import TABLE_SCHEMAS

# Dataset tags and the tables of each.
DATASET_TABLES = {
    "train": {"weather": "weather_train", "traits": "traits_train", "yield": "yield_train"},
    "test": {"weather": "weather_test", "traits": "traits_test"},
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def latest_rows(df: DataFrame, keys=("record_id",), order: str = "loaded_at") -> DataFrame:
    """Each key's current row: the one with the greatest ``order`` value.

    Rows equal in key and ``order`` are exact copies, so any of them serves, and each column
    is taken by its own ``max_by``: columns a query never reads are pruned from the scan.
    ``max_by`` is aggregated partially on the map side, so a key or a group of copies that
    holds a large share of the rows is reduced inside each task before the shuffle. Rows with a null
    ``order`` never win over a dated row, and are current only when no row is dated."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    rank = F.struct(F.col(order).isNotNull(), F.col(order))
    picks = [F.max(F.col(order)).alias(c) if c == order else F.max_by(F.col(c), rank).alias(c) for c in rest]
    return df.groupBy(*keys).agg(*picks)


def with_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """Prefix a ``dataset`` tag column."""
    return df.select(F.lit(dataset).alias("dataset"), *df.columns)
