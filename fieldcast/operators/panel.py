"""Panel reshaping and record-level joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a dimension that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    Larger tables join by shuffle, where adaptive execution splits skewed keys."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach(left: DataFrame, right: DataFrame, key="record_id", cols=None) -> DataFrame:
    """Left join of record attributes: every left row kept once, missing matches null.

    ``right`` must hold at most one row per key, so no left row is repeated."""
    keys = [key] if isinstance(key, str) else list(key)
    if cols is not None:
        right = right.select(*keys, *cols)
    return left.join(right, keys, "left")


def replicate_rows(df: DataFrame, n: int, name: str = "copy") -> DataFrame:
    """Every row repeated ``n`` times with a 1-based copy number."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(1), F.lit(n))))


def select_record(df: DataFrame, key: str, value) -> DataFrame:
    """Rows of one record."""
    return df.where(F.col(key) == F.lit(value))


def select_group(df: DataFrame, col: str, value, cols) -> DataFrame:
    """Chosen columns of the rows of one group, such as maturity group and yield of one state."""
    return df.where(F.col(col) == F.lit(value)).select(*cols)


def drop_incomplete(df: DataFrame, cols) -> DataFrame:
    """Rows with a value in every one of ``cols``; NaN counts as missing, like null."""
    return df.dropna(how="any", subset=list(cols))
