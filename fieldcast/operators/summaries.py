"""Record and group summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.functions import series as S


def season_means(landed: DataFrame, keys=("record_id",), names=S.WEATHER_VARIABLES) -> DataFrame:
    """Per record, ``n_days`` and the mean of each variable's non-null daily values.

    Computed on the series array of each row, so the daily rows are never materialised or
    shuffled."""
    return landed.select(*keys, "n_days", *S.variable_means("series", names))


def group_means(df: DataFrame, by, cols, count_name: str = "n_records") -> DataFrame:
    """Per group, the row count and the mean of each column (nulls skipped)."""
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name), *[F.avg(c).alias(c) for c in cols])


def week_of_season(day="day", weeks: int = 30) -> Column:
    """Week number ``floor((d - 1) / 7) + 1``, with the last short days folded into ``weeks``."""
    d = F.col(day) if isinstance(day, str) else day
    return F.least(F.floor((d - 1) / 7) + 1, F.lit(weeks)).cast("int")


def weekly_means(daily: DataFrame, key="record_id", day="day", cols=S.WEATHER_VARIABLES, weeks: int = 30) -> DataFrame:
    """Per record and week: ``n_days`` and the mean of each variable's non-null values."""
    return (
        daily.withColumn("week", week_of_season(day, weeks))
        .groupBy(key, "week")
        .agg(F.count(F.lit(1)).cast("int").alias("n_days"), *[F.avg(c).alias(c) for c in cols])
    )


def crosstab_counts(df: DataFrame, row: str, col: str, domain: list) -> DataFrame:
    """Count rows by ``row`` value (over a fixed domain) and ``col`` value, empty cells as 0.

    Every distinct non-null ``col`` value gets one row per domain value, even if none of its
    rows falls in the domain; rows outside the domain or with nulls count in no cell."""
    counts = (
        df.where(F.col(row).isin(domain) & F.col(col).isNotNull())
        .groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    )
    grid = (
        df.where(F.col(col).isNotNull()).select(col).distinct()
        .select(col, F.explode(F.array(*[F.lit(v) for v in domain])).alias(row))
    )
    return grid.join(counts, [row, col], "left").select(row, col, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def collect_in_order(df: DataFrame, by: str, value: str, order: str, name: str) -> DataFrame:
    """Per group, the list of ``value`` in ``order`` order, duplicates kept, nulls left out.

    The result row holds the whole group, so each group's list is assembled in one task."""
    item = F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.transform(F.array_sort(F.collect_list(item)), lambda s: s["v"]).alias(name),
    )
