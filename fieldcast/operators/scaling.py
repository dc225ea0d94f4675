"""Fitted encoders and scalers: sorted label codes and min-max ranges.

Fitted state is small, one row per category or per feature, so it is kept as a table for
scoring and applied as literals or a broadcast lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.operators.panel import broadcast_if_small
from fieldcast.operators.positions import global_positions


def fit_label_codes(df: DataFrame, col: str, count_name: str = "n_records") -> DataFrame:
    """Distinct non-null values of ``col`` numbered ``0..k-1`` in ascending code-point order,
    with their row counts; frequency never affects the code."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    coded, _ = global_positions(counts, [col], "code")
    return coded.select(col, F.col("code").cast("int").alias("code"), count_name)


def apply_label_codes(df: DataFrame, col: str, codes: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: the code of ``col``, ``k`` (the vocabulary size) for unseen values and
    null for null."""
    k = codes.count()
    lookup = broadcast_if_small(codes.select(F.col(col).alias("_code_value"), F.col("code").alias("_code")))
    joined = df.join(lookup, df[col] == lookup["_code_value"], "left")
    code = F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.coalesce("_code", F.lit(k)))
    return joined.withColumn(name, code.cast("int")).drop("_code_value", "_code")


def fit_extremes(df: DataFrame, extremes: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per feature: ``feature``, 1-based ``position``, ``min_value`` and ``max_value``,
    from the lowest and highest value that each row has of it, in one aggregation. Rows may be
    whole series; both are null when no row has a value."""
    wide = df.agg(*[F.min(lo.cast("double")).alias(f"min__{i}") for i, (lo, _) in enumerate(extremes.values())],
                  *[F.max(hi.cast("double")).alias(f"max__{i}") for i, (_, hi) in enumerate(extremes.values())])
    cells = [F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                      F.col(f"min__{i}").alias("min_value"), F.col(f"max__{i}").alias("max_value"))
             for i, c in enumerate(extremes)]
    return wide.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def fit_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """The range of each column's non-null values, as :func:`fit_extremes` gives it."""
    return fit_extremes(df, {c: (F.col(c), F.col(c)) for c in cols})


def ranges_dict(ranges: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Fitted ranges by feature name; one row per feature, so small by construction."""
    return {r["feature"]: (r["min_value"], r["max_value"]) for r in ranges.collect()}


def scale(col, lo: float | None, hi: float | None) -> Column:
    """``(x - lo) / (hi - lo)`` with no clipping; a zero range gives 0 and null stays null."""
    x = F.col(col).cast("double") if isinstance(col, str) else col.cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def unscale(col, lo: float | None, hi: float | None) -> Column:
    """Inverse of :func:`scale` with the same range: ``x (hi - lo) + lo``."""
    x = F.col(col).cast("double") if isinstance(col, str) else col.cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    return x * F.lit(hi - lo) + F.lit(lo)
