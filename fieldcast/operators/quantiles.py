"""Exact and approximate per-group quantiles and box-plot statistics.

Exact quantiles use linear interpolation between the values at 0-based ascending ranks
``floor(p (n - 1))`` and ``ceil(p (n - 1))``. The ranks come from global positions over
``(group, value)``, so a group is never gathered into one task or one buffer, however large
it is; only the few rows at the wanted ranks are aggregated. Per-group statistics, one row
per group, join back by broadcast when their size allows, so a hot group is never hashed
into a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.operators.panel import broadcast_if_small
from fieldcast.operators.positions import global_positions

BOX_PROBS = (0.25, 0.5, 0.75)
BOX_NAMES = ("q1", "median", "q3")


def exact_quantiles(df: DataFrame, by, value: str, probs=BOX_PROBS, names=BOX_NAMES,
                    num_partitions: int | None = None, tiebreak: str | None = "record_id") -> DataFrame:
    """Per group: ``n`` (non-null values) and one interpolated quantile column per ``probs``.

    ``tiebreak`` (used when ``df`` has it) extends the sort order, so that many rows with one
    value are still spread over several ranges; equal values are interchangeable for ranks."""
    by = [by] if isinstance(by, str) else list(by)
    extra = [tiebreak] if tiebreak and tiebreak in df.columns else []
    vals = df.select(*by, F.col(value).alias("_v"), *extra).where(F.col("_v").isNotNull())
    ranked, _ = global_positions(vals, [*by, "_v", *extra], "_pos", num_partitions)
    stats = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("_start"))
    with_rank = ranked.join(broadcast_if_small(stats), by).withColumn("_r", F.col("_pos") - F.col("_start"))
    wanted = F.lit(False)
    picks = []
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        wanted = wanted | (F.col("_r") == lo) | (F.col("_r") == hi)
        picks += [F.max(F.when(F.col("_r") == lo, F.col("_v"))).alias(f"_lo{i}"),
                  F.max(F.when(F.col("_r") == hi, F.col("_v"))).alias(f"_hi{i}"),
                  F.first(h - lo).alias(f"_w{i}")]
    at_ranks = with_rank.where(wanted).groupBy(*by, "n").agg(*picks)
    return at_ranks.select(
        *by, "n",
        *[(F.col(f"_lo{i}") + F.col(f"_w{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(nm)
          for i, nm in enumerate(names)],
    )


def approx_quantiles(df: DataFrame, by, value: str, probs=BOX_PROBS, names=BOX_NAMES,
                     accuracy: int = 10000) -> DataFrame:
    """Per group: exact ``n``, ``min_value``, ``max_value`` and sketch quantiles.

    The sketch has rank error at most ``n / accuracy`` and bounded memory per group, and it
    merges map-side partial results, so very large groups cost no more than small ones."""
    by = [by] if isinstance(by, str) else list(by)
    v = F.col(value)
    q = F.percentile_approx(v, list(probs), accuracy)
    return (
        df.where(v.isNotNull()).groupBy(*by)
        .agg(F.count(v).alias("n"), q.alias("_q"), F.min(v).alias("min_value"), F.max(v).alias("max_value"))
        .select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)], "min_value", "max_value")
    )


def fences(quartiles: DataFrame, whis: float = 1.5) -> DataFrame:
    """Adds ``iqr``, ``low_fence = q1 - whis iqr`` and ``high_fence = q3 + whis iqr``."""
    iqr = F.col("q3") - F.col("q1")
    return (quartiles.withColumn("iqr", iqr)
            .withColumn("low_fence", F.col("q1") - F.lit(whis) * iqr)
            .withColumn("high_fence", F.col("q3") + F.lit(whis) * iqr))


def whiskers(df: DataFrame, by, value: str, quartiles: DataFrame, whis: float = 1.5) -> DataFrame:
    """Box statistics from given quartiles: whiskers at the most extreme values inside the
    fences (never inside the box) and the count of values strictly beyond them."""
    by = [by] if isinstance(by, str) else list(by)
    f = fences(quartiles, whis)
    v = F.col(value)
    joined = df.where(v.isNotNull()).select(*by, v.alias("_v")).join(broadcast_if_small(f), by)
    inside_low = F.min(F.when(F.col("_v") >= F.col("low_fence"), F.col("_v")))
    inside_high = F.max(F.when(F.col("_v") <= F.col("high_fence"), F.col("_v")))
    beyond = F.count(F.when((F.col("_v") < F.col("low_fence")) | (F.col("_v") > F.col("high_fence")), 1))
    agg = joined.groupBy(*by).agg(inside_low.alias("_in_lo"), inside_high.alias("_in_hi"), beyond.alias("n_outliers"))
    return f.join(agg, by).select(
        *by, "n", "q1", "median", "q3",
        F.least("q1", "_in_lo").alias("lower_whisker"),
        F.greatest("q3", "_in_hi").alias("upper_whisker"),
        "n_outliers",
    )


def box_stats(df: DataFrame, by, value: str, whis: float = 1.5) -> DataFrame:
    """Exact box-plot statistics per group: n, q1, median, q3, whiskers and outlier count."""
    return whiskers(df, by, value, exact_quantiles(df, by, value), whis)


def box_outliers(df: DataFrame, by, value: str, keep, whis: float = 1.5) -> DataFrame:
    """Rows strictly beyond their group's fences, with ``side`` ``'low'`` or ``'high'``."""
    by = [by] if isinstance(by, str) else list(by)
    keep = [keep] if isinstance(keep, str) else list(keep)
    f = fences(exact_quantiles(df, by, value), whis).select(*by, "low_fence", "high_fence")
    v = F.col(value)
    side = F.when(v < F.col("low_fence"), F.lit("low")).when(v > F.col("high_fence"), F.lit("high"))
    return (df.where(v.isNotNull()).join(broadcast_if_small(f), by)
            .select(*by, *keep, value, side.alias("side"))
            .where(F.col("side").isNotNull()))
