"""Pairwise-complete Pearson correlation matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.functions.stats import guarded_corr, pair_count

# Task functions travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

MOMENTS = ("_k int, n bigint, mean_a double, mean_b double, m2_a double, m2_b double, m_ab double, "
           "min_a double, max_a double, min_b double, max_b double")


class PairMoments:
    """Counts, means and co-moments of all pairs of ``width`` columns over rows where both have a
    value. Rows are added batch by batch with matrix products; nothing is kept of them."""

    def __init__(self, width: int):
        self.origin = np.full(width, np.nan)
        self.n, self.sums, self.squares, self.products = np.zeros((4, width, width))
        self.low, self.high = np.full((width, width), np.inf), np.full((width, width), -np.inf)

    def add(self, rows: np.ndarray) -> None:
        """Add rows; NaN is a missing value."""
        known = ~np.isnan(rows)
        first = rows[np.argmax(known, axis=0), np.arange(rows.shape[1])]
        self.origin = np.where(np.isnan(self.origin), first, self.origin)
        shifted = np.where(known, rows - self.origin, 0.0)  # small numbers, whose squares keep their digits
        present = known.astype(float)
        self.n += present.T @ present
        self.sums += shifted.T @ present
        self.squares += (shifted * shifted).T @ present
        self.products += shifted.T @ shifted
        for other in range(rows.shape[1]):
            own = shifted[known[:, other]]
            has = known[known[:, other]]
            self.low[:, other] = np.minimum(self.low[:, other], np.min(own, axis=0, where=has, initial=np.inf))
            self.high[:, other] = np.maximum(self.high[:, other], np.max(own, axis=0, where=has, initial=-np.inf))

    def rows(self) -> Iterator[tuple]:
        """One row of ``MOMENTS`` for each pair a <= b that has rows."""
        width = len(self.origin)
        for a in range(width):
            for b in range(a, width):
                if n := self.n[a, b]:
                    mean_a, mean_b = self.sums[a, b] / n, self.sums[b, a] / n
                    yield (a * width + b, int(n), self.origin[a] + mean_a, self.origin[b] + mean_b,
                           self.squares[a, b] - n * mean_a * mean_a, self.squares[b, a] - n * mean_b * mean_b,
                           self.products[a, b] - n * mean_a * mean_b,
                           *(self.origin[i] + edge[i, j] for i, j in ((a, b), (b, a)) for edge in (self.low, self.high)))


def pair_moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """The moments of every pair of columns as each task found them."""
    names = [c.split()[0] for c in MOMENTS.split(", ")]

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = PairMoments(len(cols))
        for batch in batches:
            if batch.num_rows:
                moments.add(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float))
        if found := list(moments.rows()):
            k, *rest = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(k, pa.int32()), *map(pa.array, rest)], names=names)

    return df.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(reduce_rows, MOMENTS)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ordered pair ``(col_a, col_b)``: ``n_pairs`` (rows with both non-null) and
    ``r``, null when fewer than two pairs or a constant side. NaN counts as null.

    Each task reduces its rows to the moments of every pair, so the shuffle carries one row per
    pair and task. The matrix is mirrored, so ``(a, b)`` and ``(b, a)`` carry the same value."""
    own = Window.partitionBy("_k")

    def apart(side: str) -> F.Column:
        """How far a part's mean lies from the mean of all parts."""
        return F.col(f"mean_{side}") - F.sum(F.col("n") * F.col(f"mean_{side}")).over(own) / F.sum("n").over(own)

    parts = pair_moments(df, cols).select("*", apart("a").alias("d_a"), apart("b").alias("d_b"))
    n, d_a, d_b = F.col("n"), F.col("d_a"), F.col("d_b")
    m2_a, m2_b = F.sum(F.col("m2_a") + n * d_a * d_a), F.sum(F.col("m2_b") + n * d_b * d_b)
    varies = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b")) & (m2_a > 0) & (m2_b > 0)
    r = F.sum(F.col("m_ab") + n * d_a * d_b) / F.sqrt(m2_a * m2_b)
    stats = parts.groupBy("_k").agg(F.sum("n").alias("n_pairs"), F.when(varies, r).alias("r"))
    cells = [F.struct(F.lit(min(i, j) * len(cols) + max(i, j)).alias("_k"), F.lit(a).alias("col_a"), F.lit(b).alias("col_b"))
             for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.range(1).select(F.inline(F.array(*cells))).join(stats, "_k", "left").select(
        "col_a", "col_b", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "r")


def grouped_correlations(df: DataFrame, by, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """Per group, one row per named pair ``(name, a, b)``: ``variable``, ``n_pairs`` and ``r``."""
    by = [by] if isinstance(by, str) else list(by)
    aggs = []
    for k, (_, a, b) in enumerate(pairs):
        aggs += [pair_count(a, b).alias(f"n__{k}"), guarded_corr(a, b).alias(f"r__{k}")]
    wide = df.groupBy(*by).agg(*aggs)
    cells = [F.struct(F.lit(name).alias("variable"), F.col(f"n__{k}").cast("bigint").alias("n_pairs"),
                      F.col(f"r__{k}").alias("r")) for k, (name, _, _) in enumerate(pairs)]
    return wide.select(*by, F.explode(F.array(*cells)).alias("c")).select(*by, "c.*")
