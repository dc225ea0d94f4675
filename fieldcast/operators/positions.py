"""Dense global positions, seeded record shuffles and splits.

A position is a row's 0-based rank in a total order. It is computed without moving all rows
to one partition: rows are range-partitioned and sorted by the order, each partition's row
count is summed into an offset over the (few) partitions, and a row's position is its
partition offset plus its index inside the partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.session import work_dir


def _range_partitioned(df: DataFrame, order: list, num_partitions: int | None) -> DataFrame:
    """Range partitioning by ``order``. Without a partition count the session's shuffle
    partitions apply and adaptive execution may merge adjacent ranges; merged ranges stay
    contiguous and in order, and the partition index is fixed by the checkpoint that follows."""
    if num_partitions:
        return df.repartitionByRange(num_partitions, *order)
    return df.repartitionByRange(*order)


def global_positions(df: DataFrame, order, name: str = "position",
                     num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """``df`` with a 0-based ``name`` column giving each row's rank in ``order``, and the row count.

    The sorted, range-partitioned rows are checkpointed once, so the per-partition counts and
    the rows they offset come from the same materialisation even if an executor is lost. The
    offset table has one row per partition."""
    order = [order] if isinstance(order, str) else list(order)
    work_dir(df.sparkSession)
    ranged = (
        _range_partitioned(df, order, num_partitions)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"), "_n")
    rows = offsets.collect()
    total = int(sum(r["_n"] for r in rows))
    offset_df = df.sparkSession.createDataFrame([(r["_part"], r["_offset"]) for r in rows], "_part int, _offset bigint")
    positioned = (
        ranged.join(F.broadcast(offset_df), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx")).cast("bigint"))
        .drop("_part", "_idx", "_offset")
    )
    return positioned, total


def shuffle_key(key="record_id", seed: int = 42) -> F.Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``: a seeded, repeatable permutation order."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def shuffled_positions(records: DataFrame, key: str = "record_id", seed: int = 42,
                       num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Records with ``shuffle_key`` and their ``position`` in shuffle order (ties by key)."""
    keyed = records.withColumn("shuffle_key", shuffle_key(key, seed))
    return global_positions(keyed, ["shuffle_key", key], "position", num_partitions)


def split_by_fraction(positioned: DataFrame, total: int, fraction: float = 0.8,
                      position: str = "position") -> DataFrame:
    """Tag the first ``floor(fraction * total)`` positions ``'train'``, the rest ``'validation'``."""
    cut = int(fraction * total)
    return positioned.withColumn(
        "split", F.when(F.col(position) < F.lit(cut), F.lit("train")).otherwise(F.lit("validation")))


def split_by_count(positioned: DataFrame, n_train: int, position: str = "position") -> DataFrame:
    """Tag the first ``n_train`` positions ``'train'``, the rest ``'validation'``."""
    return positioned.withColumn(
        "split", F.when(F.col(position) < F.lit(n_train), F.lit("train")).otherwise(F.lit("validation")))


def global_prefix(df: DataFrame, order, weight: str, name: str = "start", num_partitions: int | None = None,
                  kind: str = "bigint") -> tuple[DataFrame, int | float]:
    """``df`` with ``name``: the sum of ``weight`` over all rows before it in ``order``, and
    the grand total, both of the number type ``kind``.

    Rows are range-partitioned by the order, running sums are taken inside each range, and
    per-range totals (one row per partition) supply the offsets."""
    order = [order] if isinstance(order, str) else list(order)
    work_dir(df.sparkSession)
    ranged = _range_partitioned(df, order, num_partitions).withColumn("_part", F.spark_partition_id())
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum(weight).over(inside), F.lit(0)).cast(kind)
    ranged = ranged.withColumn("_local", local).checkpoint(eager=True)
    totals = ranged.groupBy("_part").agg(F.sum(weight).cast(kind).alias("_n")).collect()
    totals = sorted((r["_part"], r["_n"]) for r in totals)
    offsets, acc = [], 0.0 if kind == "double" else 0
    for part, n in totals:
        offsets.append((part, acc))
        acc += n
    offset_df = df.sparkSession.createDataFrame(offsets, f"_part int, _offset {kind}")
    out = (ranged.join(F.broadcast(offset_df), "_part")
           .withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset"))
    return out, acc
