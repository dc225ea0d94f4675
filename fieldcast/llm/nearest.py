"""Nearest neighbours of a set of query vectors by inner product, exactly.

Queries go to the workers in passes of bounded size and are held against all vectors, block by
block as matrix products. A task hands on only its own nearest for each query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.llm.batches import read_table
from fieldcast.session import write_table

#: Numbers in the queries of one pass (64 MB), and scores that are computed at once.
PASS_NUMBERS, BLOCK_SCORES = 8_000_000, 4_000_000

#: Matrix products may round equal scores differently by less than this, relative to the vectors' lengths.
ROUNDING = 1e-12

FOUND = "query_id bigint, vec_id bigint, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` in double precision, without vectors that are null, zero or
    hold null, NaN or infinite components."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """(query number, row number, score) of each query's ``k`` nearest rows other than itself,
    ties to the smaller id."""
    out = []
    step = max(1, BLOCK_SCORES // max(1, len(rows)))
    slack = ROUNDING * (1 + np.linalg.norm(rows, axis=1).max(initial=0))
    for at in range(0, len(queries), step):
        own = queries[at:at + step]
        scores = own @ rows.T
        scores[query_ids[at:at + step, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(own), -np.inf)
        for i, bound in enumerate(least):
            near = np.flatnonzero(scores[i] >= bound - slack * (1 + np.linalg.norm(own[i])))
            near = near[scores[i, near] > -np.inf]
            exact = (rows[near] * own[i]).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            out.append((np.full(len(best), at + i), near[best], exact[best]))
    return tuple(map(np.concatenate, zip(*out)))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` nearest
    vectors, all if there are fewer.

    Both tables have vec_id and embedding; other columns aren't read. A query is no neighbour
    of itself, that is of rows with its own vec_id. Vectors that have no direction or no finite
    components take no part, and only vectors of the same width are compared. Of queries with
    the same vec_id one is taken; vectors that repeat one are neighbours of their own."""
    spark = vectors.sparkSession
    queries = usable(queries).dropDuplicates(["vec_id"])
    parts = []
    for width, n in sorted(queries.groupBy(F.size("embedding")).count().collect()):
        passes = -(-n * width // PASS_NUMBERS)
        for number in range(passes):
            own = (F.size("embedding") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number)
            table = queries.where(own).toArrow().combine_chunks()
            if not table.num_rows:
                continue
            block = spark.sparkContext.broadcast((
                table.column("vec_id").to_numpy(), _matrix(table.column("embedding").chunk(0), width)))
            rows = usable(vectors).where(F.size("embedding") == width)
            parts.append(write_table(rows.mapInArrow(_task(block, width, k), FOUND), "nearest"))
    if not parts:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _task(block, width: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = block.value
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"), width)
            query, row, score = nearest_in_block(queries, query_ids, rows, ids, k)
            new = query, ids[row], score
            if held:
                query, found, score = map(np.concatenate, zip(held, new))
                order = np.lexsort((found, -score, query))
                query = query[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                new = query[place < k], found[order][place < k], score[order][place < k]
            held = new
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[held[0]]), pa.array(held[1]), pa.array(held[2])],
                                             names=["query_id", "vec_id", "score"])

    return run


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors)
