"""Parallel ingest of NumPy ``.npy`` arrays whose first axis is the record.

The driver reads only the array header for its shape. Each task then memory-maps the file
and converts its own range of records, so no task or driver ever holds the whole array. The
file must be on storage every executor can read. Object arrays are refused."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Records converted per task.
RECORDS_PER_TASK = 4096


def array_shape(path: str) -> tuple[tuple[int, ...], np.dtype]:
    arr = np.load(path, mmap_mode="r", allow_pickle=False)
    return arr.shape, arr.dtype


def _ranges(spark: SparkSession, n: int, per_task: int) -> DataFrame:
    tasks = max(1, math.ceil(n / per_task))
    return spark.range(0, tasks, 1, tasks)


def _slices(batches, n: int, per_task: int):
    for rb in batches:
        for task in rb.column("id").to_numpy():
            lo = int(task) * per_task
            yield lo, min(n, lo + per_task)


def ingest_tensor(spark: SparkSession, path: str, key: str = "record_id", name: str = "series",
                  per_task: int = RECORDS_PER_TASK) -> DataFrame:
    """A 3-D array (records x days x variables) as one row per record: ``key`` (0-based
    position) and ``name`` (``array<array<double>>``)."""
    (n, days, width), _ = array_shape(path)

    def read(batches):
        arr = np.load(path, mmap_mode="r", allow_pickle=False)
        for lo, hi in _slices(batches, n, per_task):
            block = np.asarray(arr[lo:hi], dtype=np.float64).reshape(hi - lo, days * width)
            days_type = pa.list_(pa.float64())
            per_day = pa.FixedSizeListArray.from_arrays(pa.array(block.ravel()), width).cast(days_type)
            series = pa.FixedSizeListArray.from_arrays(per_day, days).cast(pa.list_(days_type))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(lo, hi, dtype=np.int64)), series], names=[key, name])

    return _ranges(spark, n, per_task).mapInArrow(read, f"{key} bigint, {name} array<array<double>>")


def ingest_matrix(spark: SparkSession, path: str, names: list[str], key: str = "record_id",
                  per_task: int = RECORDS_PER_TASK) -> DataFrame:
    """A 2-D array as one row per record with one text column per array column, the way
    trait values are stored (``'3.0'``, ``'"AR"'``)."""
    (n, width), _ = array_shape(path)
    if width != len(names):
        raise ValueError(f"array has {width} columns, {len(names)} names given")

    def read(batches):
        arr = np.load(path, mmap_mode="r", allow_pickle=False)
        for lo, hi in _slices(batches, n, per_task):
            block = np.asarray(arr[lo:hi])
            cols = [pa.array([str(v) for v in block[:, j]], pa.string()) for j in range(width)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(lo, hi, dtype=np.int64)), *cols], names=[key, *names])

    return _ranges(spark, n, per_task).mapInArrow(read, ", ".join([f"{key} bigint", *[f"{c} string" for c in names]]))


def ingest_vector(spark: SparkSession, path: str, key: str, name: str, base: int = 0,
                  per_task: int = RECORDS_PER_TASK, dtype: str = "double") -> DataFrame:
    """A 1-D array as ``(key, name)`` rows with ``key`` = position + ``base``: base 0 for
    yields by record, base 1 for clusters by genotype number."""
    (n,), _ = array_shape(path)

    def read(batches):
        arr = np.load(path, mmap_mode="r", allow_pickle=False)
        for lo, hi in _slices(batches, n, per_task):
            vals = np.asarray(arr[lo:hi], dtype=np.float64)
            keys = pa.array(np.arange(lo + base, hi + base, dtype=np.int64))
            values = pa.array(vals, mask=np.isnan(vals))
            yield pa.RecordBatch.from_arrays([keys, values], names=[key, name])

    out = _ranges(spark, n, per_task).mapInArrow(read, f"{key} bigint, {name} double")
    return out if dtype == "double" else out.withColumn(name, out[name].cast(dtype))


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
