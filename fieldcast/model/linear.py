"""Ridge regression from sums that add up: one pass over the records serves any number of fits.

Every task adds up the products of its records' inputs, group by group (a group is a year, say).
A fit on any set of groups is then a small system of equations over the sum of theirs, so a
model for every season of a growing panel costs no more passes than one model.

Inputs are numbers, each with a column that tells when it is missing, and categories, hashed
into a fixed number of columns each. So no record is left out, no vocabulary is kept, and a value
never seen before counts as no known category does."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Task functions travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

# Rows of a group's matrix of products that travel together.
BLOCK = 32


@dataclass(frozen=True)
class Inputs:
    """Numeric columns, each with a typical value and spread that keep its square well scaled,
    and categories with their number of hashed columns."""

    numbers: dict[str, tuple[float, float]]
    categories: dict[str, int]

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.categories]

    @property
    def width(self) -> int:
        return 3 * len(self.numbers) + sum(self.categories.values())

    def select(self, df: DataFrame, *keep) -> DataFrame:
        """``keep`` and the inputs, numbers as double and categories as text."""
        return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in self.numbers],
                         *[F.col(c).cast("string").alias(c) for c in self.categories])

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        out, at = np.zeros((batch.num_rows, self.width)), 0
        for name, (middle, spread) in self.numbers.items():
            values = (batch.column(name).to_numpy(zero_copy_only=False).astype(float) - middle) / spread
            known = np.isfinite(values)
            values = np.clip(np.where(known, values, 0.0), -5, 5)
            out[:, at], out[:, at + 1], out[:, at + 2] = values, values * values, ~known
            at += 3
        for name, buckets in self.categories.items():
            codes = batch.column(name).dictionary_encode()
            hashed = np.array([zlib.crc32(v.encode()) % buckets for v in codes.dictionary.to_pylist()] + [0])
            known = codes.indices.is_valid().to_numpy(zero_copy_only=False)
            code = codes.indices.fill_null(0).to_numpy(zero_copy_only=False)
            out[np.flatnonzero(known), at + hashed[code[known]]] = 1
            at += buckets
        return out


@dataclass
class LinearModel:
    """A fitted regression. Predictions stay between ``low`` and ``high``, the labels it saw."""

    inputs: Inputs
    intercept: float
    weights: np.ndarray = field(repr=False)
    low: float
    high: float

    def predict(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.clip(self.intercept + self.inputs.matrix(batch) @ self.weights, self.low, self.high)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model under a new folder; an existing one is never overwritten."""
        settings = json.dumps(asdict(self.inputs))
        spark.createDataFrame([(settings, self.intercept, self.weights.tolist(), self.low, self.high)],
                              "inputs string, intercept double, weights array<double>, low double, high double").write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        row = spark.read.parquet(folder).first()
        settings = json.loads(row["inputs"])
        numbers = {name: tuple(v) for name, v in settings["numbers"].items()}
        return cls(Inputs(numbers, settings["categories"]), row["intercept"], np.array(row["weights"]), row["low"], row["high"])


def product_sums(records: DataFrame, inputs: Inputs, label: str, group: str) -> dict:
    """Per value of ``group``, the products of one, all inputs and the label, summed over its
    records. Their size depends on the inputs alone; groups must be few, like years."""
    width = inputs.width + 2

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            if batch.num_rows:
                ones, labels = np.ones((batch.num_rows, 1)), batch.column("_label").to_numpy(zero_copy_only=False)
                rows, groups = np.hstack([ones, inputs.matrix(batch), labels[:, None]]), batch.column("_group").to_numpy(zero_copy_only=False)
                for g in np.unique(groups):
                    own = rows[groups == g]
                    sums[int(g)] = sums.get(int(g), 0) + own.T @ own
        for g, total in sums.items():
            starts = range(0, width, BLOCK)
            yield pa.RecordBatch.from_arrays([pa.array([g] * len(starts), pa.int64()), pa.array(starts, pa.int64()),
                                              pa.array([total[at:at + BLOCK].tobytes() for at in starts], pa.binary())],
                                             names=["g", "at", "numbers"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, g, at = 0, None, None
        for batch in batches:
            for g, at, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                total = total + np.frombuffer(numbers)
        yield pa.RecordBatch.from_arrays([pa.array([g], pa.int64()), pa.array([at], pa.int64()), pa.array([total.tobytes()], pa.binary())],
                                         names=["g", "at", "numbers"])

    schema = "g bigint, at bigint, numbers binary"
    rows = inputs.select(records, F.col(label).cast("double").alias("_label"), F.col(group).cast("bigint").alias("_group"))
    found: dict = {}
    for row in rows.mapInArrow(products, schema).groupBy("g", "at").applyInArrow(add, schema).collect():
        block = np.frombuffer(row["numbers"]).reshape(-1, width)
        found.setdefault(row["g"], np.zeros((width, width)))[row["at"]:row["at"] + len(block)] = block
    return found


def solve(inputs: Inputs, products: np.ndarray, low: float, high: float, prior: float) -> LinearModel:
    """The regression that a sum of products gives. Each weight is drawn to zero as strongly as
    ``prior`` records without any effect would draw it."""
    n = products[0, 0]
    means = products[0, 1:] / n
    spread = products[1:, 1:] / n - np.outer(means, means)
    scale = np.sqrt(np.maximum(np.diag(spread)[:-1], 1e-12))
    used = np.diag(spread)[:-1] > 1e-9
    system = spread[:-1, :-1] / np.outer(scale, scale) + np.eye(len(scale)) * prior / n
    weights = np.where(used, np.linalg.solve(system, np.where(used, spread[:-1, -1] / scale, 0)) / scale, 0.0)
    return LinearModel(inputs, float(means[-1] - means[:-1] @ weights), weights, low, high)
