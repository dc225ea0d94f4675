"""Least squares of ``value = row effect + column effect`` over records far too many for one
machine, for tables in which most rows meet only a few columns.

Records are added up per cell first. For given column effects the best row effects follow at
once, which leaves one unknown for each column. These are found by conjugate gradients: every
step is one pass over the cells, in which tasks add up what each row sends to its columns.
The driver holds a few numbers for each column, and nothing of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.operators.positions import global_positions
from fieldcast.session import write_table

# Task functions travel by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

# The residual, relative to the start, at which effects are taken as found.
TOLERANCE = 1e-10


class _Cells:
    """Cells of an Arrow batch of rows: the row and column of each, its records and their sum."""

    def __init__(self, batch: pa.RecordBatch):
        cells = batch.column("cells")
        self.column, self.n, self.total = (c.to_numpy(zero_copy_only=False) for c in cells.flatten().flatten())
        self.rows = batch.num_rows
        self.row = np.repeat(np.arange(self.rows), cells.value_lengths().to_numpy())

    def per_row(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, values, self.rows)

    def row_means(self, values: np.ndarray) -> np.ndarray:
        """Each row's mean of sums over its cells."""
        return self.per_row(values) / self.per_row(self.n)


def _column_sums(rows: DataFrame, n_columns: int, send: Callable[[_Cells, np.ndarray], np.ndarray], values: np.ndarray) -> np.ndarray:
    """What all cells send to their columns, given one value for each column."""
    shared = rows.sparkSession.sparkContext.broadcast(values)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_columns)
        for batch in batches:
            if batch.num_rows:
                cells = _Cells(batch)
                total += np.bincount(cells.column, send(cells, shared.value), n_columns)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["column", "value"])

    sums = rows.select("cells").mapInArrow(add, "column bigint, value double").groupBy("column").agg(F.sum("value").alias("value")).toArrow()
    shared.unpersist()
    out = np.zeros(n_columns)
    out[sums.column("column").to_numpy()] = sums.column("value").to_numpy()
    return out


def _linked(rows: DataFrame, n_columns: int, first: np.ndarray) -> np.ndarray:
    """The columns that can be reached from ``first`` through rows that share columns."""
    reached = first
    while True:
        further = _column_sums(rows, n_columns, lambda c, r: (c.per_row(r[c.column]) > 0)[c.row].astype(float), reached.astype(float)) > 0
        if (further == reached).all():
            return reached
        reached = further


def row_effects(records: DataFrame, row: str, columns: list[str], value: str, reference) -> DataFrame:
    """``row``, ``n_records``, ``n_columns`` and ``effect`` of every row of a two-way table.

    Effects are differences from the row ``reference``, fitted to all records together by least
    squares, each record weighing the same. They are null for rows that no chain of shared columns
    links to the reference, since any difference would fit those. Without the reference all are."""
    known, n_columns = global_positions(records.select(*columns).distinct(), columns, "column")
    cells = records.groupBy(row, *columns).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(value).alias("total"))
    rows = cells.join(known, columns).groupBy(row).agg(F.sum("n").cast("bigint").alias("n_records"), F.count(F.lit(1)).alias("n_columns"),
                                                       F.collect_list(F.struct("column", "n", "total")).alias("cells"))
    rows = write_table(rows, "two-way-rows")
    own = rows.where(F.col(row) == reference).first()
    if own is None:
        return rows.select(row, "n_records", "n_columns", F.lit(None).cast("double").alias("effect"))
    first = np.zeros(n_columns, bool)
    first[[c["column"] for c in own["cells"]]] = True
    linked = _linked(rows, n_columns, first)
    none = np.zeros(n_columns)
    weight = np.where(linked, _column_sums(rows, n_columns, lambda c, _: c.n, none), 1.0)

    def reduced(values: np.ndarray) -> np.ndarray:
        """The normal equations of the column effects, with row effects filled in."""
        return _column_sums(rows, n_columns, lambda c, v: c.n * (v[c.column] - c.row_means(c.n * v[c.column])[c.row]), values)

    effects = none.copy()
    rest = np.where(linked, _column_sums(rows, n_columns, lambda c, _: c.total - c.n * c.row_means(c.total)[c.row], none), 0.0)
    step = scaled = rest / weight
    size = start = rest @ scaled
    while size > TOLERANCE ** 2 * start:
        pushed = reduced(step)
        length = size / (step @ pushed)
        effects, rest = effects + length * step, rest - length * pushed
        scaled = rest / weight
        size, before = rest @ scaled, size
        step = scaled + size / before * step

    def effect_of(cells: _Cells, values: np.ndarray) -> np.ndarray:
        return cells.row_means(cells.total - cells.n * values[cells.column])

    shared = rows.sparkSession.sparkContext.broadcast((effects, linked))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, (values, known) = _Cells(batch), shared.value
                found = pa.array(effect_of(cells, values), mask=cells.per_row(known[cells.column]) == 0)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (row, "n_records", "n_columns")), found],
                                                 names=[row, "n_records", "n_columns", "effect"])

    schema = f"{rows.select(row).schema.simpleString()[7:-1].replace(':', ' ')}, n_records bigint, n_columns bigint, effect double"
    found = write_table(rows.mapInArrow(finish, schema), "two-way-effects")
    base = found.where(F.col(row) == reference).first()["effect"]
    return found.withColumn("effect", F.col("effect") - F.lit(base))
