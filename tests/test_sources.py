"""Round trips of the array and CSV sources through fresh temporary folders, with values
made up for the test."""

import os
import tempfile

import numpy as np
from pyspark.sql import types as T

from fieldcast.sources.arrays import ingest_matrix, ingest_tensor, ingest_vector


def test_tensor_round_trip_over_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="npy-")
    arr = np.arange(5 * 3 * 7, dtype=np.float64).reshape(5, 3, 7)
    arr[2, 1, 3] = np.nan
    np.save(os.path.join(folder, "w.npy"), arr)
    rows = ingest_tensor(spark, os.path.join(folder, "w.npy"), per_task=2).orderBy("record_id").collect()
    assert [r["record_id"] for r in rows] == [0, 1, 2, 3, 4]
    assert rows[1]["series"][1] == [float(v) for v in arr[1, 1]]
    assert np.isnan(rows[2]["series"][1][3])


def test_matrix_and_vector_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="npy-")
    traits = np.array([["3.0", "1.0", '"NC"'], ["-1.0", "2.0", '"AR"'], ["3.0", "3.0", '"NC"']])
    np.save(os.path.join(folder, "t.npy"), traits)
    got = ingest_matrix(spark, os.path.join(folder, "t.npy"), ["mg", "gid", "state"], per_task=1).orderBy("record_id")
    assert [tuple(r)[1:] for r in got.collect()] == [tuple(t) for t in traits]
    np.save(os.path.join(folder, "c.npy"), np.array([5.0, 0.0, np.nan]))
    got = ingest_vector(spark, os.path.join(folder, "c.npy"), "genotype_id", "cluster", base=1, dtype="int")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5), (2, 0), (3, None)]
