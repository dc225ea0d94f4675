"""The sketch box-statistics jobs on the sf0.01 tables, checked against a brute-force pass:
every quartile is a yield of its group within the stated rank error, counts and ranges are
exact, and whiskers are exact for the reported quartiles."""

import os

import numpy as np
from pyspark.sql import functions as F

from fieldcast.plans import explore


def _groups(spark, folder, by):
    recs = explore.yielded_traits(spark, folder).where(F.col(by).isNotNull()).select(by, "yield_value")
    out = {}
    for r in recs.collect():
        out.setdefault(r[0], []).append(r[1])
    return {k: np.sort(np.array(v)) for k, v in out.items()}


def _within_rank(ys, value, p):
    n = len(ys)
    ranks = np.nonzero(ys == value)[0]
    return len(ranks) > 0 and np.min(np.abs(ranks - p * (n - 1))) <= max(1.0, 0.01 * n)


def test_sketch_box_by_state(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    groups = _groups(spark, folder, "state")
    rows = explore.approx_yield_box_by_state(spark, folder).collect()
    assert {r["state"] for r in rows} == set(groups)
    for r in rows:
        ys = groups[r["state"]]
        assert r["n"] == len(ys)
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            assert _within_rank(ys, r[name], p)
        iqr = r["q3"] - r["q1"]
        assert r["lower_whisker"] == ys[ys >= r["q1"] - 1.5 * iqr].min()
        assert r["upper_whisker"] == ys[ys <= r["q3"] + 1.5 * iqr].max()


def test_sketch_box_by_maturity(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    groups = _groups(spark, folder, "maturity_group")
    rows = explore.approx_yield_box_by_maturity(spark, folder).collect()
    assert {r["maturity_group"] for r in rows} == set(groups)
    for r in rows:
        ys = groups[r["maturity_group"]]
        assert r["n"] == len(ys) and r["min_yield"] == ys[0] and r["max_yield"] == ys[-1]
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            assert _within_rank(ys, r[name], p)
