"""Global positions, exact and sketch quantiles and prefix sums checked against a
brute-force computation, including a hot group holding a third of the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from fieldcast.operators import quantiles as Q
from fieldcast.operators.positions import global_positions, global_prefix


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    groups = ["hot"] * 600 + [f"g{i % 12}" for i in range(1200)] + ["single"]
    values = np.round(rng.normal(50, 15, len(groups)), 1)
    values[:40] = 50.0
    rows = [(g, float(v), i) for i, (g, v) in enumerate(zip(groups, values))]
    return spark.createDataFrame(rows, "g string, y double, id long").repartition(5)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_positions_are_dense_and_ordered(skewed, parts):
    pos, total = global_positions(skewed, ["y", "id"], num_partitions=parts)
    got = [(r["position"], r["id"]) for r in pos.orderBy("position").collect()]
    want = [r["id"] for r in skewed.orderBy("y", "id").collect()]
    assert total == len(want) and [p for p, _ in got] == list(range(total)) and [i for _, i in got] == want


def test_prefix_sums(spark):
    df = spark.createDataFrame([(i, i % 4 + 1) for i in range(50)], "k long, w long").repartition(4)
    out, total = global_prefix(df, ["k"], "w", num_partitions=6)
    got = {r["k"]: r["start"] for r in out.collect()}
    acc, want = 0, {}
    for i in range(50):
        want[i] = acc
        acc += i % 4 + 1
    assert got == want and total == acc


def test_exact_quantiles_match_numpy(skewed):
    got = {r["g"]: r for r in Q.exact_quantiles(skewed, "g", "y", num_partitions=7).collect()}
    pdf = skewed.toPandas()
    for g, part in pdf.groupby("g"):
        qs = np.quantile(part["y"].to_numpy(), [0.25, 0.5, 0.75])
        assert got[g]["n"] == len(part)
        assert np.allclose([got[g]["q1"], got[g]["median"], got[g]["q3"]], qs)


def test_sketch_quantiles_within_rank_error(skewed):
    got = {r["g"]: r for r in Q.approx_quantiles(skewed, "g", "y").collect()}
    pdf = skewed.toPandas()
    for g, part in pdf.groupby("g"):
        ys = np.sort(part["y"].to_numpy())
        n = len(ys)
        for p, name in zip([0.25, 0.5, 0.75], ["q1", "median", "q3"]):
            ranks = np.nonzero(ys == got[g][name])[0]
            assert len(ranks) and min(abs(ranks - p * (n - 1))) <= max(1, 0.01 * n)


def test_whiskers_stay_outside_the_box(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 1.0), ("b", 5.0)], "g string, y double")
    got = {r["g"]: r for r in Q.box_stats(df, "g", "y").collect()}
    assert got["b"]["n"] == 1 and got["b"]["lower_whisker"] == 5.0 and got["b"]["n_outliers"] == 0
    assert got["a"]["q1"] == 1.0 and got["a"]["upper_whisker"] == 1.0


def test_positions_of_nothing(spark):
    pos, total = global_positions(spark.createDataFrame([], "k long"), ["k"])
    assert total == 0 and pos.count() == 0


def test_quantile_rows_never_gathered_whole(skewed):
    plan = Q.exact_quantiles(skewed, "g", "y")._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan.lower()
    assert "collect_list" not in plan.lower()


def test_a_value_holding_a_third_of_rows_is_split_across_ranges(spark):
    rows = [("s", 0.0 if i % 3 == 0 else float(i), i) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, y double, record_id long").repartition(4)
    q = Q.exact_quantiles(df, "g", "y", num_partitions=6).first()
    ys = np.sort(np.array([r[1] for r in rows]))
    assert np.allclose([q["q1"], q["median"], q["q3"]], np.quantile(ys, [0.25, 0.5, 0.75]))
    from fieldcast.operators.positions import global_positions
    pos, _ = global_positions(df.select("g", "y", "record_id"), ["g", "y", "record_id"], num_partitions=6)
    sizes = [r[1] for r in pos.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 300
