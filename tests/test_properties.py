"""Properties over generated panels: flattening, splits, positions and scaling."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldcast.operators.positions import global_positions, shuffled_positions, split_by_fraction
from fieldcast.operators.scaling import fit_ranges, ranges_dict, scale, unscale
from fieldcast.sources.schemas import WEATHER_SCHEMA
from fieldcast.sources.weather import current_weather, daily_rows, landed_weather

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2010, 1, 1)

day = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.floats(-50, 50)), min_size=7, max_size=7))
series = st.lists(day, min_size=1, max_size=12)


@SETTINGS
@given(st.lists(series, min_size=1, max_size=8))
def test_flatten_gives_one_row_per_day(spark, panel):
    df = spark.createDataFrame([(i, s, T0) for i, s in enumerate(panel)], WEATHER_SCHEMA)
    daily = daily_rows(landed_weather(current_weather(df)))
    assert daily.count() == sum(len(s) for s in panel)
    got = {(r["record_id"], r["day"]) for r in daily.collect()}
    assert got == {(i, d + 1) for i, s in enumerate(panel) for d in range(len(s))}


@SETTINGS
@given(st.sets(st.integers(0, 10_000), min_size=1, max_size=60), st.integers(1, 9), st.floats(0.05, 0.95))
def test_splits_are_disjoint_complete_and_partition_free(spark, ids, parts, fraction):
    df = spark.createDataFrame([(i,) for i in sorted(ids)], "record_id long").repartition(parts)
    pos, total = shuffled_positions(df, seed=42, num_partitions=parts)
    split = {r["record_id"]: r["split"] for r in split_by_fraction(pos, total, fraction).collect()}
    assert set(split) == ids
    pos1, _ = shuffled_positions(df.repartition(1), seed=42, num_partitions=1)
    split1 = {r["record_id"]: r["split"] for r in split_by_fraction(pos1, total, fraction).collect()}
    assert split == split1
    assert sum(v == "train" for v in split.values()) == int(fraction * total)


@SETTINGS
@given(st.lists(st.integers(-5, 5), min_size=0, max_size=40), st.integers(1, 6))
def test_positions_follow_the_order_with_ties(spark, keys, parts):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    pos, total = global_positions(df, ["k"], num_partitions=parts)
    rows = sorted((r["position"], r["k"]) for r in pos.collect())
    assert total == len(keys) and [p for p, _ in rows] == list(range(len(keys)))
    assert [k for _, k in rows] == sorted(keys)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-1e3, 1e3)), min_size=1, max_size=30))
def test_unscaling_inverts_scaling(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    lo, hi = ranges_dict(fit_ranges(df, ["x"]))["x"]
    back = df.select("x", unscale(scale("x", lo, hi), lo, hi).alias("b")).collect()
    for r in back:
        if r["x"] is None:
            assert r["b"] is None
        elif hi != lo:
            assert abs(r["b"] - r["x"]) <= 1e-9 * max(1.0, abs(r["x"]))
