"""Streaming upserts over deliveries split into files that arrive out of order, with the
job stopped and restarted between arrivals. All rows here are made up for the test."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fieldcast.plans import ingest
from fieldcast.sources.schemas import TRAITS_SCHEMA, WEATHER_SCHEMA, YIELD_SCHEMA
from fieldcast.streaming import jobs

T = [dt.datetime(2010, 1, 1) + dt.timedelta(days=i) for i in range(5)]


def _write(spark, rows, schema, folder, name):
    """Land one delivery file of made-up rows in a stream's source folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_yield_upsert_keeps_latest_across_restarts(spark):
    src = tempfile.mkdtemp(prefix="yield-src-")
    root = os.path.join(tempfile.mkdtemp(prefix="yield-target-"), "t")
    # Newest delivery first, then an older one that must change nothing.
    _write(spark, [(1, 10.0, T[2]), (2, 20.0, T[1])], YIELD_SCHEMA, src, "a")
    first = jobs.stream_yield_upsert(spark, "", root=root, paths={"yield_train": src})
    assert {r["record_id"]: r["yield_value"] for r in first.collect()} == {1: 10.0, 2: 20.0}
    _write(spark, [(1, 99.0, T[0]), (2, None, T[3]), (2, None, T[3]), (3, float("nan"), T[0])], YIELD_SCHEMA,
           src, "b")
    second = jobs.stream_yield_upsert(spark, "", root=root, paths={"yield_train": src})
    assert {r["record_id"]: r["yield_value"] for r in second.collect()} == {1: 10.0, 2: None, 3: None}


def test_weather_ingest_drops_record_whose_newer_delivery_is_invalid(spark):
    src_tr, src_te = tempfile.mkdtemp(prefix="wtr-"), tempfile.mkdtemp(prefix="wte-")
    root = os.path.join(tempfile.mkdtemp(prefix="w-target-"), "t")
    _write(spark, [(1, [[1.0] * 7], T[0]), (2, [[2.0] * 7], T[0])], WEATHER_SCHEMA, src_tr, "a")
    _write(spark, [(1, [[5.0] * 7], T[0])], WEATHER_SCHEMA, src_te, "a")
    paths = {"weather_train": src_tr, "weather_test": src_te}
    got = jobs.stream_weather_ingest(spark, "", root=root, max_files_per_trigger=1, paths=paths)
    assert got.count() == 3
    _write(spark, [(1, [[1.0] * 6], T[1]), (2, [[3.0] * 7], T[2]), (2, [[9.0] * 7], T[1])], WEATHER_SCHEMA,
           src_tr, "b")
    got = jobs.stream_weather_ingest(spark, "", root=root, max_files_per_trigger=1, paths=paths)
    rows = {(r["dataset"], r["record_id"]): r["series"][0][0] for r in got.collect()}
    assert rows == {("train", 2): 3.0, ("test", 1): 5.0}


def test_daily_table_rebuilds_record_when_traits_arrive_late(spark):
    srcs = {n: tempfile.mkdtemp(prefix=f"{n}-") for n in ("weather_train", "traits_train", "yield_train")}
    root = os.path.join(tempfile.mkdtemp(prefix="d-target-"), "t")
    clusters = tempfile.mkdtemp(prefix="dims-")
    spark.createDataFrame([(7, 3)], "genotype_id int, cluster int").write.parquet(
        os.path.join(clusters, "genotype_cluster.parquet"))
    for name in srcs:
        os.rmdir(srcs[name])
        os.makedirs(srcs[name])
    _write(spark, [(1, [[1.0] * 7, [2.0] * 7], T[0])], WEATHER_SCHEMA, srcs["weather_train"], "a")
    _write(spark, [(1, 40.0, T[0])], YIELD_SCHEMA, srcs["yield_train"], "a")
    _write(spark, [(9, "1.0", "7.0", '"AR"', "2004.0", "1.0", T[0])], TRAITS_SCHEMA, srcs["traits_train"], "a")
    first = jobs.stream_daily_table(spark, clusters, root=root, paths=srcs)
    assert first.count() == 2 and first.where(F.col("state").isNotNull()).count() == 0
    _write(spark, [(1, "3.0", "7.0", '"NC" ', "2005.0", "2.0", T[1])], TRAITS_SCHEMA, srcs["traits_train"], "b")
    _write(spark, [(1, 45.0, T[2])], YIELD_SCHEMA, srcs["yield_train"], "b")
    second = jobs.stream_daily_table(spark, clusters, root=root, paths=srcs).orderBy("day").collect()
    assert len(second) == 2
    assert [(r["state"], r["maturity_group"], r["cluster"], r["yield_value"], r["month_day"]) for r in second] == [
        ("NC", 3, 3, 45.0, "04-01"), ("NC", 3, 3, 45.0, "04-02")]


def test_large_batch_after_a_single_row(spark):
    src = tempfile.mkdtemp(prefix="yield-src-")
    root = os.path.join(tempfile.mkdtemp(prefix="yield-target-"), "t")

    def run():
        got = jobs.stream_yield_upsert(spark, "", root=root, paths={"yield_train": src})
        return {r["record_id"]: r["yield_value"] for r in got.collect()}

    _write(spark, [(7, 70.0, T[1])], YIELD_SCHEMA, src, "a")
    assert run() == {7: 70.0}
    _write(spark, [(i, float(i), T[0]) for i in range(3000)], YIELD_SCHEMA, src, "b")
    assert run() == {**{i: float(i) for i in range(3000)}, 7: 70.0}
    assert len(run()) == 3000


def test_streamed_quarantine_equals_batch_quarantine(spark, small_dir):
    _, quarantine = jobs.land_weather_stream(spark, small_dir)
    want = ingest.weather_rejects(spark, small_dir)
    assert sorted(map(tuple, quarantine.collect())) == sorted(map(tuple, want.collect()))


def test_stream_without_deliveries_gives_no_rows(spark):
    assert jobs.stream_yield_upsert(spark, "", paths={"yield_train": tempfile.mkdtemp(prefix="none-")}).count() == 0


def test_files_arriving_one_per_batch(spark):
    src = tempfile.mkdtemp(prefix="traits-src-")
    root = os.path.join(tempfile.mkdtemp(prefix="traits-target-"), "t")
    # Three deliveries of record 1 land out of time order; the latest loaded_at must win.
    _write(spark, [(1, "3.0", "7.0", '"AR"', "2004.0", "1.0", T[2])], TRAITS_SCHEMA, src, "a")
    _write(spark, [(1, "4.0", "7.0", '"AR"', "2004.0", "1.0", T[0])], TRAITS_SCHEMA, src, "b")
    _write(spark, [(1, "5.0", "7.0", 'NC ', "2004.0", "1.0", T[1]), (2, None, "x", '"IA"', "2009.0", None, T[0])],
           TRAITS_SCHEMA, src, "c")
    empty = tempfile.mkdtemp(prefix="traits-test-src-")
    got = jobs.stream_trait_upsert(spark, "", root=root, max_files_per_trigger=1,
                                   paths={"traits_train": src, "traits_test": empty})
    rows = {r["record_id"]: (r["maturity_group"], r["genotype_id"], r["state"]) for r in got.collect()}
    assert rows == {1: (3, 7, "AR"), 2: (None, None, "IA")}


def _files(root, buckets):
    """The data files of the daily table by partition."""
    table = os.path.join(root, f"daily_{buckets}")
    return {p: sorted(f for f in os.listdir(os.path.join(table, p)) if f.endswith(".parquet"))
            for p in os.listdir(table) if p.startswith("bucket=")}


def test_daily_table_rebuilds_only_partitions_with_news(spark):
    srcs = {n: tempfile.mkdtemp(prefix=f"{n}-") for n in ("weather_train", "traits_train", "yield_train")}
    root, buckets = os.path.join(tempfile.mkdtemp(prefix="d-target-"), "t"), 8
    dims = tempfile.mkdtemp(prefix="dims-")
    spark.createDataFrame([(7, 3)], "genotype_id int, cluster int").write.parquet(os.path.join(dims, "genotype_cluster.parquet"))

    def run():
        days = jobs.stream_daily_table(spark, dims, root=root, paths=srcs, buckets=buckets)
        return {(r["record_id"], r["day"]): (r["ap"], r["yield_value"]) for r in days.collect()}, _files(root, buckets)

    _write(spark, [(i, [[1.0] * 7] * 2, T[0]) for i in range(20)], WEATHER_SCHEMA, srcs["weather_train"], "a")
    _write(spark, [(i, "1.0", "7.0", "AR", "2010", "3", T[0]) for i in range(20)], TRAITS_SCHEMA, srcs["traits_train"], "a")
    _write(spark, [(i, 40.0, T[0]) for i in range(20)], YIELD_SCHEMA, srcs["yield_train"], "a")
    rows, before = run()
    assert len(rows) == 40 and set(rows.values()) == {(1.0, 40.0)}
    again, same = run()
    assert again == rows and same == before
    # One yield is corrected, and an older delivery changes nothing.
    _write(spark, [(5, 55.0, T[2])], YIELD_SCHEMA, srcs["yield_train"], "b")
    _write(spark, [(6, 99.0, T[0] - dt.timedelta(days=1))], YIELD_SCHEMA, srcs["yield_train"], "c")
    rows, after = run()
    assert rows[5, 1] == rows[5, 2] == (1.0, 55.0) and rows[6, 1] == (1.0, 40.0) and len(rows) == 40
    assert sum(after[p] != before[p] for p in before) == 1
    # Records whose current weather is malformed leave the table, even the last ones of a partition.
    _write(spark, [(i, [[1.0] * 6], T[3]) for i in range(1, 20)], WEATHER_SCHEMA, srcs["weather_train"], "d")
    assert {k[0] for k in run()[0]} == {0}


def test_scoring_stream_follows_deliveries_and_never_refits(spark, small_dir, monkeypatch):
    srcs = {n: tempfile.mkdtemp(prefix=f"{n}-") for n in ("weather_test", "traits_test")}
    root = os.path.join(tempfile.mkdtemp(prefix="s-target-"), "t")

    def run():
        rows = jobs.stream_yield_scoring(spark, small_dir, root=root, paths=srcs).collect()
        assert len({r["record_id"] for r in rows}) == len(rows)
        return {r["record_id"]: (r["inputs_at"], r["prediction"]) for r in rows}

    good, warm = [[400.0, 3.0, 70.0, 400.0, 28.0, 15.0, 21.0]] * 9, [[400.0, 3.0, 40.0, 400.0, 38.0, 25.0, 31.0]] * 9
    _write(spark, [(1, good, T[0]), (2, good, T[1]), (3, None, T[0]), (4, good, T[0])], WEATHER_SCHEMA, srcs["weather_test"], "a")
    _write(spark, [(i, "3.0", "7.0", "AR", "2010", "3", T[0]) for i in (1, 2)] + [(3, None, "x", "??", "y", None, T[2])],
           TRAITS_SCHEMA, srcs["traits_test"], "a")
    first = run()
    assert first.keys() == {1, 2, 3} and first[1][1] == first[2][1]
    assert (first[1][0], first[2][0], first[3][0]) == (T[0], T[1], T[2])
    monkeypatch.setattr(jobs, "fit_record_model", None)
    _write(spark, [(1, warm, T[3])], WEATHER_SCHEMA, srcs["weather_test"], "b")
    _write(spark, [(4, "3.0", "7.0", "AR", "2010", "3", T[0])], TRAITS_SCHEMA, srcs["traits_test"], "b")
    second = run()
    assert second.keys() == {1, 2, 3, 4} and second[4][1] == second[2][1] == first[2][1]
    assert second[1][0] == T[3] and second[1][1] != first[1][1]
