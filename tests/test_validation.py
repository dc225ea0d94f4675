"""Validation and typing of raw deliveries, including odd rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from fieldcast.functions.text import parse_int, strip_quotes
from fieldcast.plans.ingest import land_weather
from fieldcast.sources.schemas import TRAITS_SCHEMA, WEATHER_SCHEMA
from fieldcast.sources.tables import latest_rows
from fieldcast.sources.traits import trait_rejects
from fieldcast.sources.weather import current_weather, landed_weather, weather_rejects

T0 = dt.datetime(2010, 1, 1)
T1 = dt.datetime(2011, 1, 1)
NAN = float("nan")


def test_latest_delivery_wins_and_copies_count_once(spark):
    rows = [(1, [[1.0] * 7], T0), (1, [[2.0] * 7], T1), (1, [[2.0] * 7], T1), (2, None, T0)]
    cur = current_weather(spark.createDataFrame(rows, WEATHER_SCHEMA)).orderBy("record_id").collect()
    assert len(cur) == 2 and cur[0]["series"] == [[2.0] * 7] and cur[1]["reason"] == "null_series"


def test_invalid_newer_delivery_is_not_replaced_by_older_valid_one(spark):
    rows = [(1, [[1.0] * 7], T0), (1, [[1.0] * 6], T1)]
    cur = current_weather(spark.createDataFrame(rows, WEATHER_SCHEMA))
    assert landed_weather(cur).count() == 0
    assert weather_rejects(cur).first()["reason"] == "bad_day_width"


def test_rejection_rules_in_order(spark):
    rows = [(1, None, T0), (2, [], T0), (3, [[1.0] * 7] * 215, T0), (4, [[1.0] * 7, [1.0] * 8], T0),
            (5, [None, [None, NAN, 1.0, 1.0, 1.0, 1.0, 1.0]], T0), (6, [[1.0] * 7] * 214, T0)]
    cur = current_weather(spark.createDataFrame(rows, WEATHER_SCHEMA))
    got = {r["record_id"]: r["reason"] for r in cur.collect()}
    assert got == {1: "null_series", 2: "no_days", 3: "too_many_days", 4: "bad_day_width", 5: None, 6: None}
    five = cur.where("record_id = 5").first()["series"]
    assert five[0] is None and five[1][0] is None and five[1][1] is None


def test_trait_text_parsing(spark):
    df = spark.createDataFrame([("3.0",), ("-1.0",), (" 2417.0 ",), ("abc",), (None,), ("-1.7",), ("1e3",)], "t string")
    assert [r[0] for r in df.select(parse_int("t")).collect()] == [3, -1, 2417, None, None, -1, None]


def test_state_quotes_and_blanks(spark):
    df = spark.createDataFrame([('"AR"',), ('"GA" ',), ("IA",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_quotes("s")).collect()] == ["AR", "GA", "IA", None]


def test_trait_rejects_report_first_failing_field(spark):
    rows = [(1, "x", "y", '"AR"', "2004.0", "1.0", T0), (2, "3.0", None, '"AR"', "z", "1.0", T0),
            (3, "3.0", "5.0", '"AR"', "2004.0", "bad", T0)]
    df = latest_rows(spark.createDataFrame(rows, TRAITS_SCHEMA))
    got = {r["record_id"]: (r["field"], r["raw_value"]) for r in trait_rejects(df).collect()}
    assert got == {1: ("maturity_group", "x"), 2: ("genotype_id", None)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], WEATHER_SCHEMA)
    assert landed_weather(current_weather(empty)).count() == 0
    assert current_weather(empty).where(F.col("reason").isNotNull()).count() == 0


def test_highest_genotype_maps_to_its_cluster(spark, small_dir):
    from fieldcast.operators.panel import attach
    from fieldcast.plans.common import clusters
    dims = clusters(spark, small_dir)
    top = dims.agg(F.max("genotype_id")).first()[0]
    want = dims.where(F.col("genotype_id") == top).first()["cluster"]
    rows = [(1, "1.0", f"{top}.0", '"AR"', "2004.0", "1.0", T0), (2, "1.0", f"{top + 1}.0", '"AR"', "2004.0", "1.0", T0)]
    from fieldcast.sources.traits import current_traits
    got = {r["record_id"]: r["cluster"] for r in attach(current_traits(spark.createDataFrame(rows, TRAITS_SCHEMA)),
                                                         dims, key="genotype_id").collect()}
    assert got == {1: want, 2: None}


def test_empty_weather_tables_land_no_rows(spark, tmp_path):
    for name in ("weather_train", "weather_test"):
        spark.createDataFrame([], WEATHER_SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    landed, rejected = land_weather(spark, str(tmp_path))
    assert landed.count() == 0 and rejected.count() == 0
