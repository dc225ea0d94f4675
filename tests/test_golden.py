"""Small hand-checked cases of the panel operators: a three-record, three-day panel whose
weather value of record r, day d, variable v (all 0-based) is 100r + 10d + v."""

import math

import pytest
from pyspark.sql import functions as F

from fieldcast.functions import calendar as C
from fieldcast.functions.series import WEATHER_VARIABLES as W
from fieldcast.operators import frames as FR
from fieldcast.operators import quantiles as Q
from fieldcast.operators.panel import attach, replicate_rows
from fieldcast.operators.positions import global_positions, shuffled_positions, split_by_fraction
from fieldcast.operators.scaling import apply_label_codes, fit_label_codes, fit_ranges, ranges_dict, scale, unscale
from fieldcast.operators.summaries import collect_in_order, crosstab_counts, group_means, season_means
from fieldcast.sources.schemas import WEATHER_SCHEMA
from fieldcast.sources.traits import current_traits
from fieldcast.sources.weather import current_weather, daily_rows, landed_weather


@pytest.fixture(scope="module")
def panel(spark):
    rows = [(r, [[float(100 * r + 10 * d + v) for v in range(7)] for d in range(3)], None) for r in range(3)]
    return spark.createDataFrame(rows, WEATHER_SCHEMA)


@pytest.fixture(scope="module")
def traits(spark):
    rows = [(0, "3.0", "1.0", '"NC"', "2004.0", "7.0", 50.0), (1, "-1.0", "2.0", '"AR"', "2004.0", "9.0", 40.0),
            (2, "3.0", "3.0", '"NC"', "2005.0", "7.0", 60.0)]
    df = spark.createDataFrame(rows, "record_id long, maturity_group string, genotype_id string, state string, "
                                     "year string, location string, yield_value double")
    typed = current_traits(df.drop("yield_value").withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))
    return typed.join(df.select("record_id", "yield_value"), "record_id")


def landed(panel):
    return landed_weather(current_weather(panel))


def test_flatten_gives_record_by_day_rows(panel):
    daily = daily_rows(landed(panel))
    assert daily.count() == 9
    row = daily.where("record_id = 1 AND day = 2").first()
    assert row["adni"] == 110 and row["avg_sur"] == 116


def test_calendar_labels_ignore_leap_years(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (214,)], "day int")
    got = df.select(C.day_of_year("day").alias("doy"), C.month_day_label("day").alias("md")).collect()
    assert [(r["doy"], r["md"]) for r in got] == [(91, "04-01"), (92, "04-02"), (93, "04-03"), (304, "10-31")]


def test_cluster_lookup_maps_every_genotype(spark, traits):
    clusters = spark.createDataFrame([(1, 5), (2, 0), (3, 8)], "genotype_id int, cluster int")
    got = attach(traits, clusters, key="genotype_id").orderBy("record_id").select("cluster").collect()
    assert [r[0] for r in got] == [5, 0, 8]


def test_attaching_static_columns_keeps_one_row_per_day(panel, traits):
    daily = daily_rows(landed(panel))
    assert attach(daily, traits.select("record_id", "state")).count() == 9


def test_season_means(panel):
    got = season_means(landed(panel)).orderBy("record_id").select("adni").collect()
    assert [r[0] for r in got] == [10.0, 110.0, 210.0]


def test_group_means_by_year(traits):
    got = {r["year"]: r["yield_value"] for r in group_means(traits, "year", ["yield_value"]).collect()}
    assert got == {2004: 45.0, 2005: 60.0}


def test_lists_keep_duplicates_in_record_order(traits):
    got = {r["state"]: r["mg"] for r in collect_in_order(traits, "state", "maturity_group", "record_id", "mg").collect()}
    assert got == {"NC": [3, 3], "AR": [-1]}


def test_crosstab_fills_empty_cells(traits):
    cells = {(r["maturity_group"], r["state"]): r["n"]
             for r in crosstab_counts(traits, "maturity_group", "state", list(range(-1, 9))).collect()}
    assert len(cells) == 20 and cells[(3, "NC")] == 2 and cells[(-1, "AR")] == 1
    assert sum(cells.values()) == 3


def test_label_codes_sort_by_text_not_frequency(traits):
    codes = {r["state"]: r["code"] for r in fit_label_codes(traits, "state").collect()}
    assert codes == {"AR": 0, "NC": 1}


def test_unseen_label_gets_vocabulary_size(spark, traits):
    codes = fit_label_codes(traits, "state")
    df = spark.createDataFrame([("AR",), ("QC",), (None,)], "state string")
    got = {r["state"]: r["c"] for r in apply_label_codes(df, "state", codes, "c").collect()}
    assert got == {"AR": 0, "QC": 2, None: None}


def test_minmax_scaling_and_inverse(traits):
    r = ranges_dict(fit_ranges(traits, ["yield_value"]))["yield_value"]
    got = traits.orderBy("record_id").select(scale("yield_value", *r).alias("s")).collect()
    assert [x[0] for x in got] == [0.5, 0.0, 1.0]
    back = traits.select("yield_value", unscale(scale("yield_value", *r), *r).alias("b")).collect()
    assert all(math.isclose(x[0], x[1]) for x in back)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    r = ranges_dict(fit_ranges(df, ["x"]))["x"]
    assert [row[0] for row in df.select(scale("x", *r)).collect()] == [0.0, 0.0, None]


@pytest.mark.parametrize("n_in,n_out,rows", [(1, 1, 6), (2, 1, 3), (1, 2, 3)])
def test_supervised_frame_stays_inside_records(panel, n_in, n_out, rows):
    framed = FR.supervised_frame(daily_rows(landed(panel)), W, n_in=n_in, n_out=n_out)
    assert framed.count() == rows


def test_global_frame_crosses_records(spark, panel):
    land = landed(panel)
    order, _ = global_positions(land.select("record_id"), ["record_id"])
    last = land.select("record_id", *[F.get(F.element_at("series", -1), i).alias(c) for i, c in enumerate(W)])
    framed = FR.previous_row_frame(daily_rows(land), order, W, last_values=last)
    assert framed.count() == 8
    assert framed.where("record_id = 1 AND day = 1").first()["adni_lag1"] == 20.0


def test_seeded_shuffle_and_split(panel):
    pos, total = shuffled_positions(landed(panel).select("record_id"), seed=42)
    order = [r["record_id"] for r in pos.orderBy("position").collect()]
    assert order == [1, 2, 0]
    split = {r["record_id"]: r["split"] for r in split_by_fraction(pos, total, 0.8).collect()}
    assert split == {1: "train", 2: "train", 0: "validation"}


def test_box_statistics(spark):
    df = spark.createDataFrame([("g", float(v), i) for i, v in enumerate([10, 20, 30, 40, 50, 200])],
                               "g string, y double, id int")
    box = Q.box_stats(df, "g", "y").first()
    assert (box["q1"], box["median"], box["q3"]) == (22.5, 35.0, 47.5)
    assert (box["lower_whisker"], box["upper_whisker"], box["n_outliers"]) == (10.0, 50.0, 1)
    out = Q.box_outliers(df, "g", "y", "id").collect()
    assert [(r["y"], r["side"]) for r in out] == [(200.0, "high")]


def test_replicate_rows(spark):
    assert replicate_rows(spark.range(3), 214).count() == 642


def test_series_windows(panel):
    got = FR.series_windows(landed(panel), 2, 7).where("record_id = 0 AND day = 3").first()
    assert got["window"][0][0] == 10.0 and got["window"][1][0] == 20.0


def test_select_group_and_drop_incomplete(spark, traits):
    from fieldcast.operators.panel import drop_incomplete, select_group
    rows = select_group(traits, "state", "NC", ["maturity_group", "yield_value"]).collect()
    assert sorted(tuple(r) for r in rows) == [(3, 50.0), (3, 60.0)]
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 1.0), (None, 1.0)], "a double, b double")
    assert drop_incomplete(df, ["a", "b"]).count() == 1


def test_step_index_counts_within_records(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (2, 9)], "record_id long, day int")
    got = {(r["record_id"], r["day"]): r["step"] for r in FR.step_index(df).collect()}
    assert got == {(1, 3): 1, (1, 5): 2, (2, 9): 1}
