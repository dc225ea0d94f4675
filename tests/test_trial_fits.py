"""Adjusted yields against a dense solution, forecasts without a look ahead, and histories and
spells on small rows made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcast.operators.two_way import row_effects
from fieldcast.plans import forecast
from fieldcast.plans.history import as_of, known_periods
from fieldcast.plans.seasons import longest_spell
from fieldcast.plans.trials import _environment_records, adjusted_genotype_yields


def dense_effects(records, reference):
    """Least squares with one column for each row and column of the table, component by component."""
    rows, columns = sorted({r for r, _, _ in records}), sorted({c for _, c, _ in records})
    linked, before = {reference}, None
    while linked != before:
        before = set(linked)
        met = {c for r, c, _ in records if r in linked}
        linked |= {r for r, c, _ in records if c in met}
    own = [r for r in records if r[0] in linked]
    design = np.zeros((len(own), len(rows) + len(columns)))
    for i, (r, c, _) in enumerate(own):
        design[i, rows.index(r)] = design[i, len(rows) + columns.index(c)] = 1
    effects = np.linalg.lstsq(design, np.array([v for _, _, v in own]), rcond=None)[0]
    return {r: effects[rows.index(r)] - effects[rows.index(reference)] if r in linked else None for r in rows}


@pytest.mark.parametrize("per_row", [1, 3, 12])
def test_effects_match_a_dense_solution(spark, per_row):
    rng = np.random.default_rng(per_row)
    records = [(int(r), int(c), float(30 + r % 7 + 3 * (c % 5) + rng.normal())) for r in range(60)
               for c in rng.integers(0, 40, per_row)] + [(0, c, 30.0) for c in range(0, 30, 3)] + [(99, 77, 1.0), (98, 77, 2.0)]
    found = row_effects(spark.createDataFrame(records, "g int, e int, y double"), "g", ["e"], "y", 0).collect()
    wanted = dense_effects(records, 0)
    assert {r["g"] for r in found} == set(wanted)
    for r in found:
        assert (r["effect"] is None) == (wanted[r["g"]] is None)
        if r["effect"] is not None:
            assert r["effect"] == pytest.approx(wanted[r["g"]], abs=1e-6)
        assert r["n_records"] == sum(g == r["g"] for g, _, _ in records)
        assert r["n_columns"] == len({e for g, e, _ in records if g == r["g"]})


def test_without_the_reference_there_are_no_effects(spark):
    found = row_effects(spark.createDataFrame([(1, 1, 2.0)], "g int, e int, y double"), "g", ["e"], "y", 5).collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, None)]


def test_adjusted_yields_on_the_tables(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.01")
    records = [(r["genotype_id"], (r["location"], r["year"]), r["yield_value"]) for r in _environment_records(spark, folder).collect()]
    wanted = dense_effects(records, 2417)
    check = np.mean([v for g, _, v in records if g == 2417])
    found = {r["genotype_id"]: r["adjusted_yield"] for r in adjusted_genotype_yields(spark, folder).collect()}
    assert found.keys() == wanted.keys() and found[2417] == pytest.approx(check)
    for g, effect in wanted.items():
        assert found[g] == (None if effect is None else pytest.approx(effect + check, abs=1e-5))


def test_forecasts_see_no_later_yields(spark, test_data_dir, monkeypatch):
    folder, read = os.path.join(test_data_dir, "sf0.01"), forecast.yielded_records
    before = {r["record_id"]: r for r in forecast.forecast_next_season(spark, folder).collect()}
    years = sorted({r["year"] for r in before.values()})
    cut = years[len(years) // 2]
    changed = F.when(F.col("year") >= cut, F.col("yield_value") * 3 + 100).otherwise(F.col("yield_value"))
    monkeypatch.setattr(forecast, "yielded_records", lambda *a: read(*a).withColumn("yield_value", changed))
    after = {r["record_id"]: r for r in forecast.forecast_next_season(spark, folder).collect()}
    assert before.keys() == after.keys()
    early = [k for k, r in before.items() if r["year"] <= cut]
    np.testing.assert_allclose([after[k]["prediction"] for k in early], [before[k]["prediction"] for k in early], rtol=1e-9)
    assert np.isfinite([r["prediction"] for r in before.values()]).all()


def test_forecasts_beat_the_median_of_earlier_years(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.1")
    rows = forecast.forecast_next_season(spark, folder).toPandas()
    known = forecast.yielded_records(spark, folder).select("record_id", "year", "yield_value").toPandas()
    assert sorted(rows.record_id) == sorted(known[known.year > known.year.min()].record_id)
    sure = rows[rows.n_train >= 1000]
    medians = {y: known[known.year < y].yield_value.median() for y in sure.year.unique()}
    assert (rows.n_train == rows.year.map(lambda y: (known.year < y).sum())).all()
    assert len(sure) >= 100
    assert (sure.yield_value - sure.prediction).abs().mean() <= 0.9 * (sure.yield_value - sure.year.map(medians)).abs().mean()


def test_history_merges_late_repeated_and_simultaneous_deliveries(spark):
    t = [dt.datetime(2010, 1, d) for d in range(1, 8)]
    traits = [(1, t[1], "a"), (1, t[1], "a"), (1, t[3], "b"), (1, t[4], "b"), (2, t[2], None)]
    yields = [(1, t[0], 5.0), (1, t[3], 6.0), (1, t[5], None), (3, t[6], None), (1, t[2], 5.0)]
    logs = {"traits": spark.createDataFrame(traits, "record_id int, loaded_at timestamp_ntz, state string"),
            "yields": spark.createDataFrame(yields, "record_id int, loaded_at timestamp_ntz, yield_value double")}
    history = known_periods(logs)
    assert sorted(map(tuple, history.collect())) == [
        (1, t[0], t[1], None, 5.0), (1, t[1], t[3], "a", 5.0), (1, t[3], t[5], "b", 6.0), (1, t[5], None, "b", None),
        (2, t[2], None, None, None), (3, t[6], None, None, None)]
    assert sorted(map(tuple, as_of(history, t[4]).select("record_id", "state", "yield_value").collect()))[0] == (1, "b", 6.0)


@pytest.mark.parametrize("rain, wanted", [
    ([0, 0, 1, 0, 0], (2, 1)), ([1, 0, None, 0, 0, 0], (3, 4)), ([1, 2], (0, None)), ([None], (0, None)), ([0, 1, 0, 0, 1, 0, 0], (2, 3))])
def test_longest_spell(spark, rain, wanted):
    row = spark.createDataFrame([([None if v is None else float(v) for v in rain],)], "v array<double>")
    assert tuple(row.select(longest_spell(F.col("v"), lambda v: v == 0).alias("s")).first()["s"]) == wanted
