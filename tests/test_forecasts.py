"""Forecasts within the season and yield ranges: complete, honest and good enough."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcast.plans import forecast
from fieldcast.plans.common import yields_current
from fieldcast.plans.features import record_split


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return os.path.join(test_data_dir, "sf0.1")


@pytest.fixture(scope="module")
def known(spark, folder):
    yields = yields_current(spark, folder).where(F.col("yield_value").isNotNull())
    return record_split(spark, folder).join(yields, "record_id").select("record_id", "split", "yield_value").toPandas()


def test_forecasts_at_every_month_end_beat_the_median(spark, folder, known):
    rows = forecast.in_season_forecast(spark, folder).toPandas()
    validation, median = known[known.split == "validation"], known[known.split == "train"].yield_value.median()
    assert len(rows) == 7 * len(validation) == len(rows.drop_duplicates(["record_id", "forecast_day"]))
    assert set(rows.record_id) == set(validation.record_id) and np.isfinite(rows.prediction).all()
    base = (validation.yield_value - median).abs().mean()
    errors = (rows.yield_value - rows.prediction).abs().groupby(rows.forecast_day).mean()
    assert (errors <= 0.9 * base).all(), errors / base


def test_ranges_hold_nine_yields_of_ten(spark, folder, known):
    rows = forecast.yield_ranges(spark, folder).toPandas()
    test_records = spark.read.parquet(os.path.join(folder, "traits_test.parquet")).select("record_id").distinct().count()
    held = rows[rows.dataset == "validation"]
    assert sorted(held.record_id) == sorted(known[known.split == "validation"].record_id)
    assert (rows.dataset == "test").sum() == test_records and rows[rows.dataset == "test"].yield_value.isna().all()
    assert np.isfinite(rows[["prediction", "lower", "upper"]]).all(axis=None)
    assert ((rows.lower <= rows.prediction) & (rows.prediction <= rows.upper)).all()
    assert 0.85 <= ((held.lower <= held.yield_value) & (held.yield_value <= held.upper)).mean() <= 0.95
    spread = known[known.split == "train"].yield_value.quantile([0.05, 0.95])
    assert (held.upper - held.lower).mean() <= 0.9 * (spread[0.95] - spread[0.05])
