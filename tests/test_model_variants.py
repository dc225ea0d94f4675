"""The model jobs beside the daily one: every expected row once, finite predictions, and an
error not far above that of always predicting the training median. Splits are smaller where the
tables are short."""

import os

import pytest
from pyspark.sql import functions as F
from fieldcast.plans.common import yields_current
from fieldcast.plans.features import DailyFeatures


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture(scope="module")
def large_folder(test_data_dir):
    return os.path.join(test_data_dir, "sf0.1")


def checked(spark, folder, preds, keys, bar):
    """Asserts unique keys and finite predictions; returns the records predicted."""
    assert preds.count() == preds.select(*keys).distinct().count() > 0
    assert preds.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    records = preds.select("record_id").distinct()
    rest = yields_current(spark, folder).join(records, "record_id", "left_anti").where("yield_value is not null")
    median = rest.agg(F.percentile("yield_value", 0.5)).first()[0]
    error, base = preds.agg(F.avg(F.abs(F.col("yield_value") - F.col("prediction"))),
                            F.avg(F.abs(F.col("yield_value") - F.lit(median)))).first()
    assert error <= bar * base, (error, base)
    return records


def test_window_features_are_the_days_before(spark, small_dir):
    feats = DailyFeatures(spark, small_dir)
    single = {(r["record_id"], r["day"]): r["features"] for r in feats.model_rows.collect()}
    rows = feats.window_rows(3).limit(500).collect()
    assert rows
    for r in rows:
        assert r["features"] == [single[r["record_id"], r["day"] - back] for back in (2, 1, 0)]
