"""Encoders and scalers are fitted on training-split rows only, the label and record id
never enter the features, and relational jobs keep all work in the JVM."""

from pyspark.sql import functions as F

from fieldcast.plans import explore, tables
from fieldcast.plans.features import MODEL_FEATURES, DailyFeatures


def test_ranges_come_from_training_split_rows(spark, small_dir):
    feats = DailyFeatures(spark, small_dir)
    train = feats.training.join(feats.split.where("split = 'train'").select("record_id"), "record_id")
    want = train.agg(F.min("arh"), F.max("arh"), F.min("yield_value"), F.max("yield_value")).first()
    got = feats.range_values
    assert got["arh"] == (want[0], want[1]) and got["yield_value"] == (want[2], want[3])


def test_model_features_exclude_label_and_key(spark, small_dir):
    assert "yield_value" not in MODEL_FEATURES and "record_id" not in MODEL_FEATURES
    frame = DailyFeatures(spark, small_dir).model_input
    assert frame.where(F.size("features") != len(MODEL_FEATURES)).count() == 0
    assert frame.where(F.col("day") < 2).count() == 0


def test_state_codes_come_from_training_records(spark, small_dir):
    feats = DailyFeatures(spark, small_dir)
    n_train = feats.split.where("split = 'train'").count()
    assert feats.state_codes.agg(F.sum("n_records")).first()[0] <= n_train


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_jobs_have_no_python_stage(spark, small_dir):
    for df in [tables.training_table(spark, small_dir), explore.season_means(spark, small_dir),
               explore.state_season_summary(spark, small_dir)]:
        plan = _plan(df)
        assert "Python" not in plan and "MapInArrow" not in plan and "ArrowEval" not in plan
