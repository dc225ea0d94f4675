"""Physical plans: filters and columns reach the Parquet scan, windows are partitioned by
record, and dimensions are broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from fieldcast.plans import explore, features, ingest, quality, tables
from fieldcast.plans.common import daily_weather


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(daily_weather(spark, small_dir).where(F.col("record_id") == 0))
    assert "PushedFilters: [IsNotNull(record_id), EqualTo(record_id,0)]" in plan


def test_frames_use_windows_partitioned_by_record(spark, small_dir):
    plan = _plan(features.supervised_frame(spark, small_dir))
    assert "Window" in plan and "SinglePartition" not in plan


def test_cluster_dimension_is_broadcast(spark, small_dir):
    plan = _plan(explore.cluster_mean_yield(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_trait_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(explore.mean_yield_by_year(spark, small_dir))
    assert "ReadSchema: struct<record_id:bigint,year:string,loaded_at:timestamp_ntz>" in plan


def test_first_rows_cut_inside_a_record(spark, small_dir):
    n = 1000
    got = tables.first_daily_rows(spark, small_dir, n_rows=n)
    rows = got.orderBy("record_id", "day").collect()
    want = daily_weather(spark, small_dir).orderBy("record_id", "day").limit(n).collect()
    assert [(r["record_id"], r["day"]) for r in rows] == [(r["record_id"], r["day"]) for r in want]


def test_training_table_shuffles_once_per_raw_table(spark, small_dir):
    plan = _plan(tables.training_table(spark, small_dir))
    exchanges = plan.count("Exchange hashpartitioning")
    assert exchanges <= 3, plan
    generate = plan.index("Generate")
    assert "Exchange hashpartitioning" not in plan[:generate], plan


@pytest.mark.parametrize("job", [
    explore.season_means, explore.state_season_summary, explore.location_year_season_means,
    explore.season_correlation_matrix, quality.panel_shape, quality.weather_quality_report, quality.record_coverage,
    quality.redelivered_records, ingest.weather_rejects, tables.daily_calendar, features.record_shuffle_order,
    features.record_split], ids=lambda job: job.__name__)
def test_series_are_reduced_before_the_shuffle(spark, small_dir, job):
    lines = _plan(job(spark, small_dir)).splitlines()
    assert not [line for line in lines if "Aggregate(" in line and re.search(r"\bseries#", line)]
