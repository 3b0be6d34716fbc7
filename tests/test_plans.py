"""Physical plan checks: what each report must not do at scale."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from marketlens.operators import revisions
from marketlens.plans import jobs, store
from marketlens.sources.tables import latest_rows, read_table

REPORTS = [
    "reporting_tests",
    "market_comparison",
    "market_flags",
    "network_comparison",
    "daily_kit_rates",
    "kit_rate_comparison",
    "kit_difference_flags",
    "daily_metrics_by_period",
    "device_nr_share_by_period",
    "failure_streaks",
    "single_device_streaks",
    "drive_sessions",
    "auto_checks",
    "dq_checks",
    "blocklist_rate",
    "exclusion_summary",
    "layer3_review_sample",
    "test_type_mix_comparison",
    "collection_set_overview",
    "duplicate_upload_report",
]

FORBIDDEN = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "Exchange SinglePartition",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_forbidden_operators(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.blocklist_rate(spark, small_dir))
    assert "friendly_name" not in plan and "dl_speed" not in plan


def test_latest_version_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.blocklist_rate(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_sample_keeps_top_rows_per_task_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.layer3_review_sample(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_ingest_is_idempotent_and_rejects_schema_drift(spark, small_dir, work_dir):
    sets = read_table(spark, small_dir, "collection_sets")
    path = os.path.join(small_dir, "field_tests.parquet")
    first = store.ingest_field_tests(spark, path, sets, work_dir)
    n1 = first.count()
    second = store.ingest_field_tests(spark, path, sets, work_dir)
    assert second.count() == n1
    assert second.select("test_id").distinct().count() == n1
    drifted = os.path.join(work_dir, "drifted")
    spark.read.parquet(path).withColumn("device_id", F.lit("x")).write.parquet(drifted)
    with pytest.raises(store.SchemaMismatch):
        store.read_uploads(spark, drifted)


def test_duplicate_uploads_are_shuffled_as_digests(spark, small_dir):
    plan = _plan(jobs.duplicate_upload_report(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2 and "hashpartitioning(test_id" in plan


def test_few_decisions_reach_the_tests_without_moving_them(spark, small_dir):
    tests, decisions = read_table(spark, small_dir, "field_tests"), read_table(spark, small_dir, "test_revisions")
    plan = _plan(revisions.revised_tests(tests, decisions, small=True))
    assert plan.count("Join") == 1 and "BroadcastHashJoin" in plan


def test_daily_values_are_computed_once_for_both_periods(spark, small_dir):
    plan = jobs.daily_metrics_by_period(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    filters = {re.sub(r"#\d+L?", "", line).strip(" :+-") for line in plan.splitlines() if "Filter" in line and "_version" in line}
    assert len(filters) == 1


def test_only_repeated_tests_are_put_in_order(spark):
    """Of three tests one was uploaded twice, and one of its uploads a second time."""
    rows = [(1, 1, "a"), (2, 1, "old"), (2, 2, "new"), (2, 2, "new"), (3, 5, None)]
    uploads = spark.createDataFrame(rows, "test_id long, uploaded_at long, remark string")
    found = latest_rows(uploads)
    assert sorted(found.collect()) == [(1, 1, "a"), (2, 2, "new"), (3, 5, None)]
    plan = _plan(found)
    assert "Union" in plan and "BroadcastHashJoin" in plan.split("WindowGroupLimit")[-1]
    assert latest_rows(uploads.limit(0)).count() == 0


def test_whole_rows_of_reports_and_store_are_not_sorted_before_the_shuffle(spark, small_dir, work_dir, monkeypatch):
    written = []
    monkeypatch.setattr(store, "_put", lambda tests, *_: written.append(tests))
    sets = read_table(spark, small_dir, "collection_sets")
    store.ingest_field_tests(spark, os.path.join(small_dir, "field_tests.parquet"), sets, work_dir)
    for df in (written[0], jobs.reporting_tests(spark, small_dir)):
        assert "Union" in _plan(df)
