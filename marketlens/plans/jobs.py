"""Report jobs: each reads the input tables in a folder and returns a report.

Every function here takes ``(spark, base_dir)``, where ``base_dir`` holds
one Parquet file per input table (``field_tests.parquet``,
``collection_sets.parquet``, ...), and returns a lazy DataFrame covering
every collection set in the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import (
    daily,
    dimensions,
    failures,
    history,
    kits,
    market,
    models,
    network,
    overview,
    prepare,
    quality,
    revisions,
    significance,
    trends,
    triage,
)
from marketlens.plans import review, store
from marketlens.plans.inputs import ReviewInputs
from marketlens.session import new_work_dir
from marketlens.sources.tables import latest_rows


def _inputs(spark: SparkSession, base_dir: str) -> ReviewInputs:
    return ReviewInputs(spark, base_dir)


# -- preparation -------------------------------------------------------------


def previous_collection_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inputs(spark, base_dir).pairs


def reporting_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _inputs(spark, base_dir).tables
    return prepare.reporting_tests(prepare.enriched_tests(latest_rows(t.field_tests), t.collection_sets, t.carriers))


def device_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.device_tests(_inputs(spark, base_dir).enriched)


def excluded_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.excluded_tests(_inputs(spark, base_dir).tests)


# -- market comparison -------------------------------------------------------


def market_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return market.market_comparison(ri.reporting, ri.pairs, ri.tables.collection_sets)


def market_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.market_flags(market_comparison(spark, base_dir))


def significant_market_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    compared = market.market_comparison_with_counts(ri.reporting, ri.pairs, ri.tables.collection_sets)
    return significance.significant_market_changes(compared)


def flag_history(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return history.flag_history(ri.tables.field_tests, ri.tables.collection_sets, ri.tables.carriers, ri.pairs)


def network_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return market.network_comparison(ri.reporting, ri.pairs)


# -- kits --------------------------------------------------------------------


def daily_kit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return kits.daily_kit_rates(_inputs(spark, base_dir).reporting)


def kit_rate_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return kits.kit_rate_comparison(daily_kit_rates(spark, base_dir))


def kit_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    return kits.kit_differences(_inputs(spark, base_dir).reporting)


def kit_difference_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return kits.kit_difference_flags(kit_differences(spark, base_dir))


def kit_pairing_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return kits.kit_pairing_gaps(_inputs(spark, base_dir).reporting)


# -- daily metrics -----------------------------------------------------------


def daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.daily_metrics(_inputs(spark, base_dir).reporting)


def approx_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.approx_daily_metrics(_inputs(spark, base_dir).reporting)


def daily_metrics_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return daily.daily_metrics_by_period(daily.daily_metrics(ri.reporting), ri.members)


def success_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.success_series(daily_metrics_by_period(spark, base_dir))


def speed_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.speed_series(daily_metrics_by_period(spark, base_dir))


def daily_metric_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.daily_metric_outliers(daily_metrics(spark, base_dir))


# -- 5G and bearers ----------------------------------------------------------


def device_nr_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.device_nr_share(device_tests(spark, base_dir))


def device_nr_share_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    shares = network.device_nr_share(prepare.device_tests(ri.enriched))
    return network.device_nr_share_by_period(shares, ri.members)


def speed_by_network_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.speed_by_network_class(_inputs(spark, base_dir).reporting)


def call_bearer_share_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.call_bearer_share_by_device(_inputs(spark, base_dir).reporting)


# -- failures ----------------------------------------------------------------


def failure_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return failures.failure_streaks(_inputs(spark, base_dir).reporting)


def single_device_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return failures.single_device_streaks(failure_streaks(spark, base_dir))


def call_failure_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return failures.call_failure_review(_inputs(spark, base_dir).reporting)


def last_data_test_before_failed_call(spark: SparkSession, base_dir: str) -> DataFrame:
    return failures.last_data_test_before_failed_call(_inputs(spark, base_dir).reporting)


def streak_summary_by_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    streaks = failure_streaks(spark, base_dir)
    return failures.streak_summary_by_carrier(streaks, failures.single_device_streaks(streaks))


def outage_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return failures.outage_clusters(failure_streaks(spark, base_dir))


def drive_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return failures.drive_sessions(_inputs(spark, base_dir).reporting)


def hourly_failure_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return failures.hourly_failure_profile(_inputs(spark, base_dir).reporting)


def failure_hotspot_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return failures.failure_hotspot_hours(_inputs(spark, base_dir).reporting)


def device_health_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return failures.device_health_ranking(ri.reporting, failures.failure_streaks(ri.reporting))


# -- quality -----------------------------------------------------------------


def blocklist_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.blocklist_rate(_inputs(spark, base_dir).tests)


def exclusion_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.exclusion_summary(_inputs(spark, base_dir).tests)


def auto_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.auto_checks(_inputs(spark, base_dir).enriched)


def dq_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dq_checks(_inputs(spark, base_dir).enriched)


# -- overviews and upload audits ---------------------------------------------


def collection_set_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return overview.collection_set_overview(ri.enriched, ri.tables.collection_sets)


def collection_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.collection_progress(_inputs(spark, base_dir).enriched)


def out_of_window_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.out_of_window_tests(_inputs(spark, base_dir).enriched)


def late_upload_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.late_upload_report(_inputs(spark, base_dir).tables.field_tests)


def duplicate_upload_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.duplicate_upload_report(_inputs(spark, base_dir).tables.field_tests)


def reportable_flag_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.reportable_flag_audit(_inputs(spark, base_dir).tests)


def device_identity_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.device_identity_conflicts(_inputs(spark, base_dir).tests)


def employee_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    streaks = failures.failure_streaks(ri.reporting)
    return overview.employee_quality_summary(
        ri.enriched, streaks, failures.single_device_streaks(streaks)
    )


def approx_distinct_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.approx_distinct_devices(_inputs(spark, base_dir).enriched)


def approx_speed_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.approx_speed_percentiles(_inputs(spark, base_dir).reporting)


def exclusion_summary_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.exclusion_summary_by_market(_inputs(spark, base_dir).enriched)


def exclusion_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.exclusion_totals(_inputs(spark, base_dir).enriched)


def frequent_exclusion_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return overview.frequent_exclusion_reasons(_inputs(spark, base_dir).tests)


# -- review decisions --------------------------------------------------------


def apply_test_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the test store, merge the review decisions into it, list the
    decisions about unknown tests, and return every test's revised fields."""
    out_dir = new_work_dir(spark, "apply_test_revisions")
    store_dir = os.path.join(out_dir, "store")
    store.ingest_job(spark, base_dir, store_dir)
    t = _inputs(spark, base_dir).tables
    return store.revise_store(spark, store_dir, t.test_revisions, t.collection_sets, out_dir)


def revised_blocklist_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return revisions.revised_blocklist_rate(ri.tests, ri.tables.test_revisions)


def revision_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return revisions.revision_audit(ri.tables.test_revisions, ri.tables.field_tests)


# -- comparisons across sets and periods -------------------------------------


def blocklist_rate_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return trends.blocklist_rate_comparison(quality.blocklist_rate(ri.tests), ri.pairs)


def test_type_mix_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return trends.test_type_mix_comparison(ri.tests, ri.pairs)


def carrier_period_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.carrier_period_trend(_inputs(spark, base_dir).reporting)


def cross_market_drop_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.cross_market_drop_ranking(_inputs(spark, base_dir).reporting)


# -- dimensions --------------------------------------------------------------


def dimension_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _inputs(spark, base_dir).tables
    return dimensions.dimension_validation(t.collection_sets, t.carriers, t.comp_overrides)


def comparison_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return dimensions.comparison_chain(ri.pairs, ri.tables.collection_sets)


# -- triage ------------------------------------------------------------------


def kit_fault_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    flags_ = kits.kit_difference_flags(kits.kit_differences(ri.reporting))
    single = failures.single_device_streaks(failures.failure_streaks(ri.reporting))
    return triage.kit_fault_triage(flags_, single, ri.tables.collection_sets)


def layer3_review_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return triage.layer3_review_sample(call_failure_review(spark, base_dir))


def device_co_failure_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return triage.device_co_failure_groups(failure_streaks(spark, base_dir))


# -- jobs that write their results -------------------------------------------


def daily_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.daily_review(spark, base_dir)


def market_regression_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.market_regression_review(spark, base_dir)


def two_period_daily_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.two_period_daily_review(spark, base_dir)


def device_5g_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return review.device_5g_review(spark, base_dir)


def ingest_field_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.ingest_job(spark, base_dir)


# -- learned reports ---------------------------------------------------------


def call_failure_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.call_failure_risk_model(_inputs(spark, base_dir).reporting)


def manual_blocklist_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    ri = _inputs(spark, base_dir)
    return models.manual_blocklist_suggestions(ri.enriched, ri.tables.test_revisions)


def daily_metric_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.daily_metric_anomaly_model(_inputs(spark, base_dir).reporting)
