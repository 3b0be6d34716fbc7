"""The daily market review as batch jobs that write their reports.

* :func:`build_review_reports` - every report of the review, each tagged
  with ``review_csid``, for all collection sets or a chosen subset.
* :func:`daily_review` - writes every report partitioned by the set under
  review plus a manifest of row counts, and returns the manifest.
* :func:`market_regression_review`, :func:`two_period_daily_review`,
  :func:`device_5g_review` - the three review chains on their own.

The cleaned tests are written once (partitioned by set) and every report
reads them back, so the raw uploads are scanned and de-duplicated once per
run and the later stages restart from files, not from the raw input.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import daily, failures, kits, market, network, prepare, quality
from marketlens.plans.inputs import ReviewInputs
from marketlens.session import new_work_dir
from marketlens.sources.versions import read_current, replace_current
from marketlens.sources.tables import dimension

REVIEW_KEY = "review_csid"

# Reports written by the daily review, in page order.
REVIEW_REPORTS = (
    "market_flags",
    "network_comparison",
    "kit_difference_flags",
    "daily_metrics_by_period",
    "success_series",
    "speed_series",
    "device_nr_share_by_period",
    "failure_streaks",
    "single_device_streaks",
    "call_failure_review",
    "auto_checks",
    "dq_checks",
    "blocklist_rate",
    "exclusion_summary",
)


def _review_sets(ri: ReviewInputs, review_ids: Iterable[int] | None) -> DataFrame:
    sets = ri.tables.collection_sets.select(F.col("collection_set_id").alias(REVIEW_KEY))
    if review_ids is not None:
        sets = sets.filter(F.col(REVIEW_KEY).isin(list(review_ids)))
    return sets


def _restrict(ri: ReviewInputs, review_ids: Iterable[int] | None) -> ReviewInputs:
    """Inputs narrowed to the reviewed sets and their comparison sets.

    The cleaned tests are partitioned by set, so the filter prunes files.
    """
    if review_ids is None:
        return ri
    members = ri.members.filter(F.col("review_csid").isin(list(review_ids))).select("member_csid").distinct()
    narrowed = ReviewInputs(ri.spark, ri.base_dir, ri.tables)
    narrowed._tests = ri.tests.filter(F.col("collection_set_id").isin([r[0] for r in members.collect()]))
    return narrowed


def _by_review(df: DataFrame, sets: DataFrame, key: str = "csid") -> DataFrame:
    """Tag a per-set report with ``review_csid`` and keep reviewed sets only."""
    return df.join(dimension(sets), df[key] == sets[REVIEW_KEY], "inner").select(
        REVIEW_KEY, *df.columns
    )


def build_review_reports(
    ri: ReviewInputs, review_ids: Iterable[int] | None = None
) -> dict[str, DataFrame]:
    """Every report of the daily review, each with a leading ``review_csid``."""
    sets = _review_sets(ri, review_ids)
    rin = _restrict(ri, review_ids)
    # Each report reads just its own columns of the cleaned tests, which lie
    # sorted in Parquet; nothing is kept on the executors between them.
    rep = rin.reporting
    members = rin.members.join(dimension(sets), "review_csid", "left_semi")
    comparison = market.market_comparison(rep, rin.pairs, rin.tables.collection_sets)
    streaks = failures.failure_streaks(rep)
    by_period = daily.daily_metrics_by_period(daily.daily_metrics(rep), members)
    shares = network.device_nr_share(prepare.device_tests(rin.enriched))
    reports = {
        "market_flags": _by_review(market.market_flags(comparison), sets),
        "network_comparison": _by_review(market.network_comparison(rep, rin.pairs), sets),
        "kit_difference_flags": _by_review(
            kits.kit_difference_flags(kits.kit_differences(rep)), sets
        ),
        "daily_metrics_by_period": by_period,
        "success_series": daily.success_series(by_period),
        "speed_series": daily.speed_series(by_period),
        "device_nr_share_by_period": network.device_nr_share_by_period(shares, members),
        "failure_streaks": _by_review(streaks, sets),
        "single_device_streaks": _by_review(failures.single_device_streaks(streaks), sets),
        "call_failure_review": _by_review(failures.call_failure_review(rep), sets),
        "auto_checks": _by_review(quality.auto_checks(rin.enriched), sets),
        "dq_checks": _by_review(quality.dq_checks(rin.enriched), sets),
        "blocklist_rate": _by_review(quality.blocklist_rate(rin.tests), sets),
        "exclusion_summary": _by_review(quality.exclusion_summary(rin.tests), sets),
    }
    return reports


PARALLEL_WRITES = 4
#: Reports that follow from another one, which is read back for them.
FOLLOWING = {
    "daily_metrics_by_period": {"success_series": daily.success_series, "speed_series": daily.speed_series},
    "failure_streaks": {"single_device_streaks": failures.single_device_streaks},
}
MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField(REVIEW_KEY, T.IntegerType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def manifest_of(
    spark: SparkSession, out_dir: str, sets: DataFrame, reports: dict[str, DataFrame]
) -> DataFrame:
    """Row counts of every written report per review set (0 when none)."""
    counts = None
    for name in REVIEW_REPORTS:
        c = (
            read_current(spark, os.path.join(out_dir, name), reports[name].schema)
            .join(sets, REVIEW_KEY, "left_semi")
            .groupBy(REVIEW_KEY)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("report", F.lit(name))
        )
        counts = c if counts is None else counts.unionByName(c)
    grid = sets.select(
        F.explode(F.array(*[F.lit(n) for n in REVIEW_REPORTS])).alias("report"), REVIEW_KEY
    )
    return grid.join(counts, ["report", REVIEW_KEY], "left").select(
        "report",
        REVIEW_KEY,
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def write_review(
    ri: ReviewInputs, out_dir: str, review_ids: Iterable[int] | None = None
) -> DataFrame:
    """Write every report of the review and the manifest for the given sets.

    Only the reviewed sets' rows are replaced; a set whose report is now empty
    has no rows.  Each report changes at once when it is complete, and the
    manifest last, so a stop leaves every report as it was or as it should be.
    Read them with ``sources.versions.read_current``.  Returns the manifest of
    the reviewed sets, read back from what was written.
    """
    spark = ri.spark
    sets = _review_sets(ri, review_ids)
    reviewed = None if review_ids is None else sorted(set(review_ids))
    reports = build_review_reports(ri, review_ids)

    def write(name: str, report: DataFrame) -> None:
        path = os.path.join(out_dir, name)
        replace_current(report, path, [REVIEW_KEY], reviewed)
        if name in FOLLOWING:
            written = read_current(spark, path, report.schema)
            if reviewed is not None:
                written = written.filter(F.col(REVIEW_KEY).isin(reviewed))
            for follower, derive in FOLLOWING[name].items():
                found = derive(written)
                write(follower, found if REVIEW_KEY in found.columns else _by_review(found, sets))

    # The reports are independent jobs over the same cleaned tests;
    # submitting a few at once keeps the executors busy through the small
    # final stages of each.
    following = {name for found in FOLLOWING.values() for name in found}
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = [pool.submit(write, name, df) for name, df in reports.items() if name not in following]
        for f in futures:
            f.result()
    manifest = manifest_of(spark, out_dir, sets, reports)
    replace_current(manifest, os.path.join(out_dir, MANIFEST), [REVIEW_KEY], reviewed)
    return read_current(spark, os.path.join(out_dir, MANIFEST), manifest.schema).join(
        sets, REVIEW_KEY, "left_semi"
    )


def daily_review(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review every collection set in one run and write every report.

    The cleaned tests are written once under the run's work folder and all
    reports read them.  Returns the manifest ``report, review_csid,
    row_count``.
    """
    out_dir = out_dir or new_work_dir(spark, "daily_review")
    ri = ReviewInputs(spark, base_dir)
    ri.materialise(os.path.join(out_dir, "_work"))
    return write_review(ri, out_dir)


def market_regression_review(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pair every set, compare its metrics and write comparison and flags.

    Both tables are written partitioned by ``csid``; the flagged rows are
    returned, read back from what was written.
    """
    out_dir = out_dir or new_work_dir(spark, "market_regression_review")
    ri = ReviewInputs(spark, base_dir)
    comparison = market.market_comparison(ri.reporting, ri.pairs, ri.tables.collection_sets)
    comp_path = os.path.join(out_dir, "market_comparison")
    replace_current(comparison, comp_path, ["csid"])
    written = read_current(spark, comp_path, comparison.schema)
    flags_path = os.path.join(out_dir, "market_flags")
    flagged = market.market_flags(written)
    replace_current(flagged, flags_path, ["csid"])
    return read_current(spark, flags_path, flagged.schema)


def two_period_daily_review(
    spark: SparkSession, base_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Two-period daily metrics of every review set and the chart series.

    Writes the metrics, the success series and the speed series, each
    partitioned by ``review_csid``; returns the metrics read back.
    """
    out_dir = out_dir or new_work_dir(spark, "two_period_daily_review")
    ri = ReviewInputs(spark, base_dir)
    by_period = daily.daily_metrics_by_period(daily.daily_metrics(ri.reporting), ri.members)
    path = os.path.join(out_dir, "daily_metrics_by_period")
    replace_current(by_period, path, [REVIEW_KEY])
    written = read_current(spark, path, by_period.schema)
    replace_current(daily.success_series(written), os.path.join(out_dir, "success_series"), [REVIEW_KEY])
    replace_current(daily.speed_series(written), os.path.join(out_dir, "speed_series"), [REVIEW_KEY])
    return written


def device_5g_review(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-phone 5G shares of every set, and the stacked review table.

    Writes the shares partitioned by ``csid`` and the stacked table by
    ``review_csid``; returns the stacked table read back.
    """
    out_dir = out_dir or new_work_dir(spark, "device_5g_review")
    ri = ReviewInputs(spark, base_dir)
    shares = network.device_nr_share(prepare.device_tests(ri.enriched))
    shares_path = os.path.join(out_dir, "device_nr_share")
    replace_current(shares, shares_path, ["csid"])
    written = read_current(spark, shares_path, shares.schema)
    stacked = network.device_nr_share_by_period(written, ri.members)
    path = os.path.join(out_dir, "device_nr_share_by_period")
    replace_current(stacked, path, [REVIEW_KEY])
    return read_current(spark, path, stacked.schema)
