"""Set overviews and upload audits.

* :func:`collection_set_overview` - one summary row per collection set.
* :func:`collection_progress` - tests per local date with running totals.
* :func:`out_of_window_tests` - tests outside the planned drive window.
* :func:`late_upload_report` - how long results take to arrive.
* :func:`duplicate_upload_report` - repeated and reprocessed uploads.
* :func:`reportable_flag_audit` - stored reportable flag against the rule.
* :func:`device_identity_conflicts` - phones whose tests disagree on model,
  carrier, kit or team member.
* :func:`employee_quality_summary` - data quality per team member.
* :func:`approx_distinct_devices`, :func:`approx_speed_percentiles` - sketch
  based counts for national-size data.
* :func:`exclusion_summary_by_market`, :func:`frequent_exclusion_reasons` -
  exclusion reasons merged across spelling variants.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import flags
from marketlens.functions.rates import approx_percentile, count_if, pct
from marketlens.functions.text import strip
from marketlens.functions.time import local_date, with_checked_zone
from marketlens.operators.joins import join_null_safe
from marketlens.operators.quality import reasons_long


def collection_set_overview(enriched: DataFrame, collection_sets: DataFrame) -> DataFrame:
    """One row per collection set, sets without tests included (counts 0).

    Local dates need the set's zone; a set without a zone has no active
    days.  ``reportable_pct`` is NULL when the set has no tests.
    """
    g = enriched.groupBy("csid").agg(
        F.count(F.lit(1)).alias("tests"),
        F.countDistinct("device_id").alias("devices"),
        F.countDistinct("carrier_id").alias("carriers"),
        F.min("device_time").alias("first_time"),
        F.max("device_time").alias("last_time"),
        F.countDistinct(local_date("device_time", "zone")).alias("active_days"),
        count_if(F.col("is_rep")).alias("reportable"),
    )
    sets = collection_sets.select(
        F.col("collection_set_id").alias("csid"), "collection_set", "product_period"
    )
    zero = F.lit(0).cast("bigint")
    j = sets.join(g, "csid", "left")
    return j.select(
        "csid",
        "collection_set",
        "product_period",
        F.coalesce("tests", zero).alias("tests"),
        F.coalesce("devices", zero).alias("devices"),
        F.coalesce("carriers", zero).alias("carriers"),
        "first_time",
        "last_time",
        F.coalesce("active_days", zero).alias("active_days"),
        F.coalesce("reportable", zero).alias("reportable"),
        pct("reportable", "tests").alias("reportable_pct"),
    )


def _placed(enriched: DataFrame) -> DataFrame:
    """Tests of a known set with a device time and a usable zone."""
    return enriched.filter(
        F.col("in_known_set") & F.col("device_time").isNotNull() & F.col("zone").isNotNull()
    ).withColumn("local_date", local_date("device_time", "zone"))


def collection_progress(enriched: DataFrame) -> DataFrame:
    """Tests and reportable tests per set and local date, with running totals.

    ``day_index`` counts days from the set's planned start, negative or past
    the window when tests fall outside it.
    """
    g = _placed(enriched).groupBy("csid", "local_date").agg(
        F.count(F.lit(1)).alias("tests"),
        count_if(F.col("is_rep")).alias("reportable"),
        F.first("start_date").alias("start_date"),
    )
    w = Window.partitionBy("csid").orderBy("local_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return g.select(
        "csid",
        "local_date",
        F.datediff("local_date", "start_date").alias("day_index"),
        "tests",
        "reportable",
        F.sum("tests").over(w).alias("cumulative_tests"),
    )


def out_of_window_tests(enriched: DataFrame) -> DataFrame:
    """Tests per set whose local date falls before or after the drive window."""
    side = F.when(F.col("local_date") < F.col("start_date"), F.lit("before")).when(
        F.col("local_date") > F.col("end_date"), F.lit("after")
    )
    t = _placed(enriched).withColumn("side", side).filter(F.col("side").isNotNull())
    return t.groupBy("csid", "side").agg(
        F.count(F.lit(1)).alias("tests"),
        F.min("device_time").alias("earliest"),
        F.max("device_time").alias("latest"),
    )


def first_arrivals(field_tests: DataFrame) -> DataFrame:
    """Per test, its earliest-loaded row: ``test_id, csid, device_id,
    device_time, uploaded_at``, combined map-side like the latest version."""
    first = F.min_by(
        F.struct("collection_set_id", "device_id", "device_time", "uploaded_at"), "uploaded_at"
    )
    return field_tests.groupBy("test_id").agg(first.alias("_f")).select(
        "test_id",
        F.col("_f.collection_set_id").alias("csid"),
        F.col("_f.device_id").alias("device_id"),
        F.col("_f.device_time").alias("device_time"),
        F.col("_f.uploaded_at").alias("uploaded_at"),
    )


def _after(ts: str, hours: int) -> Column:
    return F.col(ts) + F.make_dt_interval(hours=F.lit(hours))


def delay_class() -> Column:
    up = F.col("uploaded_at")
    return (
        F.when(up < F.col("device_time"), F.lit("negative"))
        .when(up < _after("device_time", 1), F.lit("under_1h"))
        .when(up < _after("device_time", 24), F.lit("under_1d"))
        .when(up < _after("device_time", 24 * 7), F.lit("under_7d"))
        .otherwise(F.lit("late"))
    )


def late_upload_report(field_tests: DataFrame) -> DataFrame:
    """How long results take to arrive, per set, in delay classes.

    A test's arrival is its earliest upload; its delay is measured from the
    device time of that row.  Tests whose earliest row has no device time
    are not counted.
    """
    first = first_arrivals(field_tests).filter(F.col("device_time").isNotNull())
    g = first.groupBy("csid", delay_class().alias("delay_class")).agg(
        F.count(F.lit(1)).alias("tests")
    )
    w = Window.partitionBy("csid")
    return g.select("csid", "delay_class", "tests", pct("tests", F.sum("tests").over(w)).alias("pct"))


OUTCOME = ("blocklisted", "flag_valid", "is_reportable")


def duplicate_upload_report(field_tests: DataFrame) -> DataFrame:
    """Repeated and reprocessed uploads per set.

    ``exact_repeats``: rows minus distinct rows; ``reprocessed``: tests with
    two or more distinct upload times; ``outcome_changed``: tests whose
    earliest and latest versions differ (NULL-safe) in blocklist, validity
    or reportable flag.  A test whose versions carry different sets counts
    in each.  Only a digest of each row's columns is shuffled, once, by test.
    """
    # Texts keep every digit of times and numbers; adding 0 makes -0.0 equal to 0.0.
    values = [F.col(c) + 0.0 if kind == "double" else F.col(c) for c, kind in field_tests.dtypes]
    named = [v.cast("string").alias(c) for v, c in zip(values, field_tests.columns, strict=True)]
    cells = F.to_json(F.struct(*named), {"ignoreNullFields": "false"})
    rows = field_tests.filter(F.col("test_id").isNotNull()).select(
        "test_id", F.col("collection_set_id").alias("csid"), "uploaded_at", *OUTCOME, F.unhex(F.md5(cells)).alias("_row")
    ).repartition("test_id")
    outcome = F.struct(*OUTCOME)
    distinct_rows = rows.groupBy("test_id", "csid", "uploaded_at", *OUTCOME, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_set_test = distinct_rows.groupBy("test_id", "csid").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("uploaded_at").alias("_from"),
        F.max("uploaded_at").alias("_until"),
        F.min_by(outcome, "uploaded_at").alias("_first"),
        F.max_by(outcome, "uploaded_at").alias("_last"),
    )
    per_test = per_set_test.groupBy("test_id").agg(
        (F.min("_from") < F.max("_until")).alias("_again"),
        F.min_by("_first", "_from").alias("_first"),
        F.max_by("_last", "_until").alias("_last"),
        F.collect_list(F.struct("csid", "_rows", "_distinct")).alias("_sets"),
    )
    j = per_test.select("_again", "_first", "_last", F.inline("_sets"))
    changed = ~F.col("_first").eqNullSafe(F.col("_last"))
    return j.groupBy("csid").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("tests"),
        F.sum(F.col("_rows") - F.col("_distinct")).cast("bigint").alias("exact_repeats"),
        count_if(F.col("_again")).alias("reprocessed"),
        count_if(changed).alias("outcome_changed"),
    )


def reportable_flag_audit(tests: DataFrame) -> DataFrame:
    """Stored reportable flag against the rule derived from the other flags."""
    stored = F.col("is_reportable")
    derived = flags.derived_reportable()
    return tests.groupBy(F.col("collection_set_id").alias("csid")).agg(
        F.count(F.lit(1)).alias("tests"),
        count_if(stored.isNull()).alias("stored_null"),
        count_if(stored == derived).alias("agree"),
        count_if(stored & ~derived).alias("stored_only"),
        count_if(~stored & derived).alias("derived_only"),
    )


def device_identity_conflicts(tests: DataFrame) -> DataFrame:
    """Phones whose tests in one set disagree on model, carrier, kit or team.

    Model names are compared trimmed and lower-cased, team letters
    upper-cased, so case and surrounding spaces do not matter.
    """
    g = tests.groupBy(F.col("collection_set_id").alias("csid"), "device_id").agg(
        F.count(F.lit(1)).alias("tests"),
        F.countDistinct(F.lower(strip("friendly_name"))).alias("names"),
        F.countDistinct("carrier_id").alias("carriers"),
        F.countDistinct("kit_type_id").alias("kits"),
        F.countDistinct(F.upper(F.col("employee_letter"))).alias("emps"),
    )
    return g.filter(
        (F.col("names") > 1) | (F.col("carriers") > 1) | (F.col("kits") > 1) | (F.col("emps") > 1)
    )


def employee_quality_summary(
    enriched: DataFrame, streaks: DataFrame, single: DataFrame
) -> DataFrame:
    """Per set and team member (as stored): volume, reportable tests,
    blocklisted and invalid shares, and failure streaks."""
    g = enriched.groupBy("csid", "emp").agg(
        F.count(F.lit(1)).alias("tests"),
        count_if(F.col("is_rep")).alias("reportable"),
        count_if(flags.is_true("blocklisted")).alias("_bl"),
        count_if(~flags.is_true("flag_valid")).alias("_inv"),
    )
    s = streaks.groupBy("csid", "emp").agg(F.count(F.lit(1)).alias("_streaks"))
    s1 = single.groupBy("csid", "emp").agg(F.count(F.lit(1)).alias("_single"))
    j = join_null_safe(join_null_safe(g, s, ["csid", "emp"], "left"), s1, ["csid", "emp"], "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "csid",
        "emp",
        "tests",
        "reportable",
        pct("_bl", "tests").alias("blocklisted_pct"),
        pct("_inv", "tests").alias("invalid_pct"),
        F.coalesce("_streaks", zero).alias("streaks"),
        F.coalesce("_single", zero).alias("single_streaks"),
    )


# Relative standard deviation of the distinct-device sketch; the reported
# relative error bound is 5%, five times this.
DEVICE_SKETCH_RSD = 0.01


def approx_distinct_devices(enriched: DataFrame, rsd: float = DEVICE_SKETCH_RSD) -> DataFrame:
    """Distinct phones per half-year and carrier, from HyperLogLog++ sketches.

    Sketches merge across tasks, so memory is fixed per group however many
    phones a national fleet has.  ``tests`` is exact.
    """
    return (
        enriched.filter(F.col("in_known_set"))
        .groupBy("product_period", "carrier")
        .agg(
            F.count(F.lit(1)).alias("tests"),
            F.approx_count_distinct("device_id", rsd).alias("devices"),
        )
    )


def approx_speed_percentiles(rep: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Upload and download speed percentiles per set and carrier from sketches.

    Each percentile is an input value within ``n/accuracy`` ranks of the
    exact one, never interpolated; ``n`` is exact.
    """
    t = F.col("test_type_id")
    value = F.when(t == flags.UPLOAD, F.col("ul_speed")).when(t == flags.DOWNLOAD, F.col("dl_speed"))
    measure = F.when(t == flags.UPLOAD, F.lit("ul_speed")).when(
        t == flags.DOWNLOAD, F.lit("dl_speed")
    )
    s = rep.select("csid", "carrier", measure.alias("measure"), value.alias("v")).filter(
        F.col("v").isNotNull()
    )
    return s.groupBy("csid", "carrier", "measure").agg(
        F.count(F.lit(1)).alias("n"),
        approx_percentile(F.col("v"), 0.5, accuracy).alias("p50"),
        approx_percentile(F.col("v"), 0.9, accuracy).alias("p90"),
        approx_percentile(F.col("v"), 0.99, accuracy).alias("p99"),
    )


def exclusion_summary_by_market(enriched: DataFrame) -> DataFrame:
    """Exclusion reasons per market and half-year, spelling variants merged.

    Reasons are trimmed and lower-cased.  ``share_pct`` divides by all tests
    of the market and period (national routes form the NULL market).
    """
    known = enriched.filter(F.col("in_known_set"))
    keys = ["market_id", "product_period"]
    totals = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("_all"))
    long = reasons_long(known, normalise=True)
    counts = long.groupBy(*keys, "exclusion_category", "reason").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    j = join_null_safe(counts, totals, keys, "inner")
    return j.select(
        *keys, "exclusion_category", "reason", "row_count", pct("row_count", "_all").alias("share_pct")
    )


TOTALLED = ("market_id", "product_period", "carrier", "reason")
TOTAL_FLAGS = dict(zip(TOTALLED, ("all_markets", "all_periods", "all_carriers", "all_reasons"), strict=True))


def _with_totals(counts: DataFrame, always: list[str], totalled: list[str]) -> DataFrame:
    """Sums of ``n`` for every combination of ``totalled`` columns left out.

    A column that is left out is NULL and its flag in ``TOTAL_FLAGS`` true.
    """
    sets = [[*always, *kept] for k in range(len(totalled) + 1) for kept in combinations(totalled, k)]
    flags = [(F.grouping(c) == 1).alias(TOTAL_FLAGS[c]) for c in totalled]
    columns = [F.col(c) for c in [*always, *totalled]]
    return counts.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(F.sum("n").alias("n"), *flags)


def exclusion_totals(enriched: DataFrame) -> DataFrame:
    """Excluded tests by market, half-year, carrier and reason, with every subtotal.

    Reasons are trimmed and lower-cased.  ``share_pct`` divides by all tests of
    the same market, half-year and carrier, totalled alike.  Tests are counted
    at the finest level first; the subtotals are sums of those counts.
    """
    known = enriched.filter(F.col("in_known_set"))
    tests = ["market_id", "product_period", "carrier"]
    everything = _with_totals(known.groupBy(*tests).agg(F.count(F.lit(1)).alias("n")), [], tests)
    excluded = (
        reasons_long(known, normalise=True)
        .groupBy("exclusion_category", *TOTALLED)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = _with_totals(excluded, ["exclusion_category"], list(TOTALLED)).withColumnRenamed("n", "row_count")
    keys = [*tests, *(TOTAL_FLAGS[c] for c in tests)]
    return join_null_safe(totals, everything, keys, "inner").select(
        "exclusion_category", *TOTALLED, *TOTAL_FLAGS.values(), "row_count", pct("row_count", "n").alias("share_pct")
    )


FREQUENT_SHARE = 0.01


def frequent_exclusion_reasons(tests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Exclusion reasons holding more than ``share`` of a category's tests.

    Reasons are trimmed and lower-cased.  Counts here are exact (one
    distributed aggregation per reason), which meets any approximation
    bound; the share of the category total comes from a window over the
    aggregated reasons.
    """
    long = reasons_long(tests, normalise=True)
    counts = long.groupBy("exclusion_category", "reason").agg(F.count(F.lit(1)).alias("est_count"))
    w = Window.partitionBy("exclusion_category")
    with_total = counts.withColumn("_n", F.sum("est_count").over(w))
    return with_total.filter(F.col("est_count") > F.lit(share) * F.col("_n")).select(
        "exclusion_category", "reason", "est_count"
    )
