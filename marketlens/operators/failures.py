"""Failure reports: streaks, shared outages, sessions and failure timing.

* :func:`failure_streaks` - maximal runs of consecutive failed tests on one
  phone, of at least four tests.
* :func:`single_device_streaks` - streaks no other phone of the same team
  shared, i.e. likely phone faults rather than network outages.
* :func:`call_failure_review` - every failed call for signalling review.
* :func:`streak_summary_by_carrier`, :func:`outage_clusters`,
  :func:`drive_sessions`, :func:`hourly_failure_profile`,
  :func:`failure_hotspot_hours`, :func:`device_health_ranking` - summaries
  built on the same definitions.

A test *failed* when access is false or task is false; NULL flags never
fail.  Runs are found with a running count of successes (tests with the
same count before them and failing belong to one run), computed by
``sequences.prior_count`` so no phone's tests are ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import flags
from marketlens.functions.rates import count_if, pct
from marketlens.functions.time import hour_start as local_hour_start
from marketlens.functions.time import local_hour, local_time
from marketlens.operators import sqltext
from marketlens.operators.network import most_frequent_carrier
from marketlens.operators.sequences import (
    BUCKET,
    hour_bucket,
    overlap_counts,
    prior_count,
    running,
    session_numbers,
)

MIN_STREAK = 4
STREAK_COLUMNS = [
    "csid",
    "carrier",
    "emp",
    "kit_type_id",
    "device_id",
    "first_test_id",
    "start_time",
    "end_time",
    "n_failures",
]
PHONE = ["csid", "device_id"]
ORDER = ["device_time", "test_id"]


def failure_streaks(rep: DataFrame, min_length: int = MIN_STREAK) -> DataFrame:
    """Maximal runs of at least ``min_length`` consecutive failed tests.

    Per set and phone, tests with a device time are ordered by time, then
    test id, across all test types.  Carrier, team member and kit are those
    of the run's first test.  Fail 3 times, pass, fail 4 times gives one
    streak of 4.
    """
    t = rep.filter(F.col("device_time").isNotNull()).select(
        "csid",
        "device_id",
        "test_id",
        "device_time",
        "carrier",
        "emp",
        "kit_type_id",
        flags.failed().alias("_failed"),
        hour_bucket("device_time").alias(BUCKET),
    )
    numbered = prior_count(t, PHONE, ORDER, ~F.col("_failed"), "_run")
    first = F.min_by(
        F.struct("test_id", "device_time", "carrier", "emp", "kit_type_id"),
        F.struct("device_time", "test_id"),
    )
    runs = (
        numbered.filter(F.col("_failed"))
        .groupBy(*PHONE, "_run")
        .agg(
            F.count(F.lit(1)).alias("n_failures"),
            first.alias("_first"),
            F.max("device_time").alias("end_time"),
        )
        .filter(F.col("n_failures") >= min_length)
    )
    return runs.select(
        "csid",
        F.col("_first.carrier").alias("carrier"),
        F.col("_first.emp").alias("emp"),
        F.col("_first.kit_type_id").alias("kit_type_id"),
        "device_id",
        F.col("_first.test_id").alias("first_test_id"),
        F.col("_first.device_time").alias("start_time"),
        "end_time",
        "n_failures",
    )


FAILURE_STREAKS_SQL = f"""
WITH {sqltext.ENRICHED},
t AS (
    SELECT csid, device_id, test_id, device_time, carrier, emp, kit_type_id,
           {sqltext.failed()} AS failed,
           count(*) FILTER (WHERE NOT {sqltext.failed()}) OVER (PARTITION BY csid, device_id
               ORDER BY device_time, test_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM rep WHERE device_time IS NOT NULL
),
r AS (
    SELECT csid, device_id, run, count(*) AS n,
           arg_min({{'carrier': carrier, 'emp': emp, 'kit': kit_type_id, 'id': test_id, 't': device_time}},
                   (device_time, test_id)) AS f,
           max(device_time) AS end_time
    FROM t WHERE failed GROUP BY csid, device_id, run
)
SELECT csid, f.carrier AS carrier, f.emp AS emp, f.kit AS kit_type_id, device_id,
       f.id AS first_test_id, f.t AS start_time, end_time, CAST(n AS BIGINT) AS n_failures
FROM r WHERE n >= 4
"""

TEAM = ["csid", "carrier", "emp"]
STREAK_KEY = ["csid", "device_id", "first_test_id"]


def single_device_streaks(streaks: DataFrame) -> DataFrame:
    """Streaks that no other phone of the same set, carrier and team member
    shared in time (closed intervals; touching ends overlap).

    The overlaps with other phones are the overlaps within the team minus
    those of the phone itself, both counted by an event sweep.
    """
    team = overlap_counts(streaks, TEAM, STREAK_KEY, out="_team")
    own = overlap_counts(streaks, TEAM + ["device_id"], STREAK_KEY, out="_own")
    return (
        streaks.join(team, STREAK_KEY)
        .join(own, STREAK_KEY)
        .filter(F.col("_team") == F.col("_own"))
        .select(*STREAK_COLUMNS)
    )


SINGLE_DEVICE_STREAKS_SQL = f"""
WITH s AS ({FAILURE_STREAKS_SQL})
SELECT a.* FROM s a
WHERE NOT EXISTS (
    SELECT 1 FROM s b
    WHERE b.csid = a.csid AND b.carrier IS NOT DISTINCT FROM a.carrier
      AND b.emp IS NOT DISTINCT FROM a.emp AND b.device_id <> a.device_id
      AND b.start_time <= a.end_time AND b.end_time >= a.start_time)
"""


def call_failure_review(rep: DataFrame) -> DataFrame:
    """Every failed reportable call, as ``block`` (access false) or ``drop``
    (task false).  ``report_set`` is the carrier name."""
    failure = F.when(flags.is_false(flags.ACCESS), F.lit("block")).when(
        flags.is_false(flags.TASK), F.lit("drop")
    )
    return (
        rep.filter(F.col("test_type_id") == flags.CALL)
        .select(
            "csid",
            F.col("carrier").alias("report_set"),
            "emp",
            "device_id",
            "test_id",
            "device_time",
            "call_network_type",
            failure.alias("failure_type"),
        )
        .filter(F.col("failure_type").isNotNull())
    )


CALL_FAILURE_REVIEW_SQL = f"""
WITH {sqltext.ENRICHED}
SELECT csid, carrier AS report_set, emp, device_id, test_id, device_time, call_network_type,
    CASE WHEN flag_access_success IS FALSE THEN 'block' ELSE 'drop' END AS failure_type
FROM rep WHERE test_type_id = 23 AND {sqltext.failed()}
"""


DATA_TESTS = (flags.UPLOAD, flags.DOWNLOAD, flags.LDRS)


def last_data_test_before_failed_call(rep: DataFrame) -> DataFrame:
    """Every failed call with the phone's latest earlier data test of the set.

    The data test can lie any time before; of several at one time it is that
    with the greatest id.  A NULL flag is no failure of the data test.  Calls
    and data tests without a time match nothing.

    Calls and data tests are put in order within each clock hour of a phone.
    For calls before the hour's first data test, the hours' last data tests
    are followed back, so that no task sorts all tests of a phone.
    """
    data = F.struct(
        F.col("device_time").alias("at"),
        F.col("test_id").alias("data_test_id"),
        F.col("test_type_id").alias("data_test_type_id"),
        "best_network_type",
        (flags.is_false(flags.ACCESS) | flags.is_false(flags.TASK)).alias("data_failed"),
    )
    phone, hour = ["csid", "device_id"], F.date_trunc("hour", "device_time").alias("_hour")
    timed = rep.filter(F.col("device_time").isNotNull())
    tests = timed.filter(F.col("test_type_id").isin(*DATA_TESTS)).select(*phone, hour, "device_time", "test_id", data.alias("_data"))
    columns = [*phone, "report_set", "test_id", "device_time", "failure_type"]
    calls = call_failure_review(rep).select(*columns, hour)

    # At equal times calls come first: only strictly earlier data tests count.
    both = calls.unionByName(tests, allowMissingColumns=True)
    order = Window.partitionBy(*phone, "_hour").orderBy("device_time", F.col("_data").isNotNull(), "test_id")
    near = both.withColumn("_near", F.last("_data", ignorenulls=True).over(order)).filter(F.col("_data").isNull())

    hours = both.groupBy(*phone, "_hour").agg(F.max("_data").alias("_last"))
    earlier = Window.partitionBy(*phone).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*phone, "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_far"))
    found = near.join(carried, [*phone, "_hour"], "left").withColumn(
        "_data", F.when(F.col("device_time").isNotNull(), F.coalesce("_near", "_far"))
    )
    seconds = F.timestamp_diff("SECOND", F.col("_data.at"), F.col("device_time"))
    return found.select(
        "test_id",
        "csid",
        "report_set",
        "device_id",
        "device_time",
        "failure_type",
        "_data.data_test_id",
        "_data.data_test_type_id",
        "_data.best_network_type",
        "_data.data_failed",
        seconds.alias("seconds_before"),
    )


LAST_DATA_TEST_BEFORE_FAILED_CALL_SQL = f"""
WITH {sqltext.ENRICHED}
SELECT c.test_id, c.csid, c.carrier AS report_set, c.device_id, c.device_time,
    CASE WHEN c.flag_access_success IS FALSE THEN 'block' ELSE 'drop' END AS failure_type,
    d.test_id AS data_test_id, d.test_type_id AS data_test_type_id, d.best_network_type,
    CASE WHEN d.test_id IS NOT NULL THEN {sqltext.failed("d.")} END AS data_failed,
    (epoch_us(c.device_time) - epoch_us(d.device_time)) // 1000000 AS seconds_before
FROM rep c LEFT JOIN rep d
    ON d.csid = c.csid AND d.device_id = c.device_id AND d.test_type_id IN (19, 20, 26) AND d.device_time < c.device_time
WHERE c.test_type_id = 23 AND {sqltext.failed("c.")}
QUALIFY row_number() OVER (PARTITION BY c.test_id ORDER BY d.device_time DESC NULLS LAST, d.test_id DESC) = 1
"""


def streak_summary_by_carrier(streaks: DataFrame, single: DataFrame) -> DataFrame:
    """Per set and carrier: streak count, single-phone share, length."""
    marked = streaks.join(
        single.select(*STREAK_KEY).withColumn("_single", F.lit(True)), STREAK_KEY, "left"
    )
    g = marked.groupBy("csid", "carrier").agg(
        F.count(F.lit(1)).alias("streaks"),
        count_if(F.col("_single")).alias("single_device"),
        F.sum("n_failures").cast("bigint").alias("failures_in_streaks"),
        F.max("n_failures").alias("longest"),
        F.countDistinct("device_id").alias("devices"),
    )
    return g.select("*", pct("single_device", "streaks").alias("single_pct"))


def outage_clusters(streaks: DataFrame) -> DataFrame:
    """Chains of overlapping or touching streaks of one carrier in a set.

    Streaks ordered by start time start a new cluster when they begin after
    every earlier streak has ended.  Clusters with at least two phones are
    outage episodes.
    """
    g = ["csid", "carrier"]
    order = ["start_time", "end_time", "device_id", "first_test_id"]
    s = running(streaks, g, order, {"_reach": ("end_time", F.max)}, strictly_before=True)
    s = s.withColumn("_new", (F.col("_reach").isNull() | (F.col("start_time") > F.col("_reach"))).cast("int"))
    s = running(s, g, order, {"_cluster": ("_new", F.sum)})
    c = s.groupBy(*g, "_cluster").agg(
        F.min("start_time").alias("cluster_start"),
        F.max("end_time").alias("cluster_end"),
        F.count(F.lit(1)).alias("n_streaks"),
        F.countDistinct("device_id").alias("n_devices"),
        F.sum("n_failures").cast("bigint").alias("failures"),
    )
    return c.filter(F.col("n_devices") >= 2).select(
        *g, "cluster_start", "cluster_end", "n_streaks", "n_devices", "failures"
    )


SESSION_GAP_SECONDS = 30 * 60


def drive_sessions(rep: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each phone's tests split into sessions at pauses longer than the gap.

    A gap of exactly ``gap_seconds`` continues the session.  Per session:
    first and last device time, tests, failures and first test id.
    """
    t = rep.filter(F.col("device_time").isNotNull()).select(
        *PHONE,
        "test_id",
        "device_time",
        flags.failed().alias("_failed"),
        hour_bucket("device_time").alias(BUCKET),
    )
    t = session_numbers(t, PHONE, ORDER, "device_time", gap_seconds, "_session")
    g = t.groupBy(*PHONE, "_session").agg(
        F.min_by("test_id", F.struct("device_time", "test_id")).alias("first_test_id"),
        F.min("device_time").alias("session_start"),
        F.max("device_time").alias("session_end"),
        F.count(F.lit(1)).alias("tests"),
        count_if(F.col("_failed")).alias("failures"),
    )
    return g.select(*PHONE, "first_test_id", "session_start", "session_end", "tests", "failures")


def hourly_failure_profile(rep: DataFrame) -> DataFrame:
    """Failure rate by local hour of day per set, carrier and test type."""
    t = rep.select("*", local_hour("device_time", "zone").alias("local_hour")).filter(
        F.col("local_hour").isNotNull()
    )
    g = t.groupBy("csid", "carrier", "test_type_id", "local_hour").agg(
        F.count(F.lit(1)).alias("tests"), count_if(flags.failed()).alias("failures")
    )
    return g.select("*", pct("failures", "tests").alias("fail_pct"))


def failure_hotspot_hours(
    rep: DataFrame, min_devices: int = 3, min_carriers: int = 2
) -> DataFrame:
    """Local clock hours where failures hit several phones across carriers."""
    hour_start = local_hour_start(local_time("device_time", "zone"))
    t = rep.filter(F.col("device_time").isNotNull() & F.col("zone").isNotNull()).select(
        "csid",
        hour_start.alias("local_hour_start"),
        "device_id",
        "carrier",
        flags.failed().alias("_failed"),
    )
    g = t.groupBy("csid", "local_hour_start").agg(
        F.count(F.lit(1)).alias("tests"),
        count_if(F.col("_failed")).alias("failures"),
        F.countDistinct(F.when(F.col("_failed"), F.col("device_id"))).alias("failing_devices"),
        F.countDistinct(F.when(F.col("_failed"), F.col("carrier"))).alias("failing_carriers"),
    )
    return g.filter(
        (F.col("failing_devices") >= min_devices) & (F.col("failing_carriers") >= min_carriers)
    )


def device_health_ranking(
    rep: DataFrame, streaks: DataFrame, top: int = 10, min_tests: int = 20
) -> DataFrame:
    """The ``top`` phones with the highest failure rate in each set.

    Phones with at least ``min_tests`` tests, ordered by failure rate, then
    failures (both descending), then device id.
    """
    per_carrier = rep.groupBy(*PHONE, "carrier").agg(
        F.count(F.lit(1)).alias("n"), count_if(flags.failed()).alias("f")
    )
    carrier = most_frequent_carrier(per_carrier, PHONE)
    totals = per_carrier.groupBy(*PHONE).agg(
        F.sum("n").alias("tests"), F.sum("f").alias("failures")
    ).filter(F.col("tests") >= min_tests)
    n_streaks = streaks.groupBy(*PHONE).agg(F.count(F.lit(1)).alias("streaks"))
    d = (
        totals.join(carrier, PHONE)
        .join(n_streaks, PHONE, "left")
        .select(
            *PHONE,
            "carrier",
            "tests",
            "failures",
            pct("failures", "tests").alias("fail_pct"),
            F.coalesce(F.col("streaks"), F.lit(0)).cast("bigint").alias("streaks"),
        )
    )
    w = Window.partitionBy("csid").orderBy(
        F.desc("fail_pct"), F.desc("failures"), F.asc("device_id")
    )
    ranked = d.withColumn("health_rank", F.row_number().over(w)).filter(
        F.col("health_rank") <= top
    )
    return ranked.select(
        "csid", "health_rank", "device_id", "carrier", "tests", "failures", "fail_pct", "streaks"
    )
