"""Daily metrics and the two-period review series.

* :func:`daily_metrics` - daily access and task success and speed
  percentiles per set, carrier and test type.
* :func:`daily_metrics_by_period` - the daily metrics of each review set
  and its comparison set, labelled by half-year.
* :func:`success_series`, :func:`speed_series` - long forms behind the
  review charts.
* :func:`approx_daily_metrics` - the same metrics with bounded-memory
  percentile sketches for national-size sets.
* :func:`daily_metric_outliers` - days far from the set's usual level by
  median and median absolute deviation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import flags
from marketlens.functions.rates import (
    approx_percentile,
    count_if,
    pct,
    percentile,
    round2,
)
from marketlens.operators import sqltext
from marketlens.operators.grouping import counts_and_percentiles
from marketlens.sources.tables import dimension

DAILY_KEYS = ["csid", "collection_set", "carrier", "test_type_id", "loc_day"]
SPEED_COLUMNS = [
    ("ul_speed_50p", "ul_speed", 0.5),
    ("dl_speed_50p", "dl_speed", 0.5),
    ("ldrs_access_sp_95p", "ldrs_access_sp", 0.95),
    ("ldrs_task_sp_95p", "ldrs_task_sp", 0.95),
]


def _daily(rep: DataFrame, speed) -> DataFrame:
    g = rep.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("n_grp"),
        pct(
            count_if(flags.is_true(flags.ACCESS)), count_if(F.col(flags.ACCESS).isNotNull())
        ).alias("acc"),
        pct(count_if(flags.is_true(flags.TASK)), count_if(F.col(flags.TASK).isNotNull())).alias(
            "task"
        ),
        *[speed(F.col(src), p).alias(name) for name, src, p in SPEED_COLUMNS],
    )
    return g


def daily_metrics(rep: DataFrame) -> DataFrame:
    """Daily success and speed percentiles per set, carrier and test type.

    ``acc`` and ``task`` are the percent of non-NULL flags that are true.
    Percentiles are exact with linear interpolation (the median of 1, 2, 3,
    10 is 2.5), rounded to 2 places, NULL without values.
    """
    counts = {
        "n_grp": F.lit(True),
        "_acc": flags.is_true(flags.ACCESS),
        "_with_acc": F.col(flags.ACCESS).isNotNull(),
        "_task": flags.is_true(flags.TASK),
        "_with_task": F.col(flags.TASK).isNotNull(),
    }
    speeds = {name: (F.col(source), p) for name, source, p in SPEED_COLUMNS}
    return counts_and_percentiles(rep, DAILY_KEYS, counts, speeds).select(
        *DAILY_KEYS,
        "n_grp",
        pct("_acc", "_with_acc").alias("acc"),
        pct("_task", "_with_task").alias("task"),
        *[round2(name).alias(name) for name in speeds],
    )


DAILY_METRICS_SQL = f"""
WITH {sqltext.ENRICHED}
SELECT csid, collection_set, carrier, test_type_id, loc_day,
    CAST(count(*) AS BIGINT) AS n_grp,
    {sqltext.pct("count(*) FILTER (WHERE flag_access_success)", "count(flag_access_success)")} AS acc,
    {sqltext.pct("count(*) FILTER (WHERE flag_task_success)", "count(flag_task_success)")} AS task,
    {sqltext.round2("quantile_cont(ul_speed, 0.5)")} AS ul_speed_50p,
    {sqltext.round2("quantile_cont(dl_speed, 0.5)")} AS dl_speed_50p,
    {sqltext.round2("quantile_cont(ldrs_access_sp, 0.95)")} AS ldrs_access_sp_95p,
    {sqltext.round2("quantile_cont(ldrs_task_sp, 0.95)")} AS ldrs_task_sp_95p
FROM rep GROUP BY ALL
"""


def approx_daily_metrics(rep: DataFrame, accuracy: int = 10000) -> DataFrame:
    """:func:`daily_metrics` with approximate, non-interpolated percentiles.

    Each percentile is an input value whose rank is within ``n/accuracy``
    of the exact rank; the sketches are merged across tasks, so memory per
    group stays bounded however large a national set is.
    """
    return _daily(rep, lambda c, p: approx_percentile(c, p, accuracy))


def daily_metrics_by_period(
    daily: DataFrame, members: DataFrame, periods: Sequence[str] = flags.REVIEW_PERIODS
) -> DataFrame:
    """Daily metrics of every review set and of its comparison set.

    ``members`` comes from ``prepare.review_members``.  Rows of a set
    compared with itself appear once.  ``period`` is the half-year the set
    name ends with, else ``Other``.
    """
    m = members.select("review_csid", F.col("member_csid").alias("_member")).distinct().filter(F.col("_member").isNotNull())
    # Null-safe, so that Spark derives no filter from it.  That filter would go
    # into one of the two uses of the daily values, which would then be computed twice.
    joined = daily.join(dimension(m), F.col("csid").eqNullSafe(F.col("_member")), "inner")
    return joined.select(
        "review_csid",
        "csid",
        "collection_set",
        flags.period_label(F.col("collection_set"), periods).alias("period"),
        "carrier",
        "test_type_id",
        "loc_day",
        "n_grp",
        "acc",
        "task",
        *[name for name, _, _ in SPEED_COLUMNS],
    )


def success_series(by_period: DataFrame) -> DataFrame:
    """Access and task success in long form, every period, NULLs kept."""
    rows = F.array(
        F.struct(F.lit("acc").alias("measure"), F.col("acc").alias("value")),
        F.struct(F.lit("task").alias("measure"), F.col("task").alias("value")),
    )
    keys = ["review_csid", "csid", "period", "carrier", "test_type_id", "loc_day", "n_grp"]
    return by_period.select(*keys, F.explode(rows).alias("_s")).select(
        *keys, "_s.measure", "_s.value"
    )


# Speed measures shown per test type in the review charts.
SPEED_PANELS = {
    flags.UPLOAD: ("ul_speed_50p",),
    flags.DOWNLOAD: ("dl_speed_50p",),
    flags.LDRS: ("ldrs_access_sp_95p", "ldrs_task_sp_95p"),
}


def speed_series(
    by_period: DataFrame, periods: Sequence[str] = flags.REVIEW_PERIODS
) -> DataFrame:
    """Speed measures in long form, for the named half-years only."""
    t = F.col("test_type_id")
    rows = None
    for test_type, names in SPEED_PANELS.items():
        arr = F.array(
            *[F.struct(F.lit(n).alias("measure"), F.col(n).alias("value")) for n in names]
        )
        rows = F.when(t == test_type, arr) if rows is None else rows.when(t == test_type, arr)
    keys = ["review_csid", "csid", "period", "carrier", "test_type_id", "loc_day"]
    return (
        by_period.filter(F.col("period").isin(*periods))
        .select(*keys, F.explode(rows).alias("_s"))
        .select(*keys, "_s.measure", "_s.value")
    )


ROBUST_Z = 3.5
MAD_SCALE = 1.4826
MIN_DAY_TESTS = 20


def daily_metric_outliers(daily: DataFrame, z_limit: float = ROBUST_Z) -> DataFrame:
    """Days whose success deviates strongly from the set's usual level.

    Over days with at least 20 tests, per set, carrier, test type and
    measure: ``med`` is the median of the daily values, ``mad`` the median of
    the absolute deviations, ``robust_z = (x - med) / (1.4826 * mad)``.  Days
    with ``|robust_z| > 3.5`` are listed; groups with ``mad = 0`` flag nothing.
    """
    keys = ["csid", "carrier", "test_type_id"]
    rows = F.array(
        F.struct(F.lit("acc").alias("measure"), F.col("acc").alias("value")),
        F.struct(F.lit("task").alias("measure"), F.col("task").alias("value")),
    )
    long = (
        daily.filter(F.col("n_grp") >= MIN_DAY_TESTS)
        .select(*keys, "loc_day", F.explode(rows).alias("_m"))
        .select(*keys, "loc_day", "_m.measure", "_m.value")
        .filter(F.col("value").isNotNull())
    )
    # Both medians are window aggregates over the same partitioning, so the
    # daily rows are shuffled once and NULL carriers group together.
    w = Window.partitionBy(*keys, "measure")
    x = F.col("value").cast("double")
    with_med = long.withColumn("med", percentile(x, 0.5).over(w))
    scored = with_med.withColumn("mad", percentile(F.abs(x - F.col("med")), 0.5).over(w)).select(
        *keys,
        "loc_day",
        "measure",
        "value",
        "med",
        "mad",
        ((F.col("value").cast("double") - F.col("med")) / (F.lit(MAD_SCALE) * F.col("mad"))).alias(
            "robust_z"
        ),
    )
    return scored.filter((F.col("mad") > 0) & (F.abs("robust_z") > z_limit))
