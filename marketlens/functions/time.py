"""Local-time expressions.

``device_time`` is stored as UTC without a zone (``timestamp_ntz``).  Local
days and hours are computed with ``convert_timezone`` into the collection
set's zone.  Spark raises on an unknown zone name, so the zone column of
the (small) collection-set dimension is screened against the JVM's list of
region ids first; an unknown or missing zone gives a NULL local time rather
than failing a job that covers every market.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.rates import _col


_ZONES: list[str] = []


def known_zone_ids(spark: SparkSession) -> list[str]:
    """Region-based zone ids known to the JVM that evaluates the plans."""
    if not _ZONES:
        ids = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
        _ZONES.extend(sorted(str(z) for z in ids))
    return _ZONES


def is_known_zone(spark: SparkSession, column: str = "time_zone") -> Column:
    """True when ``column`` names a known region id.

    Built as one SQL expression (zone ids hold only letters, digits and
    ``/_+-``), so the several hundred ids cost one call to the JVM.
    """
    quoted = ",".join("'" + z.replace("'", "") + "'" for z in known_zone_ids(spark))
    return F.expr(f"`{column}` IN ({quoted})")


def with_checked_zone(collection_sets: DataFrame, spark: SparkSession) -> DataFrame:
    """Add ``zone``: ``time_zone`` when it is a known region id, else NULL."""
    return collection_sets.withColumn(
        "zone", F.when(is_known_zone(spark), F.col("time_zone"))
    )


def local_time(ts, zone) -> Column:
    """UTC ``timestamp_ntz`` shifted to ``zone``; NULL when either is NULL."""
    return F.convert_timezone(F.lit("UTC"), _col(zone), _col(ts))


def loc_day(ts, zone) -> Column:
    """Two-digit month and day of the local time, e.g. ``0308``."""
    return F.date_format(local_time(ts, zone), "MMdd")


def local_date(ts, zone) -> Column:
    return F.to_date(local_time(ts, zone))


def local_hour(ts, zone) -> Column:
    return F.hour(local_time(ts, zone))


def hour_start(ts) -> Column:
    """A ``timestamp_ntz`` truncated to its hour, without passing through the
    session time zone (``date_trunc`` would return a zoned timestamp)."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )
