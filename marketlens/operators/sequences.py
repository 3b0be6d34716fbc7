"""Ordered-sequence building blocks: running counts and interval overlaps.

Runs of failures and drive sessions are defined over each phone's tests in
time order.  A single window partitioned by phone would put all of one
phone's tests in one task, and a placeholder device id can hold a large
share of all rows.  :func:`prior_count` therefore computes running counts
in two levels: a window inside each (phone, time bucket), and a small
window over the per-bucket totals that yields each bucket's offset.  Only
bucket totals are ordered per phone.

:func:`overlap_counts` counts, for each interval, the intervals of its group
that overlap it, with a sweep over start and end events (running sums in
time order) instead of joining intervals pairwise.  :func:`running` carries
such sums from hour to hour in the same two levels.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import join_null_safe

BUCKET = "_bucket"


def hour_bucket(ts) -> Column:
    """Bucket of a timestamp for two-level ordering: its hour, counted from 1970."""
    return F.datediff(ts, F.lit("1970-01-01")) * 24 + F.hour(ts)


def prior_count(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    flag: Column,
    out: str,
    bucket_col: str = BUCKET,
) -> DataFrame:
    """Add ``out``: rows with ``flag`` true strictly before each row.

    Rows are ordered by ``order_cols`` within ``partition_cols``.  The
    ``bucket_col`` must be non-decreasing in that order (e.g. the hour of
    the first order column); ties in the order must be broken by a unique
    column so the count is deterministic.
    """
    pk = list(partition_cols)
    bk = pk + [bucket_col]
    w_in = Window.partitionBy(*bk).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = df.withColumn("_flag", F.coalesce(flag, F.lit(False)).cast("long")).withColumn(
        "_local", F.coalesce(F.sum("_flag").over(w_in), F.lit(0))
    )
    # Added up from the rows as they come: from ``local`` they would be sorted twice.
    totals = df.groupBy(*bk).agg(F.sum(F.coalesce(flag, F.lit(False)).cast("long")).alias("_bucket_total"))
    w_b = Window.partitionBy(*pk).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *bk, F.coalesce(F.sum("_bucket_total").over(w_b), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, bk, "inner")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_flag", "_local", "_offset")
    )


def session_numbers(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    ts: str,
    gap_seconds: int,
    out: str,
    bucket_col: str = BUCKET,
) -> DataFrame:
    """Add ``out``: the session number of each row (1, 2, ... per partition).

    A row starts a new session when it is the first, or when ``ts`` is more
    than ``gap_seconds`` after the previous row's ``ts`` (``ts`` is the first
    order column, so it never decreases).  One pass numbers sessions inside
    each (partition, bucket) with a window; a window over the per-bucket
    summaries decides whether each bucket's first row starts a session and
    how many sessions precede the bucket; one join applies both.
    """
    pk = list(partition_cols)
    bk = pk + [bucket_col]
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    w_in = Window.partitionBy(*bk).orderBy(*order_cols)
    prev = F.lag(ts).over(w_in)
    local = df.withColumn(
        "_start_in", (prev.isNotNull() & (F.col(ts) > prev + gap)).cast("long")
    ).withColumn(
        "_local",
        F.sum("_start_in").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    buckets = local.groupBy(*bk).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.sum("_start_in").alias("_internal")
    )
    w_b = Window.partitionBy(*pk).orderBy(bucket_col)
    prev_last = F.lag("_last").over(w_b)
    buckets = buckets.withColumn(
        "_first_start", (prev_last.isNull() | (F.col("_first") > prev_last + gap)).cast("long")
    )
    offsets = buckets.select(
        *bk,
        "_first_start",
        F.coalesce(
            F.sum(F.col("_internal") + F.col("_first_start")).over(
                w_b.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(offsets, bk, "inner")
        .withColumn(out, F.col("_offset") + F.col("_first_start") + F.col("_local"))
        .drop("_start_in", "_local", "_first_start", "_offset")
    )


def running(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Mapping[str, tuple[str, Callable[[str], Column]]],
    strictly_before: bool = False,
) -> DataFrame:
    """Add running aggregates over ``order_cols`` within ``partition_cols``.

    ``values`` maps each new column to a column and to ``F.sum`` or ``F.max``.
    They cover all rows up to each row's place, ties included, or with
    ``strictly_before`` the rows before it.  The first order column is a
    timestamp.  Rows are put in order within each clock hour, and the hours'
    own results carried on, so no task orders all rows of a partition.
    """
    pk = list(partition_cols)
    bk = [*pk, BUCKET]
    df = df.withColumn(BUCKET, hour_bucket(order_cols[0]))
    inside, hours = Window.partitionBy(*bk).orderBy(*order_cols), Window.partitionBy(*pk).orderBy(BUCKET)
    if strictly_before:
        inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*bk).agg(*(total(c).alias(name) for name, (c, total) in values.items()))
    carried = totals.select(*bk, *(total(name).over(earlier).alias(f"_from_{name}") for name, (_, total) in values.items()))
    local = df.withColumns({name: total(c).over(inside) for name, (c, total) in values.items()})
    both = {
        name: F.coalesce(name, F.lit(0)) + F.coalesce(f"_from_{name}", F.lit(0)) if total is F.sum else F.greatest(name, f"_from_{name}")
        for name, (_, total) in values.items()
    }
    return join_null_safe(local, carried, bk).withColumns(both).drop(BUCKET, *(f"_from_{name}" for name in values))


def overlap_counts(
    intervals: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    start: str = "start_time",
    end: str = "end_time",
    out: str = "overlaps",
) -> DataFrame:
    """Per interval (``key_cols``), how many intervals of its group overlap it.

    Intervals are closed, so touching endpoints overlap, and each interval
    overlaps itself.  The count is ``#(other.start <= end) - #(other.end <
    start)``, both read from running sums over the group's start and end
    events in time order.  Events at equal times are ordered so that a
    query at a start sees only strictly earlier ends and a query at an end
    sees every start at or before it.  NULL group values form one group.
    """
    g = list(group_cols)
    k = list(key_cols)
    events = F.array(
        # query at own start: ends strictly before it
        F.struct(F.col(start).alias("t"), F.lit(0).alias("o"), F.lit(0).alias("s"), F.lit(0).alias("e"), F.lit("qs").alias("q")),
        # start event
        F.struct(F.col(start).alias("t"), F.lit(1).alias("o"), F.lit(1).alias("s"), F.lit(0).alias("e"), F.lit(None).cast("string").alias("q")),
        # query at own end: starts at or before it
        F.struct(F.col(end).alias("t"), F.lit(2).alias("o"), F.lit(0).alias("s"), F.lit(0).alias("e"), F.lit("qe").alias("q")),
        # end event
        F.struct(F.col(end).alias("t"), F.lit(3).alias("o"), F.lit(0).alias("s"), F.lit(1).alias("e"), F.lit(None).cast("string").alias("q")),
    )
    gk = list(dict.fromkeys(g + k))
    ev = intervals.select(*gk, F.explode(events).alias("_e")).select(*gk, "_e.*")
    swept = running(ev, g, ["t", "o"], {"starts": ("s", F.sum), "ends": ("e", F.sum)}).filter(F.col("q").isNotNull())
    counts = swept.groupBy(*k).agg(
        (
            F.max(F.when(F.col("q") == "qe", F.col("starts")))
            - F.max(F.when(F.col("q") == "qs", F.col("ends")))
        ).alias(out)
    )
    return counts
