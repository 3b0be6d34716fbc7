"""Counts and exact percentiles of groups of any size.

An exact percentile needs the values near its rank only.  Values are counted
first, so that equal ones travel once.  The counts of value ranges, a few
thousand for each group, tell in which range a percentile lies; just that
range is then sorted.  No task ever holds all values of a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges between a value and its double.
RANGES = 128
#: Conditions whose outcomes fit in one number, a bit for each.
_BITS = 62


def value_range(value: Column) -> Column:
    """The number of the range that a value lies in; it rises with the value."""
    # The smallest positive double is above 2 ** -1080, so that 0 stays apart.
    size, last = F.floor(F.log2(F.abs(value)) * RANGES) + 1080 * RANGES, F.lit(1 << 30)
    return (
        F.when(value == 0, F.lit(0))
        .when(F.isnan(value) | (value == float("inf")), last)
        .when(value == float("-inf"), -last)
        .otherwise(F.signum(value).cast("int") * size)
        .cast("int")
    )


def _at(place: Column, low: Column, high: Column) -> Column:
    """The value at a place between those of two neighbours."""
    between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
    return F.when((low == high) | (F.floor(place) == place), low).otherwise(between)


def counts_and_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, Column],
    percentiles: Mapping[str, tuple[Column, float]],
) -> DataFrame:
    """``keys`` with one column for each count and percentile, for every group.

    A count is the number of rows for which its condition is true.  A
    percentile ``(value, p)`` is exact, interpolated at position ``p * (n - 1)``
    of the ``n`` non-NULL values, and NULL without values.  NULL keys form
    groups of their own.  The rows are read once.

    A row is listed once with the conditions that it meets, and once for each
    of its values.
    """
    listed_under = lambda slot, value, met: F.struct(
        F.lit(slot).alias("slot"), value.cast("double").alias("value"), met.cast("long").alias("met")
    )
    bits = [F.when(condition, F.lit(1 << i % _BITS)).otherwise(F.lit(0)).cast("long") for i, condition in enumerate(counts.values())]
    words = [reduce(Column.bitwiseOR, bits[i : i + _BITS]) for i in range(0, len(bits), _BITS)] or [F.lit(0)]
    slots = [
        *(listed_under(-1 - i, F.lit(None), word) for i, word in enumerate(words)),
        *(F.when(v.isNotNull(), listed_under(i, v, F.lit(0))) for i, (v, _) in enumerate(percentiles.values())),
    ]
    listed = rows.select(F.struct(*keys).alias("key"), F.explode(F.array_compact(F.array(*slots))).alias("at"))
    # Both uses of this table are free of filters that Spark could move into it,
    # so that it is computed once.
    cells = (
        listed.groupBy("key", F.coalesce("at.slot", F.lit(-1)).alias("slot"), F.col("at.value").alias("value"), F.col("at.met").alias("met"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("range", F.coalesce(value_range(F.col("value")), F.lit(0)))
    )
    group = Window.partitionBy("key", "slot")
    shares = F.array(F.lit(0.0), *(F.lit(float(p)) for _, p in percentiles.values()))
    share = F.get(shares, F.greatest(F.lit(0), F.col("slot") + 1))
    placed = (
        cells.groupBy("key", "slot", "range")
        .agg(F.sum("n").alias("total"))
        .withColumn("before", F.sum("total").over(group.orderBy("range")) - F.col("total"))
        .withColumn("place", share * (F.sum("total").over(group) - 1))
        .filter((F.col("before") <= F.ceil("place")) & (F.floor("place") < F.col("before") + F.col("total")))
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("key", "slot", "range").orderBy("value"))
    near = cells.join(placed, ["key", "slot", "range"]).withColumn("upto", upto)
    results = []
    for i, name in enumerate(counts):
        met = (F.col("slot") == -1 - i // _BITS) & (F.col("met").bitwiseAND(F.lit(1 << i % _BITS)) != 0)
        results.append(F.coalesce(F.sum(F.when(met, F.col("n"))), F.lit(0)).alias(name))
    for i, name in enumerate(percentiles):
        own = F.col("slot") == i
        place = F.min(F.when(own, F.col("place")))
        low = F.min(F.when(own & (F.col("upto") > F.floor("place")), F.col("value")))
        high = F.min(F.when(own & (F.col("upto") > F.ceil("place")), F.col("value")))
        results.append(_at(place, low, high).alias(name))
    return near.groupBy("key").agg(*results).select(*(F.col(f"key.{k}").alias(k) for k in keys), *counts, *percentiles)


def running_counts(changes: DataFrame, keys: Sequence[str], counts: Mapping[str, Column]) -> DataFrame:
    """Counts of each group at the end of every ``day`` on which it changes.

    ``changes`` has rows that come (``n`` is 1) or go (-1) on a ``day``.  Each
    task orders the days of a group, not its rows.
    """
    daily = changes.groupBy(*keys, "day").agg(
        *(F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name) for name, condition in counts.items())
    )
    so_far = Window.partitionBy(*keys).orderBy("day")
    return daily.select(*keys, "day", *(F.sum(name).over(so_far).alias(name) for name in counts))


def running_percentile(changes: DataFrame, keys: Sequence[str], p: float) -> DataFrame:
    """``keys, day, value``: the exact percentile at the end of every day on which a group changes.

    ``changes`` is as for :func:`running_counts`, with a ``value`` that is not
    NULL.  Of each day only the value range that holds the percentile is
    sorted.  A group that has lost all its values has NULL.
    """
    cells = (
        changes.groupBy(F.struct(*keys).alias("key"), "day", F.col("value").cast("double").alias("value"))
        .agg(F.sum("n").alias("n"))
        .withColumn("range", value_range(F.col("value")))
    )
    days, ranges = cells.select("key", "day").distinct(), cells.select("key", "range").distinct()
    moved = cells.groupBy("key", "range", "day").agg(F.sum("n").alias("n"))
    size = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("key", "range").orderBy("day"))
    sizes = days.join(ranges, "key").join(moved, ["key", "range", "day"], "left").withColumn("size", size)
    group = Window.partitionBy("key", "day")
    placed = (
        sizes.withColumn("before", F.sum("size").over(group.orderBy("range")) - F.col("size"))
        .withColumn("place", F.lit(float(p)) * (F.sum("size").over(group) - 1))
        .filter((F.col("before") <= F.ceil("place")) & (F.floor("place") < F.col("before") + F.col("size")))
        .select("key", "range", "day", "before", "place")
    )
    near = (
        cells.withColumnRenamed("day", "changed")
        .join(placed, ["key", "range"])
        .filter("changed <= day")
        .groupBy("key", "day", "range", "before", "place", "value")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("key", "day", "range").orderBy("value"))
    low = F.min(F.when(F.col("upto") > F.floor("place"), F.col("value")))
    high = F.min(F.when(F.col("upto") > F.ceil("place"), F.col("value")))
    found = near.withColumn("upto", upto).groupBy("key", "day", "place").agg(low.alias("low"), high.alias("high"))
    value = _at(F.col("place"), F.col("low"), F.col("high")).alias("value")
    return days.join(found, ["key", "day"], "left").select(*(F.col(f"key.{k}").alias(k) for k in keys), "day", value)
