"""Telling real changes of market rates from chance."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from marketlens.operators.joins import join_null_safe
from marketlens.operators.market import market_flags

#: Share of false discoveries that is accepted among a set's significant changes.
FALSE_DISCOVERIES = 0.05


@pandas_udf(DoubleType())
def two_sided(z: pd.Series) -> pd.Series:
    """The chance that a standard normal value is at least as far from 0."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)))


def significant_market_changes(compared: DataFrame, level: float = FALSE_DISCOVERIES) -> DataFrame:
    """A two-proportion test of every compared rate, corrected within each set.

    ``compared`` comes from ``market.market_comparison_with_counts``; medians
    and rates without a counterpart are left out.  ``p_adjusted`` is the
    Benjamini-Hochberg value over all rates of one set, so that on average at
    most ``level`` of its significant changes are due to chance.  ``flagged``
    tells whether the change also crosses a fixed threshold.
    """
    rates = compared.filter(
        F.col("current_rate").isNotNull() & F.col("past_rate").isNotNull() & (F.col("current_n") > 0) & (F.col("past_n") > 0)
    )
    share = (F.col("past_x") + F.col("current_x")) / (F.col("current_n") + F.col("past_n"))
    error = F.sqrt(share * (1 - share) * (1 / F.col("current_n") + 1 / F.col("past_n")))
    change = F.col("current_x") / F.col("current_n") - F.col("past_x") / F.col("past_n")
    tested = rates.withColumn("z", F.when((share == 0) | (share == 1), F.lit(0.0)).otherwise(change / error))
    # One row for each carrier and metric of a set: small groups at any size of the tests.
    ranked = Window.partitionBy("csid").orderBy("p_value", "carrier", "metric")
    here_or_later = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    adjusted = (
        tested.withColumn("p_value", two_sided("z"))
        .withColumn("_scaled", F.col("p_value") * F.count(F.lit(1)).over(Window.partitionBy("csid")) / F.row_number().over(ranked))
        .withColumn("p_adjusted", F.least(F.lit(1.0), F.min("_scaled").over(here_or_later)))
    )
    keys = ["csid", "carrier", "metric"]
    flags = market_flags(compared).filter(F.col("metric").isNotNull()).select(*keys, F.lit(True).alias("_flag"))
    return join_null_safe(adjusted, flags, keys, "left").select(
        "csid",
        "comp",
        "carrier",
        "metric",
        "current_n",
        "past_n",
        "z",
        F.round("p_value", 6).alias("p_value"),
        F.round("p_adjusted", 6).alias("p_adjusted"),
        (F.col("p_adjusted") <= level).alias("significant"),
        F.coalesce("_flag", F.lit(False)).alias("flagged"),
    )
