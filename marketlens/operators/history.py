"""How flags came and went from one review run to the next.

A set is reviewed at the end of every day that brought uploads of it or of its
comparison set.  A run knows only what was uploaded by then.  The runs are not
repeated: each version of a test counts from its upload until a later version
replaces it, and running totals of what came and went give every rate on every
day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.rates import rate_from_double
from marketlens.operators import kits, market, prepare
from marketlens.operators.grouping import running_counts, running_percentile
from marketlens.sources.tables import dimension

FLAG = ["csid", "report", "carrier", "metric", "emp", "loc_day", "test_type_id"]
_TYPES = {"carrier": "string", "metric": "string", "emp": "string", "loc_day": "string", "test_type_id": "int"}


def dated_versions(field_tests: DataFrame) -> DataFrame:
    """Each test as it stood at the end of a day, from ``since`` until the day ``until``."""
    day = F.to_date("uploaded_at")
    last = F.row_number().over(Window.partitionBy("test_id", "since").orderBy(F.desc("uploaded_at")))
    days = field_tests.withColumn("since", day).withColumn("_last", last).filter("_last = 1").drop("_last")
    return days.withColumn("until", F.lead("since").over(Window.partitionBy("test_id").orderBy("since")))


def review_runs(field_tests: DataFrame, pairs: DataFrame) -> DataFrame:
    """``csid, runs``: the days of each set's runs in order, each with the day of the next run."""
    uploads = field_tests.select(F.col("collection_set_id").alias("csid"), F.to_date("uploaded_at").alias("day")).distinct()
    days = market.with_reviewers(uploads, pairs).join(dimension(pairs.select(F.col("csid").alias("target"))), "target")
    days = days.groupBy(F.col("target").alias("csid")).agg(F.sort_array(F.collect_set("day")).alias("days"))
    with_next = F.transform("days", lambda d, i: F.struct(d.alias("day"), F.get("days", i + 1).alias("next")))
    return days.select("csid", with_next.alias("runs"))


def _market_states(changes: DataFrame, pairs: DataFrame, metrics) -> DataFrame:
    """Whether each market metric crosses its threshold, for every day on which it changes."""
    keys = ["csid", "carrier"]
    rates = [m for m in metrics if m.kind != "median"]
    values = market.rates_of(running_counts(changes, keys, market.rate_counts(rates)), [*keys, "day"], rates, False)
    speeds = F.array(
        *(
            F.struct(
                F.lit(m.rank).alias("rank"),
                F.lit(m.name).alias("metric"),
                F.when(F.col("test_type_id") == m.test_type, F.col(m.column)).alias("value"),
            )
            for m in metrics
            if m.kind == "median"
        )
    )
    speeds = changes.select(*keys, "day", "n", F.inline(speeds)).filter("value IS NOT NULL")
    medians = running_percentile(speeds, [*keys, "rank", "metric"], 0.5)
    columns = [*keys, "rank", "metric", "day", "value"]
    values = values.select(columns).unionByName(medians.withColumn("value", rate_from_double("value")).select(columns))
    # A struct tells a side that did not change on a day from one that lost its value.
    side = lambda role: F.max(F.when(F.col("role") == role, F.struct("value"))).alias(role)
    compared = market.with_reviewers(values, pairs).groupBy(F.col("target").alias("csid"), "carrier", "rank", "metric", "day")
    so_far = Window.partitionBy("csid", "carrier", "metric").orderBy("day")
    known = lambda role: F.last(role, ignorenulls=True).over(so_far)["value"]
    both = compared.agg(side("current"), side("past")).select(
        "csid", "carrier", "rank", "metric", "day", known("current").alias("value"), known("past").alias("past_rate")
    )
    delta, pct_change = market.changes()
    both = both.withColumns({"delta": delta, "pct_change": pct_change})
    return both.select("csid", "carrier", "metric", "day", market.regression_rule().alias("flagged"))


def _kit_states(changes: DataFrame) -> DataFrame:
    """Whether each kit difference is past its threshold, for every day on which it changes."""
    counts = running_counts(changes, kits.KIT_PAIR_KEYS, kits.kit_counts())
    keys = [*kits.KIT_PAIR_KEYS, "day"]
    return kits.differences_of(counts, keys).select(*keys, kits.past_thresholds().alias("flagged"))


def flag_history(
    field_tests: DataFrame,
    collection_sets: DataFrame,
    carriers: DataFrame,
    pairs: DataFrame,
    metrics=market.DEFAULT_METRICS,
) -> DataFrame:
    """Market and kit-difference flags of every review run, beside the set's run before.

    ``status`` is ``new`` for a flag that only this run has, ``persisting`` for
    one that both have, and ``cleared`` for one that only the run before had.
    A flag is the same whatever its rates; one that returns later is new again.
    ``field_tests`` has all uploads, not just the latest of each test.
    """
    tests = prepare.reporting(prepare.enriched_tests(dated_versions(field_tests), collection_sets, carriers))
    moves = F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"))
    )
    changes = tests.select("*", F.inline(moves)).filter("day IS NOT NULL")
    states = None
    for report, found in (
        ("market_flags", _market_states(changes, pairs, metrics)),
        ("kit_difference_flags", _kit_states(changes)),
    ):
        own = [F.col(c) if c in found.columns else F.lit(None).cast(_TYPES[c]).alias(c) for c in FLAG if c != "report"]
        found = found.select(F.lit(report).alias("report"), *own, "day", "flagged")
        states = found if states is None else states.unionByName(found)
    later = F.lead("day").over(Window.partitionBy(*FLAG).orderBy("day"))
    flagged = states.withColumn("end", later).filter("flagged").join(dimension(review_runs(field_tests, pairs)), "csid")
    during = F.filter("runs", lambda r: (r["day"] >= F.col("day")) & (F.col("end").isNull() | (r["day"] < F.col("end"))))
    runs = flagged.select(*FLAG, F.explode(during).alias("run"))
    seen = F.array(
        F.struct(F.col("run.day").alias("run_date"), F.lit(True).alias("now")),
        F.struct(F.col("run.next").alias("run_date"), F.lit(False).alias("now")),
    )
    status = (
        F.when(F.count("now") == 2, "persisting").when(F.bool_or("now"), "new").otherwise("cleared").alias("status")
    )
    history = runs.select(*FLAG, F.inline(seen)).filter("run_date IS NOT NULL").groupBy(*FLAG, "run_date").agg(status)
    return history.select("csid", "run_date", *FLAG[1:], "status")
