"""Manual review decisions: merging them into tests and auditing them.

* :func:`apply_test_revisions` - each test's validity, blocklist flag and
  manual remark after its review decisions, latest non-NULL value winning.
* :func:`revised_blocklist_rate` - blocklisting rate after the decisions,
  beside the rate before them.
* :func:`revision_audit` - decisions per reviewer.

Decisions are folded per test with ``max_by`` keyed on (revised_at,
revision_id), skipping NULL fields, so no per-test ordering or driver
loop is needed and the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import flags
from marketlens.functions.rates import count_if
from marketlens.operators.joins import join_null_safe
from marketlens.operators.quality import blocklist_rate

# Revision field -> test field it replaces.
REVISED_FIELDS = {
    "flag_valid": "flag_valid",
    "blacklisted": "blocklisted",
    "manual_blacklist_remark": "manual_blacklist_remark",
}


def latest_decisions(revisions: DataFrame) -> DataFrame:
    """Per test: the last non-NULL value of each revised field, the number of
    revisions and the id of the last one applied."""
    order = F.struct("revised_at", "revision_id")
    aggs = [
        F.max_by(F.col(src), F.when(F.col(src).isNotNull(), order)).alias(f"_rev_{dst}")
        for src, dst in REVISED_FIELDS.items()
    ]
    return revisions.groupBy("test_id").agg(
        *aggs,
        F.count(F.lit(1)).alias("n_revisions"),
        F.max_by("revision_id", order).alias("last_revision_id"),
    )


def _decisions(revisions: DataFrame, small: bool) -> DataFrame:
    decisions = latest_decisions(revisions)
    return F.broadcast(decisions) if small else decisions


def apply_test_revisions(tests: DataFrame, revisions: DataFrame, small: bool = False) -> DataFrame:
    """Every test with its review decisions applied, field by field.

    A NULL revision field leaves the value unchanged; an empty remark
    replaces.  Decisions about tests that never arrived change nothing
    (see :func:`orphan_revisions`).  Applying the same decisions again gives
    the same result.  If the decisions are ``small``, they are broadcast.
    """
    d = _decisions(revisions, small)
    j = tests.select(
        "test_id", "collection_set_id", *REVISED_FIELDS.values()
    ).join(d, "test_id", "left")
    return j.select(
        "test_id",
        "collection_set_id",
        *[
            F.coalesce(F.col(f"_rev_{dst}"), F.col(dst)).alias(dst)
            for dst in REVISED_FIELDS.values()
        ],
        F.coalesce(F.col("n_revisions"), F.lit(0)).cast("bigint").alias("n_revisions"),
        "last_revision_id",
    )


def orphan_revisions(field_tests: DataFrame, revisions: DataFrame) -> DataFrame:
    """Review decisions naming a test that never arrived."""
    ids = field_tests.select("test_id").distinct()
    return revisions.join(ids, "test_id", "left_anti")


def revised_tests(tests: DataFrame, revisions: DataFrame, small: bool = False) -> DataFrame:
    """The latest tests with revised validity, blocklist flag and remark.

    If the decisions are ``small``, they are broadcast and no test moves.
    """
    known = tests.filter(F.col("test_id").isNotNull())
    revised = {c: F.coalesce(F.col(f"_rev_{c}"), F.col(c)) for c in REVISED_FIELDS.values()}
    return known.join(_decisions(revisions, small), "test_id", "left").select(
        *[revised.get(c, F.col(c)).alias(c) for c in tests.columns]
    )


def revised_blocklist_rate(tests: DataFrame, revisions: DataFrame) -> DataFrame:
    """Blocklisting rate per set and test type after review decisions.

    ``before_rate`` is the rate without the decisions, NULL when the group
    had no valid tests before.
    """
    after = blocklist_rate(revised_tests(tests, revisions))
    before = blocklist_rate(tests).select(
        "csid", "test_type_id", F.col("bl_rate").alias("before_rate")
    )
    return after.join(before, ["csid", "test_type_id"], "left").select(
        "csid", "test_type_id", "valid_tests", "blocklists", "bl_rate", "before_rate"
    )


def revision_audit(revisions: DataFrame, field_tests: DataFrame) -> DataFrame:
    """Decisions per reviewer (NULL its own group).

    ``orphans`` name tests that never arrived; ``tied`` rows share test and
    time with another decision.  Ties are counted from per (test, time,
    reviewer) counts, so a test with many simultaneous decisions is one
    small group of rows rather than a hot window partition.
    """
    ids = field_tests.select("test_id").distinct().withColumn("_known", F.lit(True))
    r = revisions.join(ids, "test_id", "left")
    per_instant = r.groupBy("test_id", "revised_at", "reviewer").agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("test_id", "revised_at")
    ties = (
        per_instant.withColumn("_at_instant", F.sum("_n").over(w))
        .groupBy("reviewer")
        .agg(F.sum(F.when(F.col("_at_instant") > 1, F.col("_n")).otherwise(0)).alias("tied"))
    )
    g = r.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.countDistinct("test_id").alias("tests"),
        count_if(F.col("_known").isNull()).alias("orphans"),
        count_if(flags.is_true("blacklisted")).alias("set_blocklisted"),
        count_if(flags.is_false("blacklisted")).alias("cleared_blocklisted"),
        count_if(F.col("flag_valid").isNotNull()).alias("validity_changes"),
        count_if(F.col("manual_blacklist_remark").isNotNull()).alias("remark_changes"),
    )
    return join_null_safe(g, ties, ["reviewer"], "left").select(
        "reviewer",
        "revisions",
        "tests",
        "orphans",
        "set_blocklisted",
        "cleared_blocklisted",
        "validity_changes",
        "remark_changes",
        F.coalesce(F.col("tied"), F.lit(0)).cast("bigint").alias("tied"),
    )
