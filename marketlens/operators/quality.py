"""Exclusion and data-quality reports.

* :func:`blocklist_rate` - share of valid tests that were blocklisted.
* :func:`exclusion_summary` - counts per manual and automatic reason.
* :func:`auto_checks` - automatic row-level rules, counted per set.
* :func:`dq_checks` - per-team measures listed when above their limits.

Each is one aggregation per set (plus an ``explode`` to long form), so the
work is combined map-side and a set holding a large share of the rows
costs no more than its share of the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import flags
from marketlens.functions.rates import RATE, count_if, pct
from marketlens.functions.text import fold
from marketlens.operators import sqltext


def blocklist_rate(tests: DataFrame) -> DataFrame:
    """Share of valid tests blocklisted, per set and test type.

    Counts tests with a period name and ``flag_valid`` true.  A NULL
    blocklist flag counts as reportable, so ``reportable + blocklists =
    valid_tests``.
    """
    valid = tests.filter(F.col("period_name").isNotNull() & flags.is_true("flag_valid"))
    counts = valid.groupBy(F.col("collection_set_id").alias("csid"), "test_type_id").agg(
        F.count(F.lit(1)).alias("valid_tests"),
        count_if(flags.is_true("blocklisted")).alias("blocklists"),
    )
    return counts.select(
        "csid",
        "test_type_id",
        (F.col("valid_tests") - F.col("blocklists")).alias("reportable"),
        "valid_tests",
        "blocklists",
        pct("blocklists", "valid_tests").alias("bl_rate"),
    )


BLOCKLIST_RATE_SQL = f"""
WITH {sqltext.LATEST}
SELECT collection_set_id AS csid, test_type_id,
       CAST(count(*) - count(*) FILTER (WHERE blocklisted IS TRUE) AS BIGINT) AS reportable,
       CAST(count(*) AS BIGINT) AS valid_tests,
       CAST(count(*) FILTER (WHERE blocklisted IS TRUE) AS BIGINT) AS blocklists,
       {sqltext.pct("count(*) FILTER (WHERE blocklisted IS TRUE)", "count(*)")} AS bl_rate
FROM latest
WHERE period_name IS NOT NULL AND flag_valid IS TRUE
GROUP BY collection_set_id, test_type_id
"""


REASON_COLUMNS = ("manual_blacklist_remark", "auto_bl_reason")


def reasons_long(tests: DataFrame, normalise: bool = False) -> DataFrame:
    """One row per test and non-NULL reason: ``exclusion_category, reason``.

    With ``normalise`` the reason is trimmed and lower-cased, so spelling
    variants of one reason merge; an empty result stays ``''``.
    """
    def norm(c: Column) -> Column:
        return fold(c) if normalise else c

    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("exclusion_category"), norm(F.col(c)).alias("reason"))
            for c in REASON_COLUMNS
        ]
    )
    return tests.select("*", F.explode(pairs).alias("_r")).filter(
        F.col("_r.reason").isNotNull()
    ).select("*", "_r.exclusion_category", "_r.reason").drop("_r")


def exclusion_summary(tests: DataFrame) -> DataFrame:
    """Tests per exclusion reason in each set.

    Reasons are counted exactly as stored (case, spaces and empty strings
    distinct).  A test with both reasons counts once in each category.
    """
    return (
        reasons_long(tests)
        .groupBy(
            F.col("collection_set_id").alias("csid"),
            "exclusion_category",
            F.col("reason").alias("exclusion_detail"),
        )
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


EXCLUSION_SUMMARY_SQL = f"""
WITH {sqltext.LATEST}
SELECT collection_set_id AS csid, 'manual_blacklist_remark' AS exclusion_category,
       manual_blacklist_remark AS exclusion_detail, CAST(count(*) AS BIGINT) AS row_count
FROM latest WHERE manual_blacklist_remark IS NOT NULL
GROUP BY collection_set_id, manual_blacklist_remark
UNION ALL
SELECT collection_set_id, 'auto_bl_reason', auto_bl_reason, CAST(count(*) AS BIGINT)
FROM latest WHERE auto_bl_reason IS NOT NULL
GROUP BY collection_set_id, auto_bl_reason
"""


def default_auto_rules() -> dict[str, Column]:
    """The automatic rules, as predicates over an enriched test row."""
    no_reason = F.col("manual_blacklist_remark").isNull() & F.col("auto_bl_reason").isNull()
    return {
        "unknown_carrier": ~F.col("in_known_carrier"),
        "valid_flag_null": F.col("flag_valid").isNull(),
        "period_name_null": F.col("period_name").isNull(),
        "task_without_access": flags.is_true(flags.TASK) & ~flags.is_true(flags.ACCESS),
        "access_without_task": flags.is_true(flags.ACCESS) & F.col(flags.TASK).isNull(),
        "blocklisted_without_reason": flags.is_true("blocklisted") & no_reason,
    }


def auto_checks(enriched: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Per set, how many tests break each automatic rule.

    Every test counts, reportable or not; every rule gets a row, even when
    nothing fails it.  One aggregation computes all rules at once.
    """
    rules = dict(rules or default_auto_rules())
    names = list(rules)
    agg = enriched.groupBy("csid").agg(
        F.count(F.lit(1)).alias("n_checked"),
        *[count_if(rules[n]).alias(f"_f{i}") for i, n in enumerate(names)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("check_name"), F.col(f"_f{i}").alias("n_failed"))
            for i, n in enumerate(names)
        ]
    )
    return agg.select("csid", "n_checked", F.explode(rows).alias("_c")).select(
        "csid",
        "_c.check_name",
        "n_checked",
        "_c.n_failed",
        pct("_c.n_failed", "n_checked").alias("fail_pct"),
    )


AUTO_CHECKS_SQL = f"""
WITH {sqltext.LATEST},
g AS (
    SELECT t.collection_set_id AS csid, count(*) AS n_checked,
        count(*) FILTER (WHERE c.carrier_id IS NULL) AS unknown_carrier,
        count(*) FILTER (WHERE t.flag_valid IS NULL) AS valid_flag_null,
        count(*) FILTER (WHERE t.period_name IS NULL) AS period_name_null,
        count(*) FILTER (WHERE t.flag_task_success IS TRUE AND t.flag_access_success IS NOT TRUE) AS task_without_access,
        count(*) FILTER (WHERE t.flag_access_success IS TRUE AND t.flag_task_success IS NULL) AS access_without_task,
        count(*) FILTER (WHERE t.blocklisted IS TRUE AND t.manual_blacklist_remark IS NULL
                 AND t.auto_bl_reason IS NULL) AS blocklisted_without_reason
    FROM latest t LEFT JOIN carriers c ON t.carrier_id = c.carrier_id
    GROUP BY t.collection_set_id
),
u AS (
    UNPIVOT g ON unknown_carrier, valid_flag_null, period_name_null, task_without_access,
        access_without_task, blocklisted_without_reason
    INTO NAME check_name VALUE n_failed
)
SELECT csid, check_name, CAST(n_checked AS BIGINT) AS n_checked, CAST(n_failed AS BIGINT) AS n_failed,
       {sqltext.pct("n_failed", "n_checked")} AS fail_pct
FROM u
"""


# Limits of the data-quality measures: observed values strictly above these
# are listed.
DQ_LIMITS = {
    "missing_kits": 0,
    "repeated_device_time": 0,
    "blocklisted_pct": 5,
    "invalid_pct": 2,
}


def dq_checks(enriched: DataFrame, limits: Mapping[str, float] | None = None) -> DataFrame:
    """Data-quality measures per set, carrier and team member over their limits.

    ``missing_kits``: how many of kits 1 and 2 ran no test.
    ``repeated_device_time``: tests with a device time minus the distinct
    ``(device_id, device_time)`` pairs among them.
    ``blocklisted_pct`` and ``invalid_pct``: percent of tests blocklisted, and
    with ``flag_valid`` not true.

    Repeats are counted with a first aggregation per (group, device, time)
    and a second per group, so no distinct-count state is held per group.
    """
    limits = {**DQ_LIMITS, **(limits or {})}
    keys = ["csid", "carrier", "emp"]
    per_time = enriched.groupBy(*keys, "device_id", "device_time").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("kit_type_id") == 1).alias("k1"),
        count_if(F.col("kit_type_id") == 2).alias("k2"),
        count_if(flags.is_true("blocklisted")).alias("bl"),
        count_if(~flags.is_true("flag_valid")).alias("inv"),
    )
    g = per_time.groupBy(*keys).agg(
        F.sum("n").alias("tests"),
        F.sum("k1").alias("k1"),
        F.sum("k2").alias("k2"),
        F.sum("bl").alias("bl"),
        F.sum("inv").alias("inv"),
        F.sum(F.when(F.col("device_time").isNotNull(), F.col("n") - 1).otherwise(0)).alias(
            "repeats"
        ),
    )
    measures = {
        "missing_kits": ((F.col("k1") == 0).cast("int") + (F.col("k2") == 0).cast("int")).cast(
            RATE
        ),
        "repeated_device_time": F.col("repeats").cast(RATE),
        "blocklisted_pct": pct("bl", "tests"),
        "invalid_pct": pct("inv", "tests"),
    }
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                expr.alias("observed"),
                F.lit(limits[name]).cast(RATE).alias("threshold"),
            )
            for name, expr in measures.items()
        ]
    )
    return (
        g.select(*keys, F.explode(rows).alias("_m"))
        .select(*keys, "_m.check_name", "_m.observed", "_m.threshold")
        .filter(F.col("observed") > F.col("threshold"))
    )


DQ_CHECKS_SQL = f"""
WITH {sqltext.LATEST},
t AS (
    SELECT l.*, c.name AS carrier FROM latest l LEFT JOIN carriers c ON l.carrier_id = c.carrier_id
),
g AS (
    SELECT collection_set_id AS csid, carrier, employee_letter AS emp,
        count(*) AS tests,
        count(*) FILTER (WHERE kit_type_id = 1) AS k1, count(*) FILTER (WHERE kit_type_id = 2) AS k2,
        count(*) FILTER (WHERE blocklisted IS TRUE) AS bl,
        count(*) FILTER (WHERE flag_valid IS NOT TRUE) AS inv,
        count(device_time) - count(DISTINCT CASE WHEN device_time IS NOT NULL
                                            THEN (device_id, device_time) END) AS repeats
    FROM t GROUP BY ALL
),
m AS (
    SELECT csid, carrier, emp, 'missing_kits' AS check_name,
           CAST((k1 = 0)::INT + (k2 = 0)::INT AS DECIMAL(18,2)) AS observed,
           CAST(0 AS DECIMAL(18,2)) AS threshold FROM g
    UNION ALL SELECT csid, carrier, emp, 'repeated_device_time', CAST(repeats AS DECIMAL(18,2)),
           CAST(0 AS DECIMAL(18,2)) FROM g
    UNION ALL SELECT csid, carrier, emp, 'blocklisted_pct', {sqltext.pct("bl", "tests")},
           CAST(5 AS DECIMAL(18,2)) FROM g
    UNION ALL SELECT csid, carrier, emp, 'invalid_pct', {sqltext.pct("inv", "tests")},
           CAST(2 AS DECIMAL(18,2)) FROM g
)
SELECT * FROM m WHERE observed > threshold
"""
