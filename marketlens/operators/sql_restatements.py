"""SQL restatements of reports, for DuckDB over views named like the inputs.

Each constant states, in plain SQL, what the report of the same name
returns; the tests run both and compare.  The statements share the
building blocks in ``sqltext`` and reuse the statements kept beside the
report code where one report is built on another.
"""

from __future__ import annotations

from marketlens.operators import sqltext
from marketlens.operators.daily import DAILY_METRICS_SQL
from marketlens.operators.failures import FAILURE_STREAKS_SQL, SINGLE_DEVICE_STREAKS_SQL
from marketlens.operators.kits import DAILY_KIT_RATES_SQL
from marketlens.operators.network import DEVICE_NR_SHARE_SQL
from marketlens.operators.quality import BLOCKLIST_RATE_SQL

pct = sqltext.pct
FAILED = sqltext.failed()
STRIP = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"


def _local(ts: str = "device_time", zone: str = "zone") -> str:
    return f"timezone({zone}, timezone('UTC', {ts}))"


PREVIOUS_COLLECTION_SET_SQL = f"""
WITH {sqltext.PAIRS}
SELECT csid, CAST(comp AS INTEGER) AS comp, source FROM pairs
"""

REPORTING_TESTS_SQL = f"""
WITH {sqltext.ENRICHED}
SELECT test_id, csid, collection_set, collection_type_id, carrier, emp, kit_type_id, device_id,
       test_type_id, device_time, loc_day, flag_access_success, flag_task_success,
       call_network_type, best_network_type, ul_speed, dl_speed, ldrs_access_sp, ldrs_task_sp
FROM rep
"""

DEVICE_TESTS_SQL = f"""
WITH {sqltext.LATEST}
SELECT t.test_id, t.collection_set_id AS csid, s.product_period, t.device_id,
       concat_ws('-', t.friendly_name, CAST(t.device_id AS VARCHAR)) AS device_f_name,
       t.test_type_id, t.period_name, t.flag_valid, t.blocklisted, t.best_network_type
FROM latest t LEFT JOIN collection_sets s ON t.collection_set_id = s.collection_set_id
"""

EXCLUDED_TESTS_SQL = f"""
WITH {sqltext.LATEST}
SELECT collection_set_id AS csid, test_id, device_id, test_type_id, blocklisted,
       manual_blacklist_remark, auto_bl_reason
FROM latest
WHERE blocklisted IS TRUE OR manual_blacklist_remark IS NOT NULL OR auto_bl_reason IS NOT NULL
"""


def _kit_join(alias: str, kit: int) -> str:
    return (
        f"LEFT JOIN dk {alias} ON {alias}.kit_type_id = {kit} AND {alias}.csid = k.csid "
        f"AND {alias}.collection_type_id IS NOT DISTINCT FROM k.collection_type_id "
        f"AND {alias}.carrier = k.carrier AND {alias}.emp = k.emp AND {alias}.loc_day = k.loc_day"
    )


_KIT_COLS = ",\n    ".join(
    f"k1.{r}_rate AS k1_{r}, k2.{r}_rate AS k2_{r}, "
    f"CAST(round(k2.{r}_rate - k1.{r}_rate, 1) AS DECIMAL(18,1)) AS {r}_delta"
    for r in ("block", "drop", "volte", "vonr", "nsa", "sa")
)

KIT_RATE_COMPARISON_SQL = f"""
WITH dk AS ({DAILY_KIT_RATES_SQL}),
k AS (SELECT DISTINCT collection_set, csid, collection_type_id, carrier, emp, loc_day FROM dk)
SELECT k.collection_set, k.csid, k.collection_type_id, k.carrier, k.emp, k.loc_day,
    {_KIT_COLS},
    k1.total_m2m AS total_m2m, k1.data_test AS data_test
FROM k
{_kit_join("k1", 1)}
{_kit_join("k2", 2)}
"""

_MEMBERS = """members AS (
    SELECT csid AS review_csid, csid AS member, 'current' AS role FROM pairs
    UNION ALL
    SELECT p.csid, p.comp, 'comparison' FROM pairs p
    JOIN collection_sets s ON s.collection_set_id = p.comp
)"""

DAILY_METRICS_BY_PERIOD_SQL = f"""
WITH dm AS ({DAILY_METRICS_SQL}), {sqltext.PAIRS}, {_MEMBERS},
m AS (SELECT DISTINCT review_csid, member FROM members)
SELECT m.review_csid, d.csid, d.collection_set,
    CASE WHEN d.collection_set LIKE '%2025-1H' THEN '2025-1H'
         WHEN d.collection_set LIKE '%2025-2H' THEN '2025-2H' ELSE 'Other' END AS period,
    d.carrier, d.test_type_id, d.loc_day, d.n_grp, d.acc, d.task,
    d.ul_speed_50p, d.dl_speed_50p, d.ldrs_access_sp_95p, d.ldrs_task_sp_95p
FROM dm d JOIN m ON m.member = d.csid
"""

SUCCESS_SERIES_SQL = f"""
WITH b AS ({DAILY_METRICS_BY_PERIOD_SQL})
SELECT review_csid, csid, period, carrier, test_type_id, loc_day, n_grp, 'acc' AS measure, acc AS value FROM b
UNION ALL
SELECT review_csid, csid, period, carrier, test_type_id, loc_day, n_grp, 'task', task FROM b
"""

SPEED_SERIES_SQL = f"""
WITH b AS ({DAILY_METRICS_BY_PERIOD_SQL}),
n AS (SELECT * FROM b WHERE period IN ('2025-1H', '2025-2H'))
SELECT review_csid, csid, period, carrier, test_type_id, loc_day, 'ul_speed_50p' AS measure, ul_speed_50p AS value FROM n WHERE test_type_id = 19
UNION ALL SELECT review_csid, csid, period, carrier, test_type_id, loc_day, 'dl_speed_50p', dl_speed_50p FROM n WHERE test_type_id = 20
UNION ALL SELECT review_csid, csid, period, carrier, test_type_id, loc_day, 'ldrs_access_sp_95p', ldrs_access_sp_95p FROM n WHERE test_type_id = 26
UNION ALL SELECT review_csid, csid, period, carrier, test_type_id, loc_day, 'ldrs_task_sp_95p', ldrs_task_sp_95p FROM n WHERE test_type_id = 26
"""

DEVICE_NR_SHARE_BY_PERIOD_SQL = f"""
WITH ds AS ({DEVICE_NR_SHARE_SQL}), {sqltext.PAIRS}, {_MEMBERS}
SELECT m.review_csid, m.role, d.csid, d.product_period, d.device_f_name, d.sa_status, d.dl_count, d.dl_pct
FROM ds d JOIN members m ON m.member = d.csid
"""

BLOCKLIST_RATE_COMPARISON_SQL = f"""
WITH br AS ({BLOCKLIST_RATE_SQL}), {sqltext.PAIRS}
SELECT b.csid, p.comp, b.test_type_id, b.valid_tests, b.bl_rate AS current_rate,
       o.bl_rate AS past_rate, CAST(b.bl_rate - o.bl_rate AS DECIMAL(18,2)) AS delta
FROM br b LEFT JOIN pairs p ON p.csid = b.csid
LEFT JOIN br o ON o.csid = p.comp AND o.test_type_id = b.test_type_id
"""

REPORTABLE_FLAG_AUDIT_SQL = f"""
WITH {sqltext.LATEST},
d AS (SELECT *, (flag_valid IS TRUE AND period_name IS NOT NULL AND blocklisted IS NOT TRUE) AS derived
      FROM latest)
SELECT collection_set_id AS csid, count(*) AS tests,
    count(*) FILTER (WHERE is_reportable IS NULL) AS stored_null,
    count(*) FILTER (WHERE is_reportable = derived) AS agree,
    count(*) FILTER (WHERE is_reportable AND NOT derived) AS stored_only,
    count(*) FILTER (WHERE NOT is_reportable AND derived) AS derived_only
FROM d GROUP BY collection_set_id
"""

COLLECTION_SET_OVERVIEW_SQL = f"""
WITH {sqltext.ENRICHED},
g AS (
    SELECT csid, count(*) AS tests, count(DISTINCT device_id) AS devices,
        count(DISTINCT carrier_id) AS carriers, min(device_time) AS first_time,
        max(device_time) AS last_time,
        count(DISTINCT CAST({_local()} AS DATE)) AS active_days,
        count(*) FILTER (WHERE is_rep) AS reportable
    FROM enriched GROUP BY csid
)
SELECT s.collection_set_id AS csid, s.collection_set, s.product_period,
    coalesce(g.tests, 0) AS tests, coalesce(g.devices, 0) AS devices,
    coalesce(g.carriers, 0) AS carriers, g.first_time, g.last_time,
    coalesce(g.active_days, 0) AS active_days, coalesce(g.reportable, 0) AS reportable,
    {pct("g.reportable", "g.tests")} AS reportable_pct
FROM collection_sets s LEFT JOIN g ON g.csid = s.collection_set_id
"""

HOURLY_FAILURE_PROFILE_SQL = f"""
WITH {sqltext.ENRICHED},
h AS (SELECT csid, carrier, test_type_id, CAST(hour({_local()}) AS INTEGER) AS local_hour,
             {FAILED} AS failed FROM rep)
SELECT csid, carrier, test_type_id, local_hour, count(*) AS tests,
    count(*) FILTER (WHERE failed) AS failures,
    {pct("count(*) FILTER (WHERE failed)", "count(*)")} AS fail_pct
FROM h WHERE local_hour IS NOT NULL GROUP BY csid, carrier, test_type_id, local_hour
"""

LATE_UPLOAD_REPORT_SQL = f"""
WITH f AS (
    SELECT * FROM field_tests
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY uploaded_at) = 1
),
c AS (
    SELECT collection_set_id AS csid,
        CASE WHEN uploaded_at < device_time THEN 'negative'
             WHEN uploaded_at < device_time + INTERVAL 1 HOUR THEN 'under_1h'
             WHEN uploaded_at < device_time + INTERVAL 24 HOUR THEN 'under_1d'
             WHEN uploaded_at < device_time + INTERVAL 7 DAY THEN 'under_7d'
             ELSE 'late' END AS delay_class
    FROM f WHERE device_time IS NOT NULL
),
g AS (SELECT csid, delay_class, count(*) AS tests FROM c GROUP BY csid, delay_class)
SELECT csid, delay_class, tests,
    {pct("tests", "sum(tests) OVER (PARTITION BY csid)")} AS pct
FROM g
"""

DUPLICATE_UPLOAD_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM field_tests GROUP BY ALL),
per_test AS (
    SELECT test_id, count(DISTINCT uploaded_at) AS ups,
        arg_min({'b': blocklisted, 'v': flag_valid, 'r': is_reportable}, uploaded_at) AS first_v,
        arg_max({'b': blocklisted, 'v': flag_valid, 'r': is_reportable}, uploaded_at) AS last_v
    FROM d GROUP BY test_id
),
per_set AS (
    SELECT collection_set_id AS csid, test_id, sum(c) AS n, count(*) AS distinct_rows
    FROM d GROUP BY collection_set_id, test_id
)
SELECT csid, sum(n) AS n_rows, count(*) AS tests, sum(n - distinct_rows) AS exact_repeats,
    count(*) FILTER (WHERE ups >= 2) AS reprocessed,
    count(*) FILTER (WHERE first_v IS DISTINCT FROM last_v) AS outcome_changed
FROM per_set JOIN per_test USING (test_id)
GROUP BY csid
"""

_FOLD = "lower(" + STRIP + ")"

EXCLUSION_SUMMARY_BY_MARKET_SQL = f"""
WITH {sqltext.LATEST},
t AS (SELECT l.*, s.market_id, s.product_period FROM latest l
      JOIN collection_sets s ON l.collection_set_id = s.collection_set_id),
tot AS (SELECT market_id, product_period, count(*) AS n FROM t GROUP BY market_id, product_period),
r AS (
    SELECT market_id, product_period, 'manual_blacklist_remark' AS exclusion_category,
           {_FOLD.format("manual_blacklist_remark")} AS reason
    FROM t WHERE manual_blacklist_remark IS NOT NULL
    UNION ALL
    SELECT market_id, product_period, 'auto_bl_reason', {_FOLD.format("auto_bl_reason")}
    FROM t WHERE auto_bl_reason IS NOT NULL
),
c AS (SELECT market_id, product_period, exclusion_category, reason, count(*) AS row_count
      FROM r GROUP BY ALL)
SELECT c.market_id, c.product_period, c.exclusion_category, c.reason, c.row_count,
    {pct("c.row_count", "tot.n")} AS share_pct
FROM c JOIN tot ON tot.market_id IS NOT DISTINCT FROM c.market_id
               AND tot.product_period = c.product_period
"""

EXCLUSION_TOTALS_SQL = f"""
WITH {sqltext.ENRICHED},
t AS (SELECT * FROM enriched WHERE collection_set IS NOT NULL),
r AS (
    SELECT *, 'manual_blacklist_remark' AS exclusion_category, {_FOLD.format("manual_blacklist_remark")} AS reason
    FROM t WHERE manual_blacklist_remark IS NOT NULL
    UNION ALL
    SELECT *, 'auto_bl_reason', {_FOLD.format("auto_bl_reason")} FROM t WHERE auto_bl_reason IS NOT NULL
),
every_test AS (
    SELECT market_id, product_period, carrier, grouping(market_id, product_period, carrier) AS g, count(*) AS n
    FROM t GROUP BY CUBE (market_id, product_period, carrier)
),
e AS (
    SELECT exclusion_category, market_id, product_period, carrier, reason,
        grouping(market_id, product_period, carrier) AS g, grouping(reason) AS g_reason, count(*) AS row_count
    FROM r GROUP BY exclusion_category, CUBE (market_id, product_period, carrier, reason)
)
SELECT exclusion_category, e.market_id, e.product_period, e.carrier, reason,
    g & 4 > 0 AS all_markets, g & 2 > 0 AS all_periods, g & 1 > 0 AS all_carriers, g_reason = 1 AS all_reasons,
    row_count, {pct("row_count", "n")} AS share_pct
FROM e JOIN every_test a USING (g)
WHERE e.market_id IS NOT DISTINCT FROM a.market_id AND e.product_period IS NOT DISTINCT FROM a.product_period
    AND e.carrier IS NOT DISTINCT FROM a.carrier
"""

CROSS_MARKET_DROP_RANKING_SQL = f"""
WITH {sqltext.ENRICHED},
g AS (
    SELECT product_period, carrier, csid,
        count(*) FILTER (WHERE test_type_id = 23) AS calls,
        count(*) FILTER (WHERE test_type_id = 23 AND flag_task_success IS FALSE) AS drops,
        count(*) FILTER (WHERE test_type_id = 23 AND flag_access_success IS TRUE
                         AND flag_task_success IS NULL) AS nt
    FROM rep WHERE set_type_id = 1 GROUP BY product_period, carrier, csid
),
r AS (SELECT *, {pct("drops", "calls - nt")} AS drop_rate FROM g)
SELECT product_period, carrier, csid, calls, drops, drop_rate,
    CAST(CASE WHEN drop_rate IS NOT NULL THEN
        rank() OVER (PARTITION BY product_period, carrier ORDER BY drop_rate DESC NULLS LAST) END AS INTEGER)
        AS drop_rank,
    count(drop_rate) OVER (PARTITION BY product_period, carrier) AS n_sets
FROM r
"""

CALL_BEARER_SHARE_BY_DEVICE_SQL = f"""
WITH {sqltext.ENRICHED},
c AS (SELECT * FROM rep WHERE test_type_id = 23 AND flag_access_success IS TRUE),
pc AS (SELECT csid, device_id, carrier, count(*) AS n FROM c GROUP BY csid, device_id, carrier),
top AS (SELECT csid, device_id, carrier FROM pc
        QUALIFY row_number() OVER (PARTITION BY csid, device_id ORDER BY n DESC, carrier ASC NULLS LAST) = 1),
g AS (
    SELECT csid, device_id, count(*) AS calls,
        count(*) FILTER (WHERE call_network_type = 'VoLTE') AS volte,
        count(*) FILTER (WHERE call_network_type = 'VoNR') AS vonr,
        count(*) FILTER (WHERE call_network_type IS NULL) AS unk
    FROM c GROUP BY csid, device_id
)
SELECT g.csid, g.device_id, t.carrier, g.calls,
    {pct("volte", "calls")} AS volte_pct, {pct("vonr", "calls")} AS vonr_pct,
    {pct("calls - volte - vonr - unk", "calls")} AS other_pct, {pct("unk", "calls")} AS unknown_pct
FROM g JOIN top t ON t.csid = g.csid AND t.device_id = g.device_id
"""

DEVICE_IDENTITY_CONFLICTS_SQL = f"""
WITH {sqltext.LATEST}
SELECT collection_set_id AS csid, device_id, count(*) AS tests,
    count(DISTINCT {_FOLD.format("friendly_name")}) AS names,
    count(DISTINCT carrier_id) AS carriers, count(DISTINCT kit_type_id) AS kits,
    count(DISTINCT upper(employee_letter)) AS emps
FROM latest GROUP BY collection_set_id, device_id
HAVING count(DISTINCT {_FOLD.format("friendly_name")}) > 1 OR count(DISTINCT carrier_id) > 1
    OR count(DISTINCT kit_type_id) > 1 OR count(DISTINCT upper(employee_letter)) > 1
"""

REVISION_AUDIT_SQL = """
WITH ids AS (SELECT DISTINCT test_id FROM field_tests),
r AS (
    SELECT r.*, i.test_id IS NOT NULL AS known,
        count(*) OVER (PARTITION BY r.test_id, r.revised_at) AS same_instant
    FROM test_revisions r LEFT JOIN ids i ON i.test_id = r.test_id
)
SELECT reviewer, count(*) AS revisions, count(DISTINCT test_id) AS tests,
    count(*) FILTER (WHERE NOT known) AS orphans,
    count(*) FILTER (WHERE blacklisted IS TRUE) AS set_blocklisted,
    count(*) FILTER (WHERE blacklisted IS FALSE) AS cleared_blocklisted,
    count(*) FILTER (WHERE flag_valid IS NOT NULL) AS validity_changes,
    count(*) FILTER (WHERE manual_blacklist_remark IS NOT NULL) AS remark_changes,
    count(*) FILTER (WHERE same_instant > 1) AS tied
FROM r GROUP BY reviewer
"""

_REVISIONS = """rv AS (
    SELECT test_id, count(*) AS n,
        arg_max(revision_id, (revised_at, revision_id)) AS last_id,
        arg_max(flag_valid, (revised_at, revision_id)) FILTER (WHERE flag_valid IS NOT NULL) AS fv,
        arg_max(blacklisted, (revised_at, revision_id)) FILTER (WHERE blacklisted IS NOT NULL) AS bl,
        arg_max(manual_blacklist_remark, (revised_at, revision_id))
            FILTER (WHERE manual_blacklist_remark IS NOT NULL) AS rm
    FROM test_revisions GROUP BY test_id
)"""

APPLY_TEST_REVISIONS_SQL = f"""
WITH {sqltext.LATEST}, {_REVISIONS}
SELECT l.test_id, l.collection_set_id, coalesce(rv.fv, l.flag_valid) AS flag_valid,
    coalesce(rv.bl, l.blocklisted) AS blocklisted,
    coalesce(rv.rm, l.manual_blacklist_remark) AS manual_blacklist_remark,
    coalesce(rv.n, 0) AS n_revisions, rv.last_id AS last_revision_id
FROM latest l LEFT JOIN rv ON rv.test_id = l.test_id
"""

REVISED_BLOCKLIST_RATE_SQL = f"""
WITH {sqltext.LATEST}, {_REVISIONS},
t AS (SELECT l.collection_set_id AS csid, l.test_type_id, l.period_name,
             coalesce(rv.fv, l.flag_valid) AS fv, coalesce(rv.bl, l.blocklisted) AS bl
      FROM latest l LEFT JOIN rv ON rv.test_id = l.test_id),
a AS (SELECT csid, test_type_id, count(*) AS valid_tests,
             count(*) FILTER (WHERE bl IS TRUE) AS blocklists
      FROM t WHERE period_name IS NOT NULL AND fv IS TRUE GROUP BY csid, test_type_id),
b AS ({BLOCKLIST_RATE_SQL})
SELECT a.csid, a.test_type_id, a.valid_tests, a.blocklists,
    {pct("a.blocklists", "a.valid_tests")} AS bl_rate, b.bl_rate AS before_rate
FROM a LEFT JOIN b ON b.csid = a.csid AND b.test_type_id = a.test_type_id
"""

OUT_OF_WINDOW_TESTS_SQL = f"""
WITH {sqltext.LATEST},
t AS (
    SELECT l.collection_set_id AS csid, l.device_time,
        CAST({_local("l.device_time", "s.time_zone")} AS DATE) AS ld, s.start_date, s.end_date
    FROM latest l JOIN collection_sets s ON l.collection_set_id = s.collection_set_id
    WHERE l.device_time IS NOT NULL AND s.time_zone IS NOT NULL
),
w AS (SELECT *, CASE WHEN ld < start_date THEN 'before' WHEN ld > end_date THEN 'after' END AS side
      FROM t)
SELECT csid, side, count(*) AS tests, min(device_time) AS earliest, max(device_time) AS latest
FROM w WHERE side IS NOT NULL GROUP BY csid, side
"""

COLLECTION_PROGRESS_SQL = f"""
WITH {sqltext.ENRICHED},
t AS (SELECT csid, CAST({_local()} AS DATE) AS local_date, is_rep, start_date
      FROM enriched
      WHERE start_date IS NOT NULL AND device_time IS NOT NULL AND zone IS NOT NULL),
g AS (SELECT csid, local_date, count(*) AS tests, count(*) FILTER (WHERE is_rep) AS reportable,
             any_value(start_date) AS start_date
      FROM t GROUP BY csid, local_date)
SELECT csid, local_date, CAST(local_date - start_date AS INTEGER) AS day_index, tests, reportable,
    sum(tests) OVER (PARTITION BY csid ORDER BY local_date) AS cumulative_tests
FROM g
"""

STREAK_SUMMARY_BY_CARRIER_SQL = f"""
WITH s AS ({FAILURE_STREAKS_SQL}), sd AS ({SINGLE_DEVICE_STREAKS_SQL})
SELECT s.csid, s.carrier, count(*) AS streaks, count(sd.device_id) AS single_device,
    sum(s.n_failures) AS failures_in_streaks, max(s.n_failures) AS longest,
    count(DISTINCT s.device_id) AS devices,
    {pct("count(sd.device_id)", "count(*)")} AS single_pct
FROM s LEFT JOIN sd ON sd.csid = s.csid AND sd.device_id = s.device_id
                   AND sd.first_test_id = s.first_test_id
GROUP BY s.csid, s.carrier
"""

TEST_TYPE_MIX_COMPARISON_SQL = f"""
WITH {sqltext.LATEST}, {sqltext.PAIRS},
c AS (SELECT collection_set_id AS csid, test_type_id, count(*) AS n FROM latest GROUP BY ALL),
s AS (SELECT csid, test_type_id, n, {pct("n", "sum(n) OVER (PARTITION BY csid)")} AS share FROM c),
all_sets AS (SELECT csid FROM s UNION SELECT csid FROM pairs),
r AS (SELECT a.csid, p.comp FROM all_sets a LEFT JOIN pairs p ON p.csid = a.csid),
k AS (SELECT csid, test_type_id FROM s
      UNION SELECT r.csid, o.test_type_id FROM r JOIN s o ON o.csid = r.comp),
has AS (SELECT DISTINCT csid FROM s)
SELECT k.csid, r.comp, k.test_type_id, coalesce(cur.n, 0) AS tests,
    CAST(coalesce(cur.share, 0) AS DECIMAL(18,2)) AS current_share,
    CAST(CASE WHEN h.csid IS NOT NULL THEN coalesce(o.share, 0) END AS DECIMAL(18,2)) AS past_share,
    CAST(coalesce(cur.share, 0) - CASE WHEN h.csid IS NOT NULL THEN coalesce(o.share, 0) END
         AS DECIMAL(18,2)) AS delta
FROM k JOIN r ON r.csid = k.csid
LEFT JOIN s cur ON cur.csid = k.csid AND cur.test_type_id = k.test_type_id
LEFT JOIN s o ON o.csid = r.comp AND o.test_type_id = k.test_type_id
LEFT JOIN has h ON h.csid = r.comp
"""

_MEDIAN = "CAST(round(CAST(quantile_cont(CASE WHEN test_type_id = {t} THEN {c} END, 0.5) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"

CARRIER_PERIOD_TREND_SQL = f"""
WITH {sqltext.ENRICHED},
g AS (
    SELECT market_id, product_period, carrier,
        count(*) FILTER (WHERE test_type_id = 23) AS n23,
        count(*) FILTER (WHERE test_type_id = 20) AS n20,
        count(*) FILTER (WHERE test_type_id = 19) AS n19,
        {pct("count(*) FILTER (WHERE test_type_id = 23 AND flag_access_success IS FALSE)", "count(*) FILTER (WHERE test_type_id = 23)")} AS v_block,
        {pct("count(*) FILTER (WHERE test_type_id = 23 AND flag_task_success IS FALSE)",
             "count(*) FILTER (WHERE test_type_id = 23) - count(*) FILTER (WHERE test_type_id = 23 AND flag_access_success IS TRUE AND flag_task_success IS NULL)")} AS v_drop,
        {_MEDIAN.format(t=20, c="dl_speed")} AS v_dl,
        {_MEDIAN.format(t=19, c="ul_speed")} AS v_ul
    FROM rep WHERE set_type_id = 1 GROUP BY market_id, product_period, carrier
),
l AS (
    SELECT market_id, carrier, 'm2m_block' AS metric, product_period, v_block AS value FROM g WHERE n23 > 0
    UNION ALL SELECT market_id, carrier, 'm2m_drop', product_period, v_drop FROM g WHERE n23 > 0
    UNION ALL SELECT market_id, carrier, 'dl_speed_50p', product_period, v_dl FROM g WHERE n20 > 0
    UNION ALL SELECT market_id, carrier, 'ul_speed_50p', product_period, v_ul FROM g WHERE n19 > 0
)
SELECT market_id, carrier, metric, product_period, value,
    CAST(value - lag(value) OVER (PARTITION BY market_id, carrier, metric ORDER BY product_period)
         AS DECIMAL(18,2)) AS change
FROM l
"""

_MOST_FREQUENT = """top AS (SELECT csid, device_id, carrier FROM pc
        QUALIFY row_number() OVER (PARTITION BY csid, device_id
                                   ORDER BY n DESC, carrier ASC NULLS LAST) = 1)"""

DEVICE_HEALTH_RANKING_SQL = f"""
WITH {sqltext.ENRICHED}, s AS ({FAILURE_STREAKS_SQL}),
pc AS (SELECT csid, device_id, carrier, count(*) AS n,
              count(*) FILTER (WHERE {FAILED}) AS f
       FROM rep GROUP BY csid, device_id, carrier),
{_MOST_FREQUENT},
d AS (SELECT csid, device_id, sum(n) AS tests, sum(f) AS failures FROM pc
      GROUP BY csid, device_id HAVING sum(n) >= 20),
st AS (SELECT csid, device_id, count(*) AS streaks FROM s GROUP BY csid, device_id),
x AS (SELECT d.csid, d.device_id, t.carrier, d.tests, d.failures,
             {pct("d.failures", "d.tests")} AS fail_pct, coalesce(st.streaks, 0) AS streaks
      FROM d JOIN top t ON t.csid = d.csid AND t.device_id = d.device_id
      LEFT JOIN st ON st.csid = d.csid AND st.device_id = d.device_id)
SELECT csid, CAST(row_number() OVER (PARTITION BY csid ORDER BY fail_pct DESC, failures DESC,
                                      device_id) AS INTEGER) AS health_rank,
       device_id, carrier, tests, failures, fail_pct, streaks
FROM x QUALIFY health_rank <= 10
"""

EMPLOYEE_QUALITY_SUMMARY_SQL = f"""
WITH {sqltext.ENRICHED}, s AS ({FAILURE_STREAKS_SQL}), sd AS ({SINGLE_DEVICE_STREAKS_SQL}),
g AS (SELECT csid, emp, count(*) AS tests, count(*) FILTER (WHERE is_rep) AS reportable,
             count(*) FILTER (WHERE blocklisted IS TRUE) AS bl,
             count(*) FILTER (WHERE flag_valid IS NOT TRUE) AS inv
      FROM enriched GROUP BY csid, emp),
a AS (SELECT csid, emp, count(*) AS n FROM s GROUP BY csid, emp),
b AS (SELECT csid, emp, count(*) AS n FROM sd GROUP BY csid, emp)
SELECT g.csid, g.emp, g.tests, g.reportable, {pct("g.bl", "g.tests")} AS blocklisted_pct,
    {pct("g.inv", "g.tests")} AS invalid_pct, coalesce(a.n, 0) AS streaks,
    coalesce(b.n, 0) AS single_streaks
FROM g LEFT JOIN a ON a.csid = g.csid AND a.emp IS NOT DISTINCT FROM g.emp
       LEFT JOIN b ON b.csid = g.csid AND b.emp IS NOT DISTINCT FROM g.emp
"""

DRIVE_SESSIONS_SQL = f"""
WITH {sqltext.ENRICHED},
t AS (SELECT csid, device_id, test_id, device_time, {FAILED} AS failed,
             lag(device_time) OVER (PARTITION BY csid, device_id ORDER BY device_time, test_id) AS prev
      FROM rep WHERE device_time IS NOT NULL),
u AS (SELECT *, sum(CASE WHEN prev IS NULL OR device_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY csid, device_id ORDER BY device_time, test_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
      FROM t)
SELECT csid, device_id, arg_min(test_id, (device_time, test_id)) AS first_test_id,
    min(device_time) AS session_start, max(device_time) AS session_end, count(*) AS tests,
    count(*) FILTER (WHERE failed) AS failures
FROM u GROUP BY csid, device_id, sess
"""

FAILURE_HOTSPOT_HOURS_SQL = f"""
WITH {sqltext.ENRICHED},
t AS (SELECT csid, date_trunc('hour', {_local()}) AS h, device_id, carrier, {FAILED} AS failed
      FROM rep WHERE device_time IS NOT NULL AND zone IS NOT NULL)
SELECT csid, h AS local_hour_start, count(*) AS tests, count(*) FILTER (WHERE failed) AS failures,
    count(DISTINCT device_id) FILTER (WHERE failed) AS failing_devices,
    count(DISTINCT carrier) FILTER (WHERE failed) AS failing_carriers
FROM t GROUP BY csid, h
HAVING count(DISTINCT device_id) FILTER (WHERE failed) >= 3
   AND count(DISTINCT carrier) FILTER (WHERE failed) >= 2
"""

OUTAGE_CLUSTERS_SQL = f"""
WITH s AS ({FAILURE_STREAKS_SQL}),
o AS (SELECT *, max(end_time) OVER (PARTITION BY csid, carrier ORDER BY start_time, end_time,
                     device_id, first_test_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM s),
c AS (SELECT *, sum(CASE WHEN reach IS NULL OR start_time > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY csid, carrier ORDER BY start_time, end_time, device_id, first_test_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cl
      FROM o)
SELECT csid, carrier, min(start_time) AS cluster_start, max(end_time) AS cluster_end,
    count(*) AS n_streaks, count(DISTINCT device_id) AS n_devices, sum(n_failures) AS failures
FROM c GROUP BY csid, carrier, cl HAVING count(DISTINCT device_id) >= 2
"""

RESTATED = {
    "previous_collection_set": PREVIOUS_COLLECTION_SET_SQL,
    "reporting_tests": REPORTING_TESTS_SQL,
    "device_tests": DEVICE_TESTS_SQL,
    "excluded_tests": EXCLUDED_TESTS_SQL,
    "kit_rate_comparison": KIT_RATE_COMPARISON_SQL,
    "daily_metrics_by_period": DAILY_METRICS_BY_PERIOD_SQL,
    "success_series": SUCCESS_SERIES_SQL,
    "speed_series": SPEED_SERIES_SQL,
    "device_nr_share_by_period": DEVICE_NR_SHARE_BY_PERIOD_SQL,
    "blocklist_rate_comparison": BLOCKLIST_RATE_COMPARISON_SQL,
    "reportable_flag_audit": REPORTABLE_FLAG_AUDIT_SQL,
    "collection_set_overview": COLLECTION_SET_OVERVIEW_SQL,
    "hourly_failure_profile": HOURLY_FAILURE_PROFILE_SQL,
    "late_upload_report": LATE_UPLOAD_REPORT_SQL,
    "duplicate_upload_report": DUPLICATE_UPLOAD_REPORT_SQL,
    "exclusion_summary_by_market": EXCLUSION_SUMMARY_BY_MARKET_SQL,
    "exclusion_totals": EXCLUSION_TOTALS_SQL,
    "cross_market_drop_ranking": CROSS_MARKET_DROP_RANKING_SQL,
    "call_bearer_share_by_device": CALL_BEARER_SHARE_BY_DEVICE_SQL,
    "device_identity_conflicts": DEVICE_IDENTITY_CONFLICTS_SQL,
    "revision_audit": REVISION_AUDIT_SQL,
    "apply_test_revisions": APPLY_TEST_REVISIONS_SQL,
    "revised_blocklist_rate": REVISED_BLOCKLIST_RATE_SQL,
    "out_of_window_tests": OUT_OF_WINDOW_TESTS_SQL,
    "collection_progress": COLLECTION_PROGRESS_SQL,
    "streak_summary_by_carrier": STREAK_SUMMARY_BY_CARRIER_SQL,
    "test_type_mix_comparison": TEST_TYPE_MIX_COMPARISON_SQL,
    "carrier_period_trend": CARRIER_PERIOD_TREND_SQL,
    "device_health_ranking": DEVICE_HEALTH_RANKING_SQL,
    "employee_quality_summary": EMPLOYEE_QUALITY_SUMMARY_SQL,
    "drive_sessions": DRIVE_SESSIONS_SQL,
    "failure_hotspot_hours": FAILURE_HOTSPOT_HOURS_SQL,
    "outage_clusters": OUTAGE_CLUSTERS_SQL,
}
