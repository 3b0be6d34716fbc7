"""Building blocks for the DuckDB statements that restate reports as SQL.

Each report module keeps, beside its DataFrame code, a SQL statement that
states the same result over views named like the input tables.  The tests
run both and compare.  These helpers keep the repeated parts of those
statements (latest versions, rounding) identical everywhere.
"""

from __future__ import annotations

# Latest version of every test: the upload with the greatest uploaded_at.
LATEST = """latest AS (
    SELECT * FROM field_tests
    QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY uploaded_at DESC) = 1
)"""

# Latest tests with set attributes, carrier name, local day and reportable flag.
ENRICHED = (
    LATEST
    + """,
enriched AS (
    SELECT t.*, t.collection_set_id AS csid, t.employee_letter AS emp,
           s.collection_set, s.market_id, s.collection_type_id AS set_type_id,
           s.product_period, s.time_zone AS zone, s.start_date, s.end_date,
           c.name AS carrier,
           strftime(timezone(s.time_zone, timezone('UTC', t.device_time)), '%m%d') AS loc_day,
           coalesce(t.is_reportable,
                    t.flag_valid IS TRUE AND t.period_name IS NOT NULL
                    AND t.blocklisted IS NOT TRUE) AS is_rep
    FROM latest t
    LEFT JOIN collection_sets s ON t.collection_set_id = s.collection_set_id
    LEFT JOIN carriers c ON t.carrier_id = c.carrier_id
),
rep AS (SELECT * FROM enriched WHERE is_rep)"""
)


def pct(n: str, d: str) -> str:
    """100*n/d for non-negative integers, rounded half away from zero."""
    return (
        f"CAST(CASE WHEN ({d}) = 0 THEN NULL "
        f"ELSE ((20000 * ({n}) + ({d})) // (2 * ({d}))) / 100.0 END AS DECIMAL(18,2))"
    )


def round2(x: str) -> str:
    """Round a double half away from zero to 2 places, as a double."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)"


def failed(prefix: str = "") -> str:
    return (
        f"({prefix}flag_access_success IS NOT DISTINCT FROM false "
        f"OR {prefix}flag_task_success IS NOT DISTINCT FROM false)"
    )


def pct_signed(n: str, d: str) -> str:
    """100*n/d for two-place decimals of any sign, rounded half away from zero."""
    big_n = f"CAST(round(({n}) * 100) AS BIGINT)"
    big_d = f"CAST(round(({d}) * 100) AS BIGINT)"
    return (
        f"CAST(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({big_n}) * sign({big_d}) * "
        f"((20000 * abs({big_n}) + abs({big_d})) // (2 * abs({big_d}))) / 100.0 END AS DECIMAL(18,2))"
    )


# Each collection set's comparison set: the previous set of its market and
# collection type, else the latest manual override.
PAIRS = """prev AS (
    SELECT collection_set_id AS csid,
           lag(collection_set_id) OVER (PARTITION BY market_id, collection_type_id
                                        ORDER BY product_period, collection_set_id) AS previous
    FROM collection_sets
),
ov AS (SELECT collection_set_id AS csid, arg_max(comp_csid, entered_at) AS override
       FROM comp_overrides GROUP BY 1),
pairs AS (SELECT p.csid, coalesce(p.previous, o.override) AS comp,
                 CASE WHEN p.previous IS NOT NULL THEN 'previous'
                      WHEN o.override IS NOT NULL THEN 'override' END AS source
          FROM prev p LEFT JOIN ov o USING (csid))"""
