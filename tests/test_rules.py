"""Hand-computed cases: thresholds on both sides, NULL rules and rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions.rates import pct
from marketlens.operators import daily, prepare, quality
from marketlens.plans.inputs import ReviewInputs
from tests import rows as R


def _inputs(spark, test_rows, **kw):
    return ReviewInputs.from_frames(spark, R.tables(spark, test_rows, **kw))


def test_percent_rounds_half_away_from_zero_in_decimals(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (0, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [Decimal("14.38"), Decimal("33.33"), None, Decimal("66.67")]


def test_blocklist_rate_counts_null_flag_as_reportable(spark):
    rows = [{"blocklisted": i < 23} for i in range(159)] + [{"blocklisted": None}]
    rows += [{"flag_valid": None}, {"period_name": None}, {"flag_valid": False}]
    ri = _inputs(spark, rows)
    out = quality.blocklist_rate(ri.tests).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.valid_tests, r.blocklists, r.reportable) == (160, 23, 137)
    assert r.bl_rate == Decimal("14.38")


def test_latest_upload_wins_and_copies_collapse(spark):
    early, late = dt.datetime(2025, 3, 11), dt.datetime(2025, 3, 15)
    rows = [
        {"test_id": 7, "blocklisted": False, "uploaded_at": early},
        {"test_id": 7, "blocklisted": True, "uploaded_at": late},
        {"test_id": 7, "blocklisted": True, "uploaded_at": late},
        {"test_id": 8, "uploaded_at": early},
        {"test_id": 8, "uploaded_at": early},
    ]
    got = {r.test_id: r.blocklisted for r in _inputs(spark, rows).tests.collect()}
    assert got == {7: True, 8: False}


def test_local_day_uses_the_sets_zone_and_keeps_unmatched_rows(spark):
    rows = [
        {"test_id": 1, "device_time": dt.datetime(2025, 3, 9, 4, 30)},
        {"test_id": 2, "carrier_id": 9},
        {"test_id": 3, "collection_set_id": 999},
    ]
    got = {r.test_id: r for r in prepare.reporting_tests(_inputs(spark, rows).enriched).collect()}
    assert got[1].loc_day == "0308"
    assert got[2].carrier is None and got[2].collection_set == "East 2025-1H"
    assert got[3].collection_set is None and got[3].loc_day is None


def test_unknown_zone_gives_null_day_instead_of_failing(spark):
    sets = R.sets_df(
        spark,
        [(101, "Moon 2025-1H", 1, 1, "2025-1H", "Moon/Base", dt.date(2025, 3, 1), dt.date(2025, 3, 2))],
    )
    out = prepare.reporting_tests(_inputs(spark, [{}], sets=sets).enriched).collect()
    assert out[0].loc_day is None


def test_stored_reportable_flag_wins_over_the_rule(spark):
    rows = [
        {"test_id": 1, "is_reportable": False},
        {"test_id": 2, "is_reportable": True, "flag_valid": False},
        {"test_id": 3, "is_reportable": None, "blocklisted": None},
        {"test_id": 4, "is_reportable": None, "blocklisted": True},
    ]
    got = sorted(r.test_id for r in prepare.reporting_tests(_inputs(spark, rows).enriched).collect())
    assert got == [2, 3]


def _dec(v):
    return None if v is None else Decimal(str(v))


def _comparison_row(rank=None, metric="x", delta=None, pct_change=None):
    dec = _dec
    return (rank, 101, 100, "East 2025-1H", "Carrier A", metric, dec(1), dec(1), dec(delta), dec(pct_change), 1)


COMPARISON_SCHEMA = (
    "rank string, csid int, comp int, name string, carrier string, metric string, "
    "current_rate decimal(18,2), past_rate decimal(18,2), delta decimal(18,2), "
    "pct_change decimal(18,2), type smallint"
)


def _call(access, task, **kw):
    return {"test_type_id": 23, "flag_access_success": access, "flag_task_success": task, **kw}


KIT_RATES_SCHEMA = (
    "csid int, collection_set string, collection_type_id int, carrier string, emp string, "
    "kit_type_id int, loc_day string, block_rate decimal(18,2), drop_rate decimal(18,2), "
    "volte_rate decimal(18,2), vonr_rate decimal(18,2), nsa_rate decimal(18,2), "
    "sa_rate decimal(18,2), total_m2m bigint, data_test bigint"
)


def _kit_rate(kit, block, emp="A", day="0310"):
    d = Decimal(block)
    return (101, "East", 1, "Carrier A", emp, kit, day, d, d, d, d, d, d, 10 * kit, kit)


DIFF_SCHEMA = (
    "csid int, carrier string, emp string, loc_day string, test_type_id int, "
    "k1_acc decimal(18,2), k2_acc decimal(18,2), k1_tsk decimal(18,2), k2_tsk decimal(18,2), "
    "acc_delta decimal(18,2), tsk_delta decimal(18,2), n_grp bigint"
)


def test_exclusion_summary_counts_each_reason_once_per_category(spark):
    rows = [
        {"manual_blacklist_remark": "off route", "auto_bl_reason": "no gps"},
        {"manual_blacklist_remark": ""},
        {"manual_blacklist_remark": "Off Route "},
    ]
    out = quality.exclusion_summary(_inputs(spark, rows).tests).collect()
    got = {(r.exclusion_category, r.exclusion_detail): r.row_count for r in out}
    assert got == {
        ("manual_blacklist_remark", "off route"): 1,
        ("manual_blacklist_remark", ""): 1,
        ("manual_blacklist_remark", "Off Route "): 1,
        ("auto_bl_reason", "no gps"): 1,
    }


def test_daily_metrics_median_interpolates(spark):
    rows = [{"ul_speed": v, "test_type_id": 19} for v in (1.0, 2.0, 3.0, 10.0)]
    out = daily.daily_metrics(_inputs(spark, rows).reporting).collect()[0]
    assert out.ul_speed_50p == 2.5 and out.n_grp == 4


def test_previous_set_and_override_fallback(spark):
    sets = R.sets_df(
        spark,
        [
            (1, "A 2024-2H", 5, 1, "2024-2H", "UTC", dt.date(2024, 10, 1), dt.date(2024, 10, 2)),
            (2, "A 2025-1H", 5, 1, "2025-1H", "UTC", dt.date(2025, 3, 1), dt.date(2025, 3, 2)),
            (3, "N 2025-1H", None, 2, "2025-1H", "UTC", dt.date(2025, 3, 1), dt.date(2025, 3, 2)),
            (4, "N 2025-2H", None, 2, "2025-2H", "UTC", dt.date(2025, 9, 1), dt.date(2025, 9, 2)),
        ],
    )
    overrides = R.overrides_df(
        spark,
        [
            (1, 3, dt.datetime(2025, 1, 1), "rv"),
            (3, 77, dt.datetime(2025, 1, 1), None),
            (3, 88, dt.datetime(2025, 2, 1), None),
            (2, 3, dt.datetime(2025, 2, 1), "rv"),
        ],
    )
    got = {r.csid: (r.comp, r.source) for r in prepare.previous_collection_set(sets, overrides).collect()}
    assert got == {1: (3, "override"), 2: (1, "previous"), 3: (88, "override"), 4: (3, "previous")}
