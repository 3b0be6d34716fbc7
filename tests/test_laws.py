"""Reports without a SQL restatement, checked by hand-built cases and laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators import dimensions, failures, overview, prepare
from marketlens.plans import jobs
from marketlens.plans.inputs import ReviewInputs
from tests import rows as R

D = dt.date(2025, 3, 1)


def _sets(spark, rows):
    return R.sets_df(spark, rows)


def test_dimension_validation_lists_each_problem(spark):
    sets = _sets(
        spark,
        [
            (1, "A 2025-1H", 1, 1, "2025-1H", None, D, D),
            (2, "B 2025-1H", 2, 1, "2025-1H", "Mars/Olympus", D, D - dt.timedelta(days=1)),
            (3, "C 2025-1H R2", 3, 1, "2025-1H", "UTC", D, D),
            (4, "D 2025-1H", 4, 1, "2025-1H", "America/Chicago", D, D),
        ],
    )
    carriers = spark.createDataFrame(
        [(1, "Aster"), (2, " aster "), (3, "Bluefin")], "carrier_id int, name string"
    )
    overrides = R.overrides_df(
        spark,
        [
            (4, 1, dt.datetime(2025, 1, 1, 8, 0, 0, 123456), "rv"),
            (4, 9, dt.datetime(2025, 2, 1), "rv"),
        ],
    )
    got = {tuple(r) for r in dimensions.dimension_validation(sets, carriers, overrides).collect()}
    assert got == {
        ("collection_sets", "1", "time_zone_missing"),
        ("collection_sets", "2", "time_zone_unknown"),
        ("collection_sets", "2", "window_reversed"),
        ("collection_sets", "3", "name_without_period"),
        ("carriers", "1", "duplicate_name"),
        ("carriers", "2", "duplicate_name"),
        ("comp_overrides", "4|2025-01-01 08:00:00.123456", "superseded"),
        ("comp_overrides", "4|2025-02-01 00:00:00.000000", "unknown_set"),
    }


def test_comparison_chain_walks_back_and_marks_broken_walks(spark):
    sets = _sets(
        spark,
        [(i, f"S {i} 2025-1H", None, 1, "2025-1H", "UTC", D, D) for i in (1, 2, 3, 4, 5, 6)],
    )
    pairs = spark.createDataFrame(
        [(1, None, None), (2, 1, "previous"), (3, 2, "previous"), (4, 99, "override"),
         (5, 6, "override"), (6, 5, "override")],
        "csid int, comp int, source string",
    )
    got = {r.csid: (r.root_csid, r.depth, list(r.chain), r.broken)
           for r in dimensions.comparison_chain(pairs, sets).collect()}
    assert got[3] == (1, 2, [3, 2, 1], False)
    assert got[1] == (1, 0, [1], False)
    assert got[4] == (4, 0, [4], True)
    assert got[5] == (6, 1, [5, 6], True)


def test_sketch_reports_stay_within_their_bounds(spark, odd_dir):
    approx = jobs.approx_speed_percentiles(spark, odd_dir).collect()
    rep = jobs._inputs(spark, odd_dir).reporting
    values = {}
    for r in rep.select("csid", "carrier", "test_type_id", "ul_speed", "dl_speed").collect():
        v = r.ul_speed if r.test_type_id == 19 else r.dl_speed if r.test_type_id == 20 else None
        if v is not None:
            key = (r.csid, r.carrier, "ul_speed" if r.test_type_id == 19 else "dl_speed")
            values.setdefault(key, []).append(v)
    for r in approx:
        xs = sorted(values[(r.csid, r.carrier, r.measure)])
        n = len(xs)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks, "a sketch percentile must be an input value"
            slack = max(1.0, 0.01 * n)
            assert min(abs(k - q * n) for k in ranks) <= slack + 1
    devices = jobs.approx_distinct_devices(spark, odd_dir).collect()
    enriched = jobs._inputs(spark, odd_dir).enriched.filter(F.col("in_known_set"))
    exact = {
        (r.product_period, r.carrier): r.n
        for r in enriched.groupBy("product_period", "carrier")
        .agg(F.countDistinct("device_id").alias("n"))
        .collect()
    }
    for r in devices:
        assert abs(r.devices - exact[(r.product_period, r.carrier)]) <= 0.05 * exact[(r.product_period, r.carrier)]


def test_frequent_reasons_merge_spelling_variants(spark):
    rows = [{"auto_bl_reason": r} for r in ["no gps", "No GPS ", " no gps", "rare"] + ["x"] * 200]
    out = overview.frequent_exclusion_reasons(
        ReviewInputs.from_frames(spark, R.tables(spark, rows)).tests
    ).collect()
    got = {(r.exclusion_category, r.reason): r.est_count for r in out}
    assert got == {("auto_bl_reason", "no gps"): 3, ("auto_bl_reason", "x"): 200}


def test_previous_set_uses_the_whole_dimension(spark):
    sets = R.sets_df(spark)
    pairs = prepare.previous_collection_set(sets, R.overrides_df(spark))
    got = {r.csid: r.comp for r in pairs.collect()}
    assert got == {100: None, 101: 100, 201: None}


def test_display_order_puts_header_last_and_classes_in_order(spark, small_dir):
    from marketlens.plans.presentation import for_display

    flags_ = for_display("market_flags", jobs.market_flags(spark, small_dir)).collect()
    ranks = [r["rank"] for r in flags_]
    assert ranks.index(None) == len([r for r in ranks if r is not None])
    shares = for_display("device_nr_share", jobs.device_nr_share(spark, small_dir)).collect()
    order = {"NR-5G": 1, "Mixed-NR_5G": 2, "Non-NR": 3}
    keys = [(r.csid, r.device_f_name, order[r.sa_status]) for r in shares]
    assert [k[:2] for k in keys] == sorted(k[:2] for k in keys)
