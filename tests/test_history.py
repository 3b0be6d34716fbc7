"""Flags of successive review runs, beside reports over the uploads of the time."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import functions as F

from marketlens.operators import history
from marketlens.operators.grouping import running_percentile
from marketlens.plans import jobs
from marketlens.plans.inputs import ReviewInputs
from marketlens.sources.tables import Tables, load_tables
from tests import rows as R


def test_runs_have_the_flags_of_what_was_uploaded_by_then(spark, odd_dir):
    found = jobs.flag_history(spark, odd_dir).collect()
    assert len({tuple(r[:8]) for r in found}) == len(found)
    tables = load_tables(spark, odd_dir)
    days = sorted({r.run_date for r in found})
    for day in (days[len(days) // 3], days[-1]):
        then = tables.field_tests.filter(F.to_date("uploaded_at") <= F.lit(day))
        ri = ReviewInputs.from_frames(
            spark, Tables(then, tables.collection_sets, tables.carriers, tables.comp_overrides, tables.test_revisions)
        )
        compared = history.market.market_comparison(ri.reporting, ri.pairs, ri.tables.collection_sets)
        flags = history.market.market_flags(compared).filter("rank IS NOT NULL").select("csid", "carrier", "metric")
        differences = history.kits.kit_difference_flags(history.kits.kit_differences(ri.reporting))
        expected = {(r.csid, "market_flags", r.carrier, r.metric, None, None, None) for r in flags.collect()} | {
            (r.csid, "kit_difference_flags", r.carrier, None, r.emp, r.loc_day, r.test_type_id)
            for r in differences.collect()
        }
        reviewed = {r.csid for r in history.review_runs(then, ri.pairs).collect() if r.runs[-1].day == day}
        got = {(r.csid, *r[2:8]) for r in found if r.run_date == day and r.status != "cleared"}
        assert got == {e for e in expected if e[0] in reviewed}


def test_a_flag_is_new_persists_clears_and_returns(spark):
    day = lambda d: dt.datetime(2025, 3, d, 12)
    # Set 100 has no failed downloads; those of set 101 come, are corrected, and come again.
    rows = [{"test_id": k, "collection_set_id": 100, "uploaded_at": day(1)} for k in range(10)]
    rows += [{"test_id": 10 + k, "flag_task_success": k > 0, "uploaded_at": day(2)} for k in range(10)]
    rows += [{"test_id": 50, "test_type_id": 14, "uploaded_at": day(3)}]
    rows += [{"test_id": 10, "uploaded_at": day(4)}, {"test_id": 10, "uploaded_at": day(4)}]
    rows += [{"test_id": 10, "flag_task_success": False, "uploaded_at": day(6)}]
    ri = ReviewInputs.from_frames(spark, R.tables(spark, rows))
    out = history.flag_history(ri.tables.field_tests, ri.tables.collection_sets, ri.tables.carriers, ri.pairs)
    assert sorted((r.run_date.day, r.csid, r.metric, r.status) for r in out.collect()) == [
        (2, 101, "dl_task", "new"),
        (3, 101, "dl_task", "persisting"),
        (4, 101, "dl_task", "cleared"),
        (6, 101, "dl_task", "new"),
    ]


def test_running_median_of_values_that_come_and_go(spark):
    moves = [(None, d, float(v * v % 23), 1) for d in range(1, 9) for v in range(d * 3)]
    moves += [(None, d + 2, v, -1) for _, d, v, _ in moves if d < 5] + [("b", 1, 2.5, 1), ("b", 3, 2.5, -1)]
    changes = spark.createDataFrame(moves, "name string, day int, value double, n int")
    out = {(r.name, r.day): r.value for r in running_percentile(changes, ["name"], 0.5).collect()}
    assert out.pop(("b", 1)) == 2.5 and out.pop(("b", 3)) is None
    for (_, day), value in out.items():
        held = []
        for name, at, v, n in moves:
            if name is None and at <= day:
                held.append(v) if n > 0 else held.remove(v)
        assert value == statistics.median(held)
