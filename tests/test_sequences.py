"""Runs, sessions and overlaps against brute-force versions in plain Python.

The rows are made up for the tests: random outcomes on a few phones, with
times that cross hour boundaries, repeat exactly, and include NULL flags.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.operators import failures, sequences
from marketlens.plans.inputs import ReviewInputs
from tests import rows as R

START = dt.datetime(2025, 3, 10, 9, 50, 0)


def _random_tests(seed: int, n: int = 400):
    rnd = random.Random(seed)
    out = []
    t = {d: START for d in (11, 12, 21)}
    for i in range(n):
        d = rnd.choice([11, 12, 21])
        gap = rnd.choice([0, 20, 60, 300, 1800, 1801, 3600, 7200])
        t[d] = t[d] + dt.timedelta(seconds=gap)
        access = rnd.choice([True, True, False, None])
        task = None if access is False else rnd.choice([True, True, False, None])
        out.append(
            {
                "test_id": 1000 + i,
                "device_id": d,
                "kit_type_id": 1 if d != 12 else 2,
                "carrier_id": 1 if d < 20 else 2,
                "device_time": t[d],
                "test_type_id": rnd.choice([19, 20, 23]),
                "flag_access_success": access,
                "flag_task_success": task,
            }
        )
    return out


def _by_phone(rows):
    phones = {}
    for r in rows:
        phones.setdefault(r["device_id"], []).append(r)
    for v in phones.values():
        v.sort(key=lambda r: (r["device_time"], r["test_id"]))
    return phones


def _failed(r):
    return r["flag_access_success"] is False or r["flag_task_success"] is False


def brute_streaks(rows, min_length=4):
    out = set()
    for d, seq in _by_phone(rows).items():
        run = []
        for r in seq + [None]:
            if r is not None and _failed(r):
                run.append(r)
                continue
            if len(run) >= min_length:
                out.add((d, run[0]["test_id"], run[0]["device_time"], run[-1]["device_time"], len(run)))
            run = []
    return out


def brute_sessions(rows, gap=1800):
    out = set()
    for d, seq in _by_phone(rows).items():
        cur = []
        for r in seq:
            if cur and (r["device_time"] - cur[-1]["device_time"]).total_seconds() > gap:
                out.add((d, cur[0]["test_id"], len(cur), sum(_failed(x) for x in cur)))
                cur = []
            cur.append(r)
        if cur:
            out.add((d, cur[0]["test_id"], len(cur), sum(_failed(x) for x in cur)))
    return out


def _rep(spark, rows):
    return ReviewInputs.from_frames(spark, R.tables(spark, rows)).reporting


def test_failure_streaks_match_brute_force(spark):
    for seed in (1, 2):
        rows = _random_tests(seed)
        got = {
            (r.device_id, r.first_test_id, r.start_time, r.end_time, r.n_failures)
            for r in failures.failure_streaks(_rep(spark, rows)).collect()
        }
        assert got == brute_streaks(rows)


def test_streak_example_three_fail_pass_four_fail(spark):
    outcomes = [False, False, False, True, False, False, False, False]
    rows = [
        {"test_id": i + 1, "device_time": START + dt.timedelta(minutes=i), "flag_access_success": o,
         "flag_task_success": None if o is False else True}
        for i, o in enumerate(outcomes)
    ]
    out = failures.failure_streaks(_rep(spark, rows)).collect()
    assert [(r.first_test_id, r.n_failures) for r in out] == [(5, 4)]


def test_drive_sessions_match_brute_force(spark):
    rows = _random_tests(3)
    got = {
        (r.device_id, r.first_test_id, r.tests, r.failures)
        for r in failures.drive_sessions(_rep(spark, rows)).collect()
    }
    assert got == brute_sessions(rows)


def _streak_rows(spark, specs):
    data = [
        (101, carrier, "A", kit, dev, fid, START + dt.timedelta(minutes=s), START + dt.timedelta(minutes=e), 4)
        for carrier, kit, dev, fid, s, e in specs
    ]
    schema = (
        "csid int, carrier string, emp string, kit_type_id int, device_id bigint, "
        "first_test_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, n_failures bigint"
    )
    return spark.createDataFrame(data, schema)


def brute_single(specs):
    keep = set()
    for a in specs:
        shared = any(
            b[0] == a[0] and b[2] != a[2] and b[4] <= a[5] and b[5] >= a[4] for b in specs
        )
        if not shared:
            keep.add(a[3])
    return keep


def test_single_device_streaks_match_brute_force(spark):
    rnd = random.Random(5)
    specs = []
    for i in range(60):
        dev = rnd.choice([1, 2, 3, 4])
        s = rnd.randint(0, 300)
        specs.append(("Carrier A" if dev < 3 else None, 1 if dev % 2 else 2, dev, i, s, s + rnd.randint(0, 15)))
    # touching endpoints and identical intervals
    specs += [("Carrier B", 1, 7, 100, 500, 510), ("Carrier B", 2, 8, 101, 510, 520)]
    specs += [("Carrier C", 1, 9, 102, 600, 610), ("Carrier D", 2, 10, 103, 600, 610)]
    got = {r.first_test_id for r in failures.single_device_streaks(_streak_rows(spark, specs)).collect()}
    assert got == brute_single(specs)
    assert 102 in got and 103 in got and 100 not in got and 101 not in got


def test_outage_clusters_chain_touching_streaks(spark):
    specs = [
        ("Carrier A", 1, 1, 1, 0, 10),
        ("Carrier A", 2, 2, 2, 10, 20),
        ("Carrier A", 1, 3, 3, 15, 30),
        ("Carrier A", 1, 1, 4, 100, 110),
        ("Carrier A", 2, 2, 5, 111, 120),
    ]
    out = failures.outage_clusters(_streak_rows(spark, specs)).collect()
    assert len(out) == 1
    assert (out[0].n_streaks, out[0].n_devices) == (3, 3)


def test_counting_in_order_sorts_the_rows_once(spark):
    rows = spark.range(300).selectExpr(
        "id % 2 AS phone", "id", "TIMESTAMP_NTZ'1969-12-31 20:00:00' + make_dt_interval(0, 0, id) AS at"
    )
    counted = sequences.prior_count(
        rows.withColumn(sequences.BUCKET, sequences.hour_bucket("at")), ["phone"], ["at", "id"], F.col("id") % 3 == 0, "n"
    )
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 2  # of rows, and of hours
    assert all(r.n == sum(k % 3 == 0 for k in range(r.phone, r.id, 2)) for r in counted.collect())
