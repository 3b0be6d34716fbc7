"""Learned reports, triage and the writing review jobs.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import daily, models
from marketlens.plans import jobs, review
from marketlens.sources.versions import read_current
from tests.compare import bag


def test_risk_model_is_no_worse_than_carrier_rates_on_held_out_sets(spark, odd_dir):
    scored = jobs.call_failure_risk_model(spark, odd_dir)
    rep = jobs._inputs(spark, odd_dir).reporting.filter("test_type_id = 23").select("test_id", "carrier")
    rows = scored.join(rep, "test_id").collect()
    train = [r for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    assert test and all(0.0 <= r.p_fail <= 1.0 for r in rows)
    assert all((r.csid % 5 == 0) == (r.split == "test") for r in rows)
    overall = sum(r.failed for r in train) / len(train)
    by_carrier = {}
    for r in train:
        by_carrier.setdefault(r.carrier, []).append(r.failed)
    rate = {k: sum(v) / len(v) for k, v in by_carrier.items()}

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -math.log(p if y else 1 - p)

    model = sum(loss(r.p_fail, r.failed) for r in test) / len(test)
    base = sum(loss(rate.get(r.carrier, overall), r.failed) for r in test) / len(test)
    assert model <= base + 1e-9


def test_risk_model_learns_from_features_that_tell(spark):
    # Made-up calls: phones of model "weak" fail often, others hardly ever.
    calls = spark.range(8000).select(
        F.col("id").alias("test_id"),
        (F.col("id") % 20).cast("int").alias("csid"),
        F.lit(23).alias("test_type_id"),
        F.lit("Carrier A").alias("carrier"),
        F.lit(1).alias("kit_type_id"),
        F.when(F.col("id") % 3 == 0, "weak").otherwise("strong").alias("friendly_name"),
        F.lit("VoLTE").alias("call_network_type"),
        F.lit("LTE").alias("best_network_type"),
        F.lit("A").alias("emp"),
        F.lit("UTC").alias("zone"),
        F.expr("timestamp_ntz'2025-03-10 15:00:00'").alias("device_time"),
        (F.pmod(F.xxhash64("id"), F.lit(10)) >= F.when(F.col("id") % 3 == 0, 6).otherwise(1)).alias("flag_access_success"),
        F.lit(True).alias("flag_task_success"),
    )
    scored = models.call_failure_risk_model(calls).filter("split = 'test'")
    weak = F.avg(F.when(F.col("test_id") % 3 == 0, F.col("p_fail")))
    strong = F.avg(F.when(F.col("test_id") % 3 != 0, F.col("p_fail")))
    weak, strong = scored.agg(weak, strong).first()
    assert 0.5 < weak < 0.7 and 0.05 < strong < 0.2
    assert models.call_failure_risk_model(calls.filter("csid = 5")).select("p_fail").distinct().first()[0] == 0.5


def test_suggestions_are_all_likely_unexcluded_tests(spark, odd_dir):
    out = jobs.manual_blocklist_suggestions(spark, odd_dir).collect()
    assert out and len({r.test_id for r in out}) == len(out)
    per_set = {}
    for r in out:
        per_set.setdefault(r.csid, []).append(r.score)
        assert 0.0 <= r.score <= 1.0
    assert all(r.suggestion_rank == 1 + sum(s > r.score for s in per_set[r.csid]) for r in out)
    excluded = {
        r.test_id
        for r in jobs.apply_test_revisions(spark, odd_dir)
        .filter(F.col("blocklisted").eqNullSafe(True) | F.col("manual_blacklist_remark").isNotNull())
        .collect()
    }
    assert not excluded & {r.test_id for r in out}


DAILY_SCHEMA = (
    "csid int, collection_set string, carrier string, test_type_id int, loc_day string, "
    "n_grp bigint, acc decimal(18,2), task decimal(18,2), ul_speed_50p double, "
    "dl_speed_50p double, ldrs_access_sp_95p double, ldrs_task_sp_95p double"
)


def test_daily_outliers_use_median_and_mad(spark):
    values = ["90.00", "91.00", "92.00", "90.50", "91.50", "60.00"]
    rows = [
        (101, "East", "Carrier A", 20, f"03{10 + i}", 25, Decimal(v), Decimal("99.00"), None, None, None, None)
        for i, v in enumerate(values)
    ]
    rows.append((101, "East", "Carrier A", 20, "0399", 5, Decimal("0.00"), Decimal("0.00"), None, None, None, None))
    out = daily.daily_metric_outliers(spark.createDataFrame(rows, DAILY_SCHEMA)).collect()
    assert [(r.loc_day, r.measure) for r in out] == [("0315", "acc")]
    r = out[0]
    assert r.med == 90.75 and r.mad == 0.75
    assert abs(r.robust_z - (60.0 - 90.75) / (1.4826 * 0.75)) < 1e-9


def test_anomaly_model_flags_days_outside_the_learned_range(spark):
    rows = []
    tid = 0
    for period, day_values in (("2024-2H", [90, 92, 91, 89, 90, 91]), ("2025-1H", [91, 40])):
        for d, ok in enumerate(day_values):
            for k in range(20):
                tid += 1
                rows.append((tid, 1, period, f"1{d}0{d}", k < ok * 20 // 100))
    df = spark.createDataFrame(
        [
            (t, m, p, day, 20, a, True, 1, "Carrier A")
            for t, m, p, day, a in rows
        ],
        "test_id long, market_id int, product_period string, loc_day string, test_type_id int, "
        "flag_access_success boolean, flag_task_success boolean, set_type_id int, carrier string",
    )
    out = models.daily_metric_anomaly_model(df).collect()
    flagged = {(r.product_period, r.loc_day, r.measure) for r in out}
    assert ("2025-1H", "1101", "acc") in flagged
    assert all(r.product_period == "2025-1H" for r in out)


def test_anomaly_range_of_a_constant_history(spark):
    days = [("2024-2H", f"110{d}", 20) for d in range(6)] + [("2025-1H", "0301", 20), ("2025-1H", "0302", 19)]
    rows = [(7, period, day, 20, k < ok, True, 1, "Carrier A") for period, day, ok in days for k in range(20)]
    schema = (
        "market_id int, product_period string, loc_day string, test_type_id int, "
        "flag_access_success boolean, flag_task_success boolean, set_type_id int, carrier string"
    )
    out = models.daily_metric_anomaly_model(spark.createDataFrame(rows, schema)).collect()
    assert [(r.loc_day, r.measure, r.expected, r.lower, r.z) for r in out] == [("0302", "acc", 100.0, 98.5, -10.0)]


def test_approx_daily_metrics_share_groups_and_bounds_with_exact(spark, odd_dir):
    exact = {tuple(r[:8]): r for r in jobs.daily_metrics(spark, odd_dir).collect()}
    approx = {tuple(r[:8]): r for r in jobs.approx_daily_metrics(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    rep = jobs._inputs(spark, odd_dir).reporting
    values = {}
    for r in rep.select("csid", "collection_set", "carrier", "test_type_id", "loc_day", "dl_speed").collect():
        if r.dl_speed is not None:
            values.setdefault((r.csid, r.collection_set, r.carrier, r.test_type_id, r.loc_day), []).append(r.dl_speed)
    for key, r in approx.items():
        xs = sorted(values.get(key[:5], []))
        if not xs:
            assert r.dl_speed_50p is None
            continue
        ranks = [i + 1 for i, x in enumerate(xs) if x == r.dl_speed_50p]
        assert ranks and min(abs(k - 0.5 * len(xs)) for k in ranks) <= max(1.0, 0.01 * len(xs)) + 1


def test_writing_reviews_return_what_they_wrote(spark, small_dir, work_dir):
    flagged = review.market_regression_review(spark, small_dir, f"{work_dir}/mr")
    assert bag(flagged.collect()) == bag(jobs.market_flags(spark, small_dir).collect())
    two = review.two_period_daily_review(spark, small_dir, f"{work_dir}/tp")
    assert bag(two.collect()) == bag(jobs.daily_metrics_by_period(spark, small_dir).collect())
    written_speed = read_current(spark, f"{work_dir}/tp/speed_series")
    assert written_speed.count() == jobs.speed_series(spark, small_dir).count()
    g5 = review.device_5g_review(spark, small_dir, f"{work_dir}/g5")
    assert bag(g5.collect()) == bag(jobs.device_nr_share_by_period(spark, small_dir).collect())
