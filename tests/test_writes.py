"""Partition replacement, the test store and the review refresh."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marketlens.plans import refresh, review, store
from marketlens.plans.inputs import ReviewInputs
from marketlens.sources import sinks, versions
from tests import rows as R
from tests.compare import bag


def test_a_partial_write_touches_only_reviewed_sets(spark, work_dir):
    path = os.path.join(work_dir, "report")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "review_csid int, v string")
    versions.replace_current(first, path, ["review_csid"])
    second = spark.createDataFrame([(3, "d")], "review_csid int, v string")
    versions.replace_current(second, path, ["review_csid"], [2, 3])
    got = bag(versions.read_current(spark, path).select("review_csid", "v").collect())
    assert got == bag([(1, "a"), (3, "d")])


def test_a_stopped_review_leaves_the_old_one_whole(spark, work_dir, monkeypatch):
    inputs = lambda n: ReviewInputs.from_frames(spark, _review_tables(spark, _uploads(n)))
    before = _manifest(review.write_review(inputs(60), work_dir))
    daily = lambda: bag(versions.read_current(spark, f"{work_dir}/success_series").collect())
    series = daily()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(versions, "_switch", stop)
        review.write_review(inputs(120), work_dir)
    assert _manifest(refresh.manifest(spark, work_dir)) == before and daily() == series
    assert _manifest(review.write_review(inputs(120), work_dir)) != before and daily() != series


def test_reports_that_follow_from_another_are_read_from_it(spark, work_dir, monkeypatch):
    sources = {}
    put = review.replace_current

    def note(df, path, *rest):
        sources[os.path.basename(path)] = df.inputFiles()
        put(df, path, *rest)

    monkeypatch.setattr(review, "replace_current", note)
    review.write_review(ReviewInputs.from_frames(spark, _review_tables(spark, _uploads(120))), work_dir)
    assert sources["success_series"] and all("/daily_metrics_by_period/" in f for f in sources["success_series"])


def test_tasks_of_a_write_get_a_bounded_number_of_rows(spark, monkeypatch):
    """Of 6000 rows most are in one set, and some have no set."""
    monkeypatch.setattr(sinks, "TASK_ROWS", 500)
    monkeypatch.setattr(sinks, "_TASKS", 100)
    rows = spark.range(6000).selectExpr("CASE WHEN id % 10 > 1 THEN 7 WHEN id % 10 = 1 THEN id % 40 END AS csid", "id AS test_id")
    out = sinks.clustered(rows, ["csid"], "test_id").withColumn("task", F.spark_partition_id())
    assert bag(out.select("csid", "test_id").collect()) == bag(rows.collect())
    tasks = out.groupBy("task").agg(F.count("*").alias("n"), F.countDistinct(F.coalesce("csid", F.lit(-1))).alias("sets")).collect()
    assert len(tasks) >= 12 and max(t.n for t in tasks) < 650 and sum(t.sets for t in tasks) <= len(tasks) + 6
    assert sinks.clustered(rows.limit(0), ["csid"], "test_id").count() == 0


def _upload(test_id, set_id, at, **kw):
    return {"test_id": test_id, "collection_set_id": set_id, "uploaded_at": at, **kw}


def test_store_upsert_moves_tests_and_replays_cleanly(spark, work_dir):
    sets = R.sets_df(spark)
    d1, d2 = dt.datetime(2025, 3, 11), dt.datetime(2025, 3, 12)
    first = R.tests_df(spark, [_upload(1, 101, d1), _upload(2, 101, d1), _upload(3, 999, d1)])
    store.upsert_uploads(spark, first, sets, work_dir)
    second = R.tests_df(spark, [_upload(2, 201, d2), _upload(1, 101, d1)])
    store.upsert_uploads(spark, second, sets, work_dir)
    store.upsert_uploads(spark, second, sets, work_dir)
    got = {r.test_id: (r.collection_set_id, r.quarantined) for r in store.read_store(spark, work_dir).collect()}
    assert got == {1: (101, False), 2: (201, False), 3: (999, True)}


def _review_tables(spark, test_rows):
    overrides = R.overrides_df(spark, [(201, 101, dt.datetime(2025, 3, 1), "rv")])
    return R.tables(spark, test_rows, overrides=overrides)


def _uploads(n=120):
    out = []
    for i in range(n):
        out.append(
            {
                "test_id": i + 1,
                "collection_set_id": 101 if i % 3 else 201,
                "device_id": 11 + i % 4,
                "kit_type_id": 1 + i % 2,
                "test_type_id": [19, 20, 23, 26][i % 4],
                "flag_access_success": i % 7 != 0,
                "flag_task_success": None if i % 7 == 0 else i % 5 != 0,
                "device_time": dt.datetime(2025, 3, 10, 12) + dt.timedelta(minutes=3 * i),
                "uploaded_at": dt.datetime(2025, 3, 11) + dt.timedelta(hours=i),
                "dl_speed": float(i) if i % 4 == 1 else None,
                "blocklisted": i % 11 == 0,
            }
        )
    # a later version moves test 5 to the other set; test 9 is re-sent
    out.append({**out[4], "collection_set_id": 201, "uploaded_at": dt.datetime(2025, 4, 30)})
    out.append({**out[8]})
    return out


def _manifest(df):
    return bag(df.select("report", "review_csid", "row_count").collect())


def test_refresh_after_a_stop_matches_one_full_review(spark, work_dir):
    uploads = _uploads()
    full = _review_tables(spark, uploads)
    whole = review.write_review(
        ReviewInputs.from_frames(spark, full), os.path.join(work_dir, "whole"), None
    )
    expected = _manifest(whole)

    out = os.path.join(work_dir, "refresh")
    cut = dt.datetime(2025, 3, 13)
    early = full.field_tests.filter(F.col("uploaded_at") <= F.lit(cut))
    refresh.refresh_review(spark, replace(full, field_tests=early), out)
    # Stop inside the next batch: recorded and merged, reports not rewritten.
    batch = full.field_tests.filter(F.col("uploaded_at") > F.lit(cut))
    store_dir = os.path.join(out, refresh.STORE)
    sets = store.affected_sets(spark, batch, store_dir)
    refresh._record(spark, out, 2, "started", dt.datetime(2025, 4, 30), sets)
    store.merge_uploads(spark, batch, full.collection_sets, store_dir, sets)
    final = refresh.refresh_review(spark, full, out)
    assert _manifest(final) == expected
    again = refresh.refresh_review(spark, full, out)
    assert _manifest(again) == expected


def test_refresh_reads_uploads_tied_with_the_last_one(spark, work_dir):
    uploads = _uploads()
    last = max(u["uploaded_at"] for u in uploads)
    uploads += [{**uploads[0], "test_id": 9000 + k, "uploaded_at": last} for k in range(3)]
    full = _review_tables(spark, uploads)
    early = full.field_tests.filter("test_id < 9001")
    refresh.refresh_review(spark, replace(full, field_tests=early), work_dir)
    refresh.refresh_review(spark, full, work_dir)
    stored = store.read_store(spark, os.path.join(work_dir, refresh.STORE))
    assert stored.filter("test_id >= 9000").count() == 3
    batches = len(refresh.read_state(spark, work_dir))
    refresh.refresh_review(spark, full, work_dir)
    assert len(refresh.read_state(spark, work_dir)) == batches


def test_revising_the_store_twice_changes_nothing(spark, small_dir, work_dir):
    sets = R.sets_df(spark)
    d1 = dt.datetime(2025, 3, 11)
    uploads = R.tests_df(spark, [_upload(1, 101, d1), _upload(2, 101, d1, blocklisted=True)])
    store.upsert_uploads(spark, uploads, sets, work_dir)
    revisions = R.revisions_df(
        spark,
        [
            (1, 1, dt.datetime(2025, 4, 1), "rv", None, True, "off route", None),
            (2, 1, dt.datetime(2025, 4, 2), "rv", False, None, None, None),
            (3, 2, dt.datetime(2025, 4, 2), "rv", None, False, "", None),
            (4, 77, dt.datetime(2025, 4, 2), None, True, None, None, "made-up note"),
        ],
    )
    first = bag(store.revise_store(spark, work_dir, revisions, sets, work_dir).collect())
    second = bag(store.revise_store(spark, work_dir, revisions, sets, work_dir).collect())
    assert first == second
    got = {r.test_id: (r.flag_valid, r.blocklisted, r.manual_blacklist_remark, r.n_revisions, r.last_revision_id)
           for r in store.read_store(spark, work_dir).join(
               spark.createDataFrame(list(first), "test_id long, collection_set_id int, flag_valid boolean, "
                                     "blocklisted boolean, manual_blacklist_remark string, n_revisions long, "
                                     "last_revision_id long").select("test_id", "n_revisions", "last_revision_id"),
               "test_id").collect()}
    assert got == {1: (False, True, "off route", 2, 2), 2: (True, False, "", 1, 3)}
    unknown = spark.read.parquet(os.path.join(work_dir, store.UNKNOWN_REVISIONS)).collect()
    assert [r.revision_id for r in unknown] == [4]


def test_a_new_version_counts_only_when_complete(spark, work_dir, monkeypatch):
    rows = lambda *r: spark.createDataFrame(r, "v string, kind string, csid int")
    first, second = rows(("a", "x", 1), ("b", "y", 2), ("c", "x", None)), rows(("d", "y", 1), ("e", "x", 3))
    versions.replace_current(first, work_dir, ["kind", "csid"])
    read = lambda: bag(versions.read_current(spark, work_dir, first.schema).collect())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(versions, "_switch", stop)
        versions.replace_current(second, work_dir, ["kind", "csid"], [1, 2, 3])
    assert read() == bag(first.collect())
    versions.replace_current(second, work_dir, ["kind", "csid"], [1, 2, 3])
    assert read() == bag([("d", "y", 1), ("e", "x", 3), ("c", "x", None)])
    versions.replace_current(second.limit(0), work_dir, ["kind", "csid"], [None, 1])
    assert read() == bag([("e", "x", 3)])
    versions.replace_current(first.limit(0), work_dir, ["kind", "csid"])
    assert read() == bag([])


def test_tests_without_a_set_stay_in_the_store(spark, work_dir):
    day = dt.datetime(2025, 3, 11)
    for k in range(2):
        batch = R.tests_df(spark, [_upload(2 * k, 101, day), _upload(2 * k + 1, None, day)])
        store.upsert_uploads(spark, batch, R.sets_df(spark), work_dir)
    store.upsert_uploads(spark, R.tests_df(spark, [_upload(9, None, day)]), R.sets_df(spark), work_dir)
    stored = store.read_store(spark, work_dir).collect()
    assert sorted((r.test_id, r.collection_set_id, r.quarantined) for r in stored) == [
        (0, 101, False), (1, None, True), (2, 101, False), (3, None, True), (9, None, True)
    ]


def test_a_rerun_with_fewer_tests_keeps_no_old_row(spark, work_dir):
    day, sets = dt.datetime(2025, 3, 11), R.sets_df(spark)
    for n in (6, 1):
        path = f"{work_dir}/uploads{n}"
        R.tests_df(spark, [_upload(k, [101, 201][k % 2], day) for k in range(n)]).write.parquet(path)
        assert store.ingest_field_tests(spark, path, sets, f"{work_dir}/store").count() == n
        inputs = ReviewInputs.from_frames(spark, R.tables(spark, [_upload(k, [101, 201][k % 2], day) for k in range(n)]))
        inputs.materialise(f"{work_dir}/review")
        assert inputs.tests.count() == n


def test_one_drifted_file_fails_the_ingest(spark, work_dir):
    good = R.tests_df(spark, [_upload(k, 101, dt.datetime(2025, 3, 11)) for k in range(8)]).repartition(3)
    good.write.parquet(f"{work_dir}/uploads")
    assert store.read_uploads(spark, f"{work_dir}/uploads").count() == 8
    for n, drifted in enumerate((good.drop("note", "ul_speed"), good.withColumn("ul_speed", F.lit("fast")))):
        path = f"{work_dir}/drifted{n}"
        good.write.parquet(path)
        drifted.coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(store.SchemaMismatch):
            store.read_uploads(spark, path)


def test_refresh_after_a_stop_in_the_first_batch_reviews_every_set(spark, work_dir):
    full = _review_tables(spark, _uploads(40))
    expected = _manifest(refresh.refresh_review(spark, full, f"{work_dir}/whole"))
    out = f"{work_dir}/stopped"
    sets = store.affected_sets(spark, full.field_tests, f"{out}/{refresh.STORE}")
    refresh._record(spark, out, 1, "started", dt.datetime(2025, 4, 30), sets)
    assert _manifest(refresh.refresh_review(spark, full, out)) == expected


def test_a_merge_writes_only_what_the_batch_brings(spark, work_dir, monkeypatch):
    day, sets = dt.datetime(2025, 3, 11), R.sets_df(spark)
    store.upsert_uploads(spark, R.tests_df(spark, [_upload(k, [101, 201][k % 2], day) for k in range(40)]), sets, work_dir)
    before = versions.current_partitions(spark, work_dir)
    later = [_upload(k, 201, day + dt.timedelta(days=1)) for k in (2, 3, 50)]
    expected = sorted((k, 201 if k % 2 or k in (2, 50) else 101) for k in [*range(40), 50])
    stored = lambda: sorted((r.test_id, r.collection_set_id) for r in store.read_store(spark, work_dir).collect())
    for _ in range(2):  # the second time stands for a replay
        assert store.upsert_uploads(spark, R.tests_df(spark, later), sets, work_dir)[-1] == 201
        after = versions.current_partitions(spark, work_dir)
        assert all(set(before[name]) <= set(after[name]) for name in before) and stored() == expected
    added = [f"{work_dir}/{f}" for name in after for f in set(after[name]) - set(before[name])]
    assert spark.read.parquet(*added).count() == 5  # three tests and two that they replace

    monkeypatch.setattr(store, "MOST_FOLDERS", 2)  # sets of many folders are put together again
    store.upsert_uploads(spark, R.tests_df(spark, [_upload(51, 201, day)]), sets, work_dir)
    assert len(versions.current_partitions(spark, work_dir)["201"]) <= 2 and stored() == [*expected, (51, 201)]
