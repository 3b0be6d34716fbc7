"""Refreshing the written review as new uploads arrive.

:func:`refresh_review` processes the uploads that arrived since the last
committed batch: it merges them into the test store, finds the review sets
whose own tests or whose comparison set's tests changed, and rewrites only
those sets' report partitions.  Progress is kept in a small state table in
the output folder:

* a ``started`` row records the batch's upload high-water mark and the sets
  whose store partitions it changes, *before* anything is rewritten;
* a ``done`` row commits the batch after every report is written.

A stop anywhere in between leaves a ``started`` batch without ``done``; the
next call replays it (the store merge and the partition rewrites are
idempotent, and the recorded sets cover tests that moved between sets)
together with any newer uploads.  The final store, reports and manifest
therefore equal those of one uninterrupted run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import prepare
from marketlens.plans import review, store
from marketlens.plans.inputs import ReviewInputs
from marketlens.sources.sinks import path_exists
from marketlens.sources.tables import Tables
from marketlens.sources.versions import read_current

STATE = "_state"
STORE = "_store"
STATE_SCHEMA = T.StructType(
    [
        T.StructField("batch_no", T.LongType()),
        T.StructField("phase", T.StringType()),
        T.StructField("high_water", T.TimestampNTZType()),
        T.StructField("sets", T.ArrayType(T.IntegerType())),
    ]
)


def read_state(spark: SparkSession, out_dir: str) -> list:
    """The batch log (a handful of rows per batch)."""
    path = os.path.join(out_dir, STATE)
    if not path_exists(spark, path):
        return []
    return spark.read.schema(STATE_SCHEMA).parquet(path).collect()


def _record(spark: SparkSession, out_dir: str, batch_no: int, phase: str, high, sets) -> None:
    row = (batch_no, phase, high, [None if s is None else int(s) for s in sets])
    spark.createDataFrame([row], STATE_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(out_dir, STATE)
    )


def _unread(spark: SparkSession, uploads: DataFrame, last, store_dir: str) -> DataFrame:
    """Uploads after ``last``, and those of that very time that the store lacks.

    A batch can end between uploads of equal time.
    """
    held = store.read_store(spark, store_dir).filter(F.col("uploaded_at") >= F.lit(last))
    tied = uploads.filter(F.col("uploaded_at") == F.lit(last)).join(held.select("test_id"), "test_id", "left_anti")
    return uploads.filter(F.col("uploaded_at") > F.lit(last)).unionByName(tied)


def refresh_review(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Bring the written review up to date with ``tables.field_tests``.

    ``tables.field_tests`` holds every upload received so far (typically a
    landing folder that grows by appended files).  The first call reviews
    every collection set.  Returns the manifest of all review sets.
    """
    log = read_state(spark, out_dir)
    done = {r.batch_no for r in log if r.phase == "done"}
    pending = [r for r in log if r.phase == "started" and r.batch_no not in done]
    committed = [r.high_water for r in log if r.phase == "done"]
    last = max(committed) if committed else None

    store_dir = os.path.join(out_dir, STORE)
    uploads = tables.field_tests
    new = uploads if last is None else _unread(spark, uploads, last, store_dir)
    high = new.agg(F.max("uploaded_at")).first()[0]
    if high is None and not pending:
        return manifest(spark, out_dir)
    if pending:
        batch_no = max(r.batch_no for r in pending)
        high = max([h for h in [high] + [r.high_water for r in pending] if h is not None])
    else:
        batch_no = max((r.batch_no for r in log), default=0) + 1

    seen = store.seen_tests(spark, new, store_dir)
    changed = set(store.affected_sets(spark, new, store_dir, seen))
    for r in pending:
        changed |= set(r.sets or [])
    _record(spark, out_dir, batch_no, "started", high, store.in_order(changed))
    store.merge_uploads(spark, new, tables.collection_sets, store_dir, store.in_order(changed), seen)

    pairs = prepare.previous_collection_set(tables.collection_sets, tables.comp_overrides)
    if last is None:  # nothing is committed yet: also after a stop in the first batch
        touched_df = pairs.select("csid")
    else:
        ids = [s for s in changed if s is not None]
        touched_df = pairs.filter(F.col("csid").isin(ids) | F.col("comp").isin(ids)).select("csid")
    touched = sorted(r[0] for r in touched_df.distinct().collect())

    stored = Tables(
        field_tests=store.read_store(spark, store_dir).drop("quarantined"),
        collection_sets=tables.collection_sets,
        carriers=tables.carriers,
        comp_overrides=tables.comp_overrides,
        test_revisions=tables.test_revisions,
    )
    ri = ReviewInputs.from_frames(spark, stored)
    ri._tests = stored.field_tests  # the store holds one row per test already
    if last is None:
        review.write_review(ri, out_dir, None)
    elif touched:
        review.write_review(ri, out_dir, touched)
    _record(spark, out_dir, batch_no, "done", high, touched)
    return manifest(spark, out_dir)


def manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_current(spark, os.path.join(out_dir, review.MANIFEST), review.MANIFEST_SCHEMA)
