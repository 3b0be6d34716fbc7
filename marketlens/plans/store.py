"""The test store: the latest version of every test, partitioned by set.

Uploads are raw: a test can arrive several times, late, and reprocessed.
The store keeps exactly one row per test (the upload with the greatest
``uploaded_at``), partitioned by ``collection_set_id`` in two folders:

* ``state=accepted`` - tests that can be placed in their set's drive window;
* ``state=quarantine`` - tests of an unknown set, without a device time, or
  far outside the set's window.

:func:`ingest_field_tests` rebuilds the store from all uploads.
:func:`upsert_uploads` merges a batch of new uploads: its tests are added to
their sets, and earlier versions of them are listed in ``state=replaced``,
which readers leave out.  So what a batch writes follows its own size, not that
of the sets it touches.  A set that has been added to many times is written
anew.  Merging is idempotent, so replaying a batch after a stop gives the same
store.  Every change takes effect at once (see ``sources.versions``), so a stop
never leaves it half written.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.revisions import apply_test_revisions, orphan_revisions, revised_tests
from marketlens.sources import schemas
from marketlens.sources.sinks import clustered
from marketlens.sources.versions import current_partitions, partition_name, read_current, replace_current
from marketlens.session import new_work_dir
from marketlens.sources.tables import (
    dimension,
    few,
    latest_rows,
    read_table,
    table_path,
    without,
)

STATE = "state"
SET_KEY = "collection_set_id"
STORE_SCHEMA = T.StructType(
    list(schemas.FIELD_TESTS.fields) + [T.StructField("quarantined", T.BooleanType())]
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]
REPLACED = "replaced"
#: Folders of a set from which on a merge writes the set anew.
MOST_FOLDERS = 24


class SchemaMismatch(ValueError):
    """An input file's columns or types differ from the declared schema."""


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads with the declared schema, failing if any file differs from it.

    Of every file only the footer is read for this.
    """

    def differs(file: str) -> bool:
        return not schemas.same_columns(spark.read.parquet(file).schema, schemas.FIELD_TESTS)

    files = spark.read.schema(schemas.FIELD_TESTS).parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        wrong = [file for file, bad in zip(files, pool.map(differs, files), strict=True) if bad]
    if wrong:
        raise SchemaMismatch(f"{wrong[0]}: columns or types differ from the declared field_tests schema")
    return spark.read.schema(schemas.FIELD_TESTS).parquet(path)


def quarantine_rule(collection_sets: DataFrame):
    """A function adding ``quarantined`` to test rows.

    Quarantined: the set is unknown, the device time is NULL, or the device
    time lies before the set's start date minus one day or on or after its
    end date plus two days (dates taken as UTC midnights).
    """
    window = dimension(
        collection_sets.select(
            F.col("collection_set_id").alias("_qset"),
            F.date_sub("start_date", 1).cast("timestamp_ntz").alias("_from"),
            F.date_add("end_date", 2).cast("timestamp_ntz").alias("_until"),
        )
    )

    def apply(tests: DataFrame, *more: str) -> DataFrame:
        j = tests.join(window, tests[SET_KEY] == window["_qset"], "left")
        t = F.col("device_time")
        bad: Column = (
            F.col("_qset").isNull()
            | t.isNull()
            | (t < F.col("_from"))
            | (t >= F.col("_until"))
        )
        return j.withColumn("quarantined", F.coalesce(bad, F.lit(True))).select(*STORE_COLUMNS, *more)

    return apply


def ingest_field_tests(
    spark: SparkSession, uploads_path: str, collection_sets: DataFrame, store_dir: str
) -> DataFrame:
    """Rebuild the store from all uploads; returns the store read back.

    A rerun replaces the store instead of appending.  Input order and file
    split do not change the result.
    """
    tests = quarantine_rule(collection_sets)(latest_rows(read_uploads(spark, uploads_path)))
    _put(tests, store_dir)
    return read_store(spark, store_dir)


def _put(
    tests: DataFrame, store_dir: str, sets: Iterable[int | None] | None = None, replaced: DataFrame | None = None
) -> None:
    """Make ``tests`` the content of ``sets``, or of the whole store.

    Tests of other sets are added; ``replaced`` lists versions that no longer count there.
    """
    state = F.when(F.col("quarantined"), "quarantine").otherwise("accepted")
    columns = [STATE, SET_KEY]
    rows = tests.withColumn(STATE, state)
    if replaced is not None:
        listed = replaced.select("test_id", "uploaded_at", SET_KEY, F.lit(REPLACED).alias(STATE))
        rows = rows.unionByName(listed, allowMissingColumns=True)
    replace_current(clustered(rows, columns, "test_id"), store_dir, columns, sets)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Accepted and quarantined tests together, in declared column order."""
    folders = [f for found in current_partitions(spark, store_dir).values() for f in found]
    if not any(f"/{STATE}={REPLACED}/" in f for f in folders):
        return read_current(spark, store_dir, STORE_SCHEMA)
    rows = read_current(spark, store_dir, T.StructType([*STORE_SCHEMA.fields, T.StructField(STATE, T.StringType())]))
    gone = rows.filter(F.col(STATE) == REPLACED).select("test_id", "uploaded_at")
    held = rows.filter(F.col(STATE) != REPLACED)
    return held.join(F.broadcast(gone) if few(gone) else gone, ["test_id", "uploaded_at"], "left_anti").select(
        *STORE_COLUMNS
    )


def _in_sets(sets: Iterable[int | None]) -> Column:
    """Tests of ``sets``; None stands for tests without a set."""
    known = F.coalesce(F.col(SET_KEY).isin([s for s in sets if s is not None]), F.lit(False))
    return known | F.col(SET_KEY).isNull() if None in sets else known


def upsert_uploads(
    spark: SparkSession, batch: DataFrame, collection_sets: DataFrame, store_dir: str
) -> list[int | None]:
    """Merge a batch of uploads into the store; returns the sets changed.

    These are the sets of the batch's tests and those where earlier versions
    of the same tests were stored (a reprocessed test can change set).
    """
    seen = seen_tests(spark, batch, store_dir)
    affected = affected_sets(spark, batch, store_dir, seen)
    merge_uploads(spark, batch, collection_sets, store_dir, affected, seen)
    return affected


def seen_tests(spark: SparkSession, batch: DataFrame, store_dir: str) -> DataFrame:
    """Tests that a batch has more than once (``_n``) or that the store has.

    With the newest upload in the batch (``_new``) and, if ``_stored``, the
    upload time and set of the stored version.  Batch and store are matched
    once, by these few columns.
    """
    newest = batch.groupBy("test_id").agg(F.max("uploaded_at").alias("_new"), F.count(F.lit(1)).alias("_n"))
    lo, hi = batch.agg(F.min("test_id"), F.max("test_id")).first()
    # Store files are sorted by test id, so this range filter is pushed to the
    # Parquet scan and skips what lies outside the batch's range.
    stored = read_store(spark, store_dir).filter(F.col("test_id").between(F.lit(lo), F.lit(hi)))
    found = newest.join(
        stored.select("test_id", "uploaded_at", SET_KEY, F.lit(True).alias("_stored")), "test_id", "left"
    ).filter("_n > 1 OR _stored")
    return found.checkpoint() if spark.sparkContext.getCheckpointDir() else found


def affected_sets(
    spark: SparkSession, batch: DataFrame, store_dir: str, seen: DataFrame | None = None
) -> list[int | None]:
    """Sets that a batch changes: where its tests land and where earlier
    versions of them are stored.  None stands for tests without a set.  The
    list is bounded by the number of collection sets."""
    seen = seen_tests(spark, batch, store_dir) if seen is None else seen
    landed = batch.filter(F.col("test_id").isNotNull()).select(SET_KEY)
    return in_order(r[0] for r in landed.union(seen.filter("_stored").select(SET_KEY)).distinct().collect())


def in_order(sets: Iterable[int | None]) -> list[int | None]:
    """Set ids in order; None comes first."""
    return sorted(sets, key=lambda s: (s is not None, s))


def merge_uploads(
    spark: SparkSession,
    batch: DataFrame,
    collection_sets: DataFrame,
    store_dir: str,
    affected: list[int | None],
    seen: DataFrame | None = None,
) -> None:
    """Add the batch to the ``affected`` sets of the store.

    Written anew are only sets that consist of many folders, whose drive
    window has changed since, or that lose too many tests to list them.
    """
    if not affected:
        return
    seen = seen_tests(spark, batch, store_dir) if seen is None else seen
    older = seen.filter("_stored AND _new > uploaded_at")
    held = seen.filter("_stored AND _new <= uploaded_at")
    rule = quarantine_rule(collection_sets)
    arrived = latest_rows(
        batch.select(*schemas.FIELD_TESTS.names), held, seen.filter("_n > 1").select("test_id").distinct()
    )

    folders = current_partitions(spark, store_dir)
    anew = {s for s in affected if len(folders.get(partition_name(s), ())) >= MOST_FOLDERS}
    current = read_store(spark, store_dir).filter(_in_sets(affected))
    moved = rule(current.withColumnRenamed("quarantined", "_was"), "_was").filter("quarantined <> _was")
    anew |= {r[0] for r in moved.select(SET_KEY).distinct().collect()}
    if not few(older):
        anew |= {r[0] for r in older.select(SET_KEY).distinct().collect()}
    if anew:
        kept = current.filter(_in_sets(anew)).drop("quarantined")
        arrived = without(kept, older).unionByName(arrived)
    _put(rule(arrived), store_dir, anew, older.filter(~_in_sets(anew)))


def ingest_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest ``field_tests.parquet`` of ``base_dir`` into a fresh store."""
    store_dir = store_dir or new_work_dir(spark, "test_store")
    sets = read_table(spark, base_dir, "collection_sets")
    return ingest_field_tests(spark, table_path(base_dir, "field_tests"), sets, store_dir)


UNKNOWN_REVISIONS = "unknown_revisions"


def revise_store(
    spark: SparkSession,
    store_dir: str,
    revisions: DataFrame,
    collection_sets: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Merge review decisions into the store and list decisions without a test.

    Validity, blocklist flag and manual remark of every revised test are
    replaced by the latest non-NULL decision (see
    ``operators.revisions``); only the sets holding revised tests are
    rewritten.  Decisions naming a test the store does not hold are written
    to ``unknown_revisions`` under ``out_dir``.  Applying the same decisions
    again leaves the store unchanged.  Returns one row per stored test with
    its revised fields, revision count and last applied revision.
    """
    stored = read_store(spark, store_dir).drop("quarantined")
    revised_ids = revisions.select("test_id").distinct()
    small = few(revised_ids)
    known = stored.select("test_id", SET_KEY).join(F.broadcast(revised_ids) if small else revised_ids, "test_id", "left_semi")
    if spark.sparkContext.getCheckpointDir():
        known = known.checkpoint()
    touched = in_order(r[0] for r in known.select(SET_KEY).distinct().collect())
    orphan_revisions(known, revisions).write.mode("overwrite").parquet(
        os.path.join(out_dir, UNKNOWN_REVISIONS)
    )
    if touched:
        current = stored.filter(_in_sets(touched))
        _put(quarantine_rule(collection_sets)(revised_tests(current, revisions, small)), store_dir, touched)
    return apply_test_revisions(read_store(spark, store_dir), revisions, small)
