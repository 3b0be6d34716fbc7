"""Reports kept current while uploads stream in.

Uploads land as Parquet files in a folder; :func:`upload_stream` reads them
as a Structured Streaming source with the declared schema.  Uploads can be
late (weeks after the test) and a later version of a test replaces the
earlier one, so a report cannot simply add each batch to running totals:
a reprocessed test must move between groups, and a late test can split or
join failure streaks already reported.

Each micro-batch is therefore applied in three idempotent steps
(``foreachBatch``):

1. record which sets the batch touches (where its tests land and where
   their earlier versions were stored), keyed by the batch id;
2. merge the batch into the test store (latest version per test,
   partitioned by set) - see ``plans.store``;
3. recompute the report for the touched sets only, from the store, and
   switch to those sets' new partitions once they are complete.

The streaming checkpoint makes Spark replay an unfinished batch after a
stop; step 1's record lets the replay find sets whose tests moved away in
the first attempt.  The report after the last batch therefore equals the
batch report over the whole table, whatever the lateness, and restarting
gives the same result.  Every report maintained this way is defined per
collection set, which is what makes the per-set recomputation exact.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans import store
from marketlens.sources import schemas
from marketlens.sources.sinks import path_exists
from marketlens.sources.versions import read_current, replace_current

REPORT = "report"
STORE = "_store"
CHECKPOINT = "_checkpoint"
BATCHES = "_batches"
BATCH_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("sets", T.ArrayType(T.IntegerType()))]
)


def upload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Uploads landing in ``landing_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(schemas.FIELD_TESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    return stream.select(*[f.name for f in schemas.FIELD_TESTS.fields])


def _recorded_sets(spark: SparkSession, out_dir: str, batch_id: int) -> list[int]:
    path = os.path.join(out_dir, BATCHES, f"batch_id={batch_id}")
    if not path_exists(spark, path):
        return []
    rows = spark.read.parquet(path).collect()
    return store.in_order({s for r in rows for s in (r.sets or [])})


def _record_sets(spark: SparkSession, out_dir: str, batch_id: int, sets: list[int]) -> None:
    path = os.path.join(out_dir, BATCHES, f"batch_id={batch_id}")
    spark.createDataFrame([(batch_id, sets)], BATCH_SCHEMA).drop("batch_id").coalesce(1).write.mode(
        "overwrite"
    ).parquet(path)


ReportFn = Callable[[DataFrame], DataFrame]


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    collection_sets: DataFrame,
    out_dir: str,
    report: ReportFn | None,
    key: str = "csid",
) -> list[int]:
    """Apply one batch of uploads: store merge, then per-set report refresh."""
    store_dir = os.path.join(out_dir, STORE)
    seen = store.seen_tests(spark, batch, store_dir)
    affected = set(store.affected_sets(spark, batch, store_dir, seen))
    affected |= set(_recorded_sets(spark, out_dir, batch_id))
    sets = store.in_order(affected)
    if not sets:
        return []
    _record_sets(spark, out_dir, batch_id, sets)
    store.merge_uploads(spark, batch, collection_sets, store_dir, sets, seen)
    if report is not None:
        tests = (
            store.read_store(spark, store_dir)
            .filter(F.col(store.SET_KEY).isin([s for s in sets if s is not None]))
            .drop("quarantined")
        )
        replace_current(report(tests), os.path.join(out_dir, REPORT), [key], sets)
    return sets


def run(
    spark: SparkSession,
    landing_dir: str,
    collection_sets: DataFrame,
    out_dir: str,
    report: ReportFn | None,
    key: str = "csid",
    files_per_batch: int | None = None,
) -> None:
    """Process every upload that has landed and not yet been processed.

    Runs the stream with an ``availableNow`` trigger: it consumes what is
    there, in micro-batches, commits its progress to the checkpoint and
    stops.  Calling it again later (or after a crash) resumes from the
    checkpoint.  A long-running deployment uses a processing-time trigger
    with the same batch function.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, collection_sets, out_dir, report, key)

    query = (
        upload_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(out_dir, CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current(spark: SparkSession, out_dir: str, like: DataFrame) -> DataFrame:
    """The maintained report as it stands (``like`` gives its schema)."""
    return read_current(spark, os.path.join(out_dir, REPORT), like.schema)
