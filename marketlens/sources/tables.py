"""Reading the input tables and the shared cleaning steps.

Field tests arrive raw: a test can be uploaded several times (exact copies
and later versions).  Every report works on the *latest version* of each
test, so :func:`latest_tests` is the common first step.  It is a
first-row-per-test window filter, which Spark executes with a partial group
limit before the shuffle: even a test id repeated millions of times
collapses to one row per map task instead of landing in a single reducer,
and only the columns a report uses are read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources import schemas

# Largest dimension, in bytes of Spark's plan estimate, that is broadcast
# to every task; a bigger one is joined with a shuffle instead.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
#: Memory that a test id takes in a broadcast table.
ID_BYTES = 32


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Tables:
    """The review inputs.  ``field_tests`` is raw; use :func:`latest_tests`."""

    field_tests: DataFrame
    collection_sets: DataFrame
    carriers: DataFrame
    comp_overrides: DataFrame
    test_revisions: DataFrame


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(
        field_tests=read_table(spark, base_dir, "field_tests"),
        collection_sets=read_table(spark, base_dir, "collection_sets"),
        carriers=read_table(spark, base_dir, "carriers"),
        comp_overrides=read_table(spark, base_dir, "comp_overrides"),
        test_revisions=read_table(spark, base_dir, "test_revisions"),
    )


def latest_tests(field_tests: DataFrame) -> DataFrame:
    """One row per ``test_id``: the upload with the greatest ``uploaded_at``.

    Rows equal in ``test_id`` and ``uploaded_at`` are identical copies, so
    any of them may be taken.  Column order is preserved.
    """
    # A first-row-per-test window filter.  Spark plans it with a partial
    # group limit before the shuffle (each task keeps only its latest row per
    # test), so a test re-sent millions of times shrinks to one row per task
    # before it moves; columns a report does not use are pruned down to the
    # scan.
    w = Window.partitionBy("test_id").orderBy(F.col("uploaded_at").desc())
    return (
        field_tests.withColumn("_version", F.row_number().over(w))
        .filter(F.col("_version") == 1)
        .drop("_version")
        .select(*field_tests.columns)
    )


def few(ids: DataFrame) -> bool:
    """Whether test ids can be broadcast."""
    return ids.count() * ID_BYTES <= BROADCAST_LIMIT_BYTES


def without(tests: DataFrame, gone: DataFrame) -> DataFrame:
    """``tests`` but for those in ``gone``, which is broadcast if it is small."""
    ids = gone.select("test_id")
    return tests.join(F.broadcast(ids) if few(ids) else ids, "test_id", "left_anti")


def latest_rows(field_tests: DataFrame, gone: DataFrame | None = None, again: DataFrame | None = None) -> DataFrame:
    """:func:`latest_tests`, without the tests in ``gone``, for jobs that use most columns.

    Few tests are uploaded more than once.  Their ids are found first, so that
    only their rows are put in order and the others stay where they are.  If
    there are too many to broadcast, all rows are ordered.  ``again`` has these
    ids, if they are known.
    """
    if again is None:
        again = field_tests.groupBy("test_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("test_id")
    if gone is not None:
        again = without(again, gone)
    if field_tests.sparkSession.sparkContext.getCheckpointDir():
        again = again.checkpoint()
    if not few(again):
        return latest_tests(field_tests if gone is None else without(field_tests, gone))
    others = again if gone is None else again.union(gone.select("test_id"))
    once = without(field_tests.filter(F.col("test_id").isNotNull()), others)
    marked = field_tests.join(F.broadcast(again.withColumnRenamed("test_id", "_again")), F.col("test_id") == F.col("_again"), "left")
    repeated = marked.filter(F.col("_again").isNotNull() | F.col("test_id").isNull())
    return once.select(*field_tests.columns).unionByName(latest_tests(repeated.select(*field_tests.columns)))


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own size estimate of a plan, from file sizes and statistics."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())


def dimension(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark a dimension for broadcast only when its estimated size is bounded.

    Collection sets and carriers are small dimension tables, but their size
    is checked rather than assumed; beyond the limit the join falls back to a
    regular shuffle join chosen by Spark.
    """
    try:
        size = estimated_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= limit_bytes else df
