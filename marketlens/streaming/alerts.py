"""Late-upload alerts raised once per test as uploads stream in.

A test's first arrival is its earliest upload.  Uploads stream in upload
order, so the first row seen for a test is its first arrival (rows with
the same test and upload time are copies).  An alert is raised when that
row has a device time and arrived more than 24 hours after it.

Each micro-batch keeps the earliest row per test within the batch, drops
tests already seen in *earlier* batches (anti-join with the seen-tests
table), and writes the batch's newly seen tests and its alerts under its
own batch id.  A replayed batch overwrites its own output, and only earlier
batches count as seen, so after a stop no alert is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.sinks import path_exists
from marketlens.streaming.maintained import CHECKPOINT, upload_stream

SEEN = "seen"
ALERTS = "alerts"
LATE_AFTER_HOURS = 24
ALERT_COLUMNS = ["test_id", "csid", "device_id", "device_time", "uploaded_at", "delay_hours"]


def first_rows(batch: DataFrame) -> DataFrame:
    first = F.min_by(
        F.struct("collection_set_id", "device_id", "device_time", "uploaded_at"), "uploaded_at"
    )
    return batch.groupBy("test_id").agg(first.alias("_f")).select(
        "test_id",
        F.col("_f.collection_set_id").alias("csid"),
        F.col("_f.device_id").alias("device_id"),
        F.col("_f.device_time").alias("device_time"),
        F.col("_f.uploaded_at").alias("uploaded_at"),
    )


def alerts_of(first: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Alerts among first arrivals: more than ``hours`` after the test."""
    late = F.col("uploaded_at") > F.col("device_time") + F.make_dt_interval(hours=F.lit(hours))
    # timestamp_diff on timestamp_ntz is plain clock arithmetic, so the
    # session time zone (and its daylight-saving jumps) cannot affect it.
    micros = F.timestamp_diff("MICROSECOND", F.col("device_time"), F.col("uploaded_at"))
    delay = micros.cast("double") / F.lit(3_600_000_000.0)
    return first.filter(F.col("device_time").isNotNull() & late).select(
        "test_id", "csid", "device_id", "device_time", "uploaded_at", delay.alias("delay_hours")
    )


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    seen_dir = os.path.join(out_dir, SEEN)
    first = first_rows(batch)
    if path_exists(spark, seen_dir):
        earlier = spark.read.parquet(seen_dir).filter(F.col("batch_id") < batch_id)
        first = first.join(earlier.select("test_id"), "test_id", "left_anti")
    first = first.checkpoint()
    first.select("test_id").write.mode("overwrite").parquet(
        os.path.join(seen_dir, f"batch_id={batch_id}")
    )
    alerts_of(first).write.mode("overwrite").parquet(
        os.path.join(out_dir, ALERTS, f"batch_id={batch_id}")
    )


def run(spark: SparkSession, landing_dir: str, out_dir: str) -> None:
    """Consume every landed upload not yet processed, then stop."""
    query = (
        upload_stream(spark, landing_dir)
        .writeStream.foreachBatch(lambda b, i: apply_batch(spark, b, i, out_dir))
        .option("checkpointLocation", os.path.join(out_dir, CHECKPOINT))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def delivered(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts delivered so far, one per alerted test."""
    path = os.path.join(out_dir, ALERTS)
    return spark.read.parquet(path).select(*ALERT_COLUMNS)
