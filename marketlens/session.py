"""Spark session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the folder
the cluster names in ``spark.checkpoint.dir``.  Library code reads that
setting from the session and never invents a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "marketlens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the reports rely on.

    Adaptive execution re-plans joins and coalesces partitions at run time
    and splits skewed join partitions; timestamps are compared in UTC.
    ``checkpoint_dir`` is applied only when the cluster names none.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared checkpoint folder, from the session."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return str(d)
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if required:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return None


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "marketlens", job, uuid.uuid4().hex)
