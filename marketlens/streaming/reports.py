"""The streaming reports: which batch report each one keeps current.

Each ``maintain_*`` function consumes the uploads landed in ``landing_dir``
and not yet processed, updates its report table under ``out_dir`` and
stops; the matching ``*_result`` function reads the report as it stands.
The dimensions (collection sets, carriers) are read from ``dims_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import failures, kits, prepare, quality
from marketlens.plans import store
from marketlens.sources import schemas
from marketlens.sources.tables import read_table
from marketlens.streaming import alerts, maintained


def _dims(spark: SparkSession, dims_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, dims_dir, "collection_sets"), read_table(spark, dims_dir, "carriers")


def _reporting(sets: DataFrame, carriers: DataFrame):
    def rep(tests: DataFrame) -> DataFrame:
        return prepare.reporting(prepare.enriched_tests(tests, sets, carriers))

    return rep


def report_functions(spark: SparkSession, dims_dir: str) -> dict:
    """Per-set batch reports, as functions of the latest tests of some sets."""
    sets, carriers = _dims(spark, dims_dir)
    rep = _reporting(sets, carriers)
    return {
        "blocklist_rate": quality.blocklist_rate,
        "auto_checks": lambda t: quality.auto_checks(prepare.enriched_tests(t, sets, carriers)),
        "daily_kit_rates": lambda t: kits.daily_kit_rates(rep(t)),
        "failure_streaks": lambda t: failures.failure_streaks(rep(t)),
        "kit_difference_flags": lambda t: kits.kit_difference_flags(kits.kit_differences(rep(t))),
    }


def maintain(spark: SparkSession, name: str, landing_dir: str, dims_dir: str, out_dir: str) -> None:
    """Keep report ``name`` current with every landed upload."""
    sets, _ = _dims(spark, dims_dir)
    fn = report_functions(spark, dims_dir)[name]
    maintained.run(spark, landing_dir, sets, out_dir, fn)


def result(spark: SparkSession, name: str, dims_dir: str, out_dir: str) -> DataFrame:
    """Report ``name`` as it stands after the batches processed so far."""
    fn = report_functions(spark, dims_dir)[name]
    shape = fn(spark.createDataFrame([], schemas.FIELD_TESTS))
    return maintained.current(spark, out_dir, shape)


def maintain_store(spark: SparkSession, landing_dir: str, dims_dir: str, out_dir: str) -> None:
    """Continuous ingest: merge every landed upload into the test store."""
    sets, _ = _dims(spark, dims_dir)
    maintained.run(spark, landing_dir, sets, out_dir, None)


STORE_RESULT_COLUMNS = [
    "test_id",
    "collection_set_id",
    "device_id",
    "device_time",
    "test_type_id",
    "flag_access_success",
    "flag_task_success",
    "blocklisted",
    "uploaded_at",
    "quarantined",
]


def store_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_store(spark, os.path.join(out_dir, maintained.STORE)).select(
        *STORE_RESULT_COLUMNS
    )


def maintain_alerts(spark: SparkSession, landing_dir: str, out_dir: str) -> None:
    alerts.run(spark, landing_dir, out_dir)


def alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return alerts.delivered(spark, out_dir)
