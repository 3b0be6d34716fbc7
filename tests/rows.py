"""Building small input tables by hand for the tests.

Every row here is made up for the tests.  ``test_row`` fills the columns a
test does not care about with plain defaults, so each test states only
what it checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import schemas
from marketlens.sources.tables import Tables

T0 = dt.datetime(2025, 3, 10, 15, 0, 0)

DEFAULTS = {
    "test_id": None,
    "collection_set_id": 101,
    "collection_type_id": 1,
    "carrier_id": 1,
    "employee_letter": "A",
    "kit_type_id": 1,
    "device_id": 11,
    "friendly_name": "alpha",
    "device_time": T0,
    "test_type_id": 20,
    "flag_access_success": True,
    "flag_task_success": True,
    "call_network_type": None,
    "best_network_type": "LTE",
    "flag_valid": True,
    "period_name": "2025-1H",
    "blocklisted": False,
    "is_reportable": None,
    "manual_blacklist_remark": None,
    "auto_bl_reason": None,
    "ul_speed": None,
    "dl_speed": None,
    "ldrs_access_sp": None,
    "ldrs_task_sp": None,
    "uploaded_at": dt.datetime(2025, 3, 31, 0, 0, 0),
}


def tests_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """field_tests rows; ``test_id`` defaults to the row's position."""
    names = [f.name for f in schemas.FIELD_TESTS.fields]
    data = []
    for i, r in enumerate(rows):
        full = {**DEFAULTS, "test_id": i + 1, **r}
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, schemas.FIELD_TESTS)


def sets_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    rows = rows or [
        (100, "East 2024-2H", 1, 1, "2024-2H", "America/New_York", dt.date(2024, 11, 1), dt.date(2024, 11, 20)),
        (101, "East 2025-1H", 1, 1, "2025-1H", "America/New_York", dt.date(2025, 3, 1), dt.date(2025, 3, 20)),
        (201, "West 2025-1H", 2, 1, "2025-1H", "America/Los_Angeles", dt.date(2025, 3, 1), dt.date(2025, 3, 20)),
    ]
    return spark.createDataFrame(rows, schemas.COLLECTION_SETS)


def carriers_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(1, "Carrier A"), (2, "Carrier B"), (3, "Carrier C")], schemas.CARRIERS
    )


def overrides_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows or [], schemas.COMP_OVERRIDES)


def revisions_df(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows or [], schemas.TEST_REVISIONS)


def tables(spark: SparkSession, test_rows: list[dict], **kw) -> Tables:
    return Tables(
        field_tests=tests_df(spark, test_rows),
        collection_sets=kw.get("sets") or sets_df(spark),
        carriers=kw.get("carriers") or carriers_df(spark),
        comp_overrides=kw.get("overrides") or overrides_df(spark),
        test_revisions=kw.get("revisions") or revisions_df(spark),
    )
