"""Declared schemas of the input tables.

Inputs are read with these schemas rather than inferred, so a file whose
columns or types drift fails loudly instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

FIELD_TESTS = T.StructType(
    [
        T.StructField("test_id", T.LongType()),
        T.StructField("collection_set_id", T.IntegerType()),
        T.StructField("collection_type_id", T.IntegerType()),
        T.StructField("carrier_id", T.IntegerType()),
        T.StructField("employee_letter", T.StringType()),
        T.StructField("kit_type_id", T.IntegerType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("friendly_name", T.StringType()),
        T.StructField("device_time", T.TimestampNTZType()),
        T.StructField("test_type_id", T.IntegerType()),
        T.StructField("flag_access_success", T.BooleanType()),
        T.StructField("flag_task_success", T.BooleanType()),
        T.StructField("call_network_type", T.StringType()),
        T.StructField("best_network_type", T.StringType()),
        T.StructField("flag_valid", T.BooleanType()),
        T.StructField("period_name", T.StringType()),
        T.StructField("blocklisted", T.BooleanType()),
        T.StructField("is_reportable", T.BooleanType()),
        T.StructField("manual_blacklist_remark", T.StringType()),
        T.StructField("auto_bl_reason", T.StringType()),
        T.StructField("ul_speed", T.DoubleType()),
        T.StructField("dl_speed", T.DoubleType()),
        T.StructField("ldrs_access_sp", T.DoubleType()),
        T.StructField("ldrs_task_sp", T.DoubleType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)

TEST_REVISIONS = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("test_id", T.LongType()),
        T.StructField("revised_at", T.TimestampNTZType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("flag_valid", T.BooleanType()),
        T.StructField("blacklisted", T.BooleanType()),
        T.StructField("manual_blacklist_remark", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

COLLECTION_SETS = T.StructType(
    [
        T.StructField("collection_set_id", T.IntegerType()),
        T.StructField("collection_set", T.StringType()),
        T.StructField("market_id", T.IntegerType()),
        T.StructField("collection_type_id", T.IntegerType()),
        T.StructField("product_period", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

CARRIERS = T.StructType(
    [
        T.StructField("carrier_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

COMP_OVERRIDES = T.StructType(
    [
        T.StructField("collection_set_id", T.IntegerType()),
        T.StructField("comp_csid", T.IntegerType()),
        T.StructField("entered_at", T.TimestampNTZType()),
        T.StructField("entered_by", T.StringType()),
    ]
)

SCHEMAS = {
    "field_tests": FIELD_TESTS,
    "test_revisions": TEST_REVISIONS,
    "collection_sets": COLLECTION_SETS,
    "carriers": CARRIERS,
    "comp_overrides": COMP_OVERRIDES,
}


def same_columns(actual: T.StructType, declared: T.StructType) -> bool:
    """True when names, order and types agree; nullability is ignored."""
    a = [(f.name, f.dataType) for f in actual.fields]
    d = [(f.name, f.dataType) for f in declared.fields]
    return a == d
