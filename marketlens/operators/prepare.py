"""Preparing the review inputs: set pairing and the tested-row views.

* :func:`previous_collection_set` pairs every collection set with the set it
  is compared with.
* :func:`enriched_tests` attaches set and carrier attributes, the local day
  and the reportable flag to the latest version of every test.  All other
  reports read this wide form (or its reportable subset), and Catalyst prunes
  the columns each report does not use.
* :func:`reporting_tests`, :func:`device_tests` and :func:`excluded_tests` are
  the published projections of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import flags
from marketlens.functions.time import loc_day, with_checked_zone
from marketlens.sources.tables import dimension

REPORTING_COLUMNS = [
    "test_id",
    "csid",
    "collection_set",
    "collection_type_id",
    "carrier",
    "emp",
    "kit_type_id",
    "device_id",
    "test_type_id",
    "device_time",
    "loc_day",
    "flag_access_success",
    "flag_task_success",
    "call_network_type",
    "best_network_type",
    "ul_speed",
    "dl_speed",
    "ldrs_access_sp",
    "ldrs_task_sp",
]


def previous_collection_set(collection_sets: DataFrame, comp_overrides: DataFrame) -> DataFrame:
    """The set each collection set is compared with.

    Sets are grouped by market and collection type (a NULL market, i.e. the
    national routes, forms its own group) and ordered by product period,
    then id.  ``comp`` is the set just before, with ``source = 'previous'``.
    Without one, the latest manual override is used as entered, even if it
    names no known set (``source = 'override'``).  Otherwise both are NULL.
    The whole dimension is used, whatever sets are later reviewed.

    Columns: ``csid, comp, source``.
    """
    w = Window.partitionBy("market_id", "collection_type_id").orderBy(
        "product_period", "collection_set_id"
    )
    previous = collection_sets.select(
        F.col("collection_set_id").alias("csid"),
        F.lag("collection_set_id").over(w).alias("previous"),
    )
    overrides = comp_overrides.groupBy(F.col("collection_set_id").alias("csid")).agg(
        F.max_by("comp_csid", "entered_at").alias("override")
    )
    return previous.join(dimension(overrides), "csid", "left").select(
        "csid",
        F.coalesce("previous", "override").cast("int").alias("comp"),
        F.when(F.col("previous").isNotNull(), F.lit("previous"))
        .when(F.col("override").isNotNull(), F.lit("override"))
        .alias("source"),
    )


def review_members(pairs: DataFrame, collection_sets: DataFrame) -> DataFrame:
    """``(review_csid, member_csid, role)``: each set, and its known comp set.

    A set compared with itself appears under both roles; a comp that names
    no collection set contributes nothing.
    """
    known = collection_sets.select(F.col("collection_set_id").alias("comp"))
    comps = pairs.join(dimension(known), "comp", "inner")
    return pairs.select(
        F.col("csid").alias("review_csid"),
        F.col("csid").alias("member_csid"),
        F.lit("current").alias("role"),
    ).unionByName(
        comps.select(
            F.col("csid").alias("review_csid"),
            F.col("comp").alias("member_csid"),
            F.lit("comparison").alias("role"),
        )
    )


def set_attributes(collection_sets: DataFrame) -> DataFrame:
    """Collection-set columns attached to each test, with a checked zone."""
    spark = collection_sets.sparkSession
    return with_checked_zone(collection_sets, spark).select(
        F.col("collection_set_id").alias("_set_id"),
        "collection_set",
        "market_id",
        F.col("collection_type_id").alias("set_type_id"),
        "product_period",
        "zone",
        "start_date",
        "end_date",
        F.lit(True).alias("set_known"),
    )


def enriched_tests(tests: DataFrame, collection_sets: DataFrame, carriers: DataFrame) -> DataFrame:
    """Latest test rows with set, carrier, local-day and reportable columns.

    ``tests`` must already hold one row per test (see
    ``sources.tables.latest_tests``).  Both dimensions are left-joined, so an
    unknown set or carrier keeps the test with NULL attributes.
    """
    sets = dimension(set_attributes(collection_sets))
    names = dimension(
        carriers.select(
            F.col("carrier_id").alias("_carrier_id"),
            F.col("name").alias("carrier"),
            F.lit(True).alias("carrier_known"),
        )
    )
    joined = tests.join(sets, tests["collection_set_id"] == sets["_set_id"], "left").join(
        names, tests["carrier_id"] == names["_carrier_id"], "left"
    )
    return joined.drop("_set_id", "_carrier_id").select(
        "*",
        F.col("collection_set_id").alias("csid"),
        F.col("employee_letter").alias("emp"),
        loc_day("device_time", "zone").alias("loc_day"),
        flags.reportable().alias("is_rep"),
        F.coalesce(F.col("set_known"), F.lit(False)).alias("in_known_set"),
        F.coalesce(F.col("carrier_known"), F.lit(False)).alias("in_known_carrier"),
    )


def reporting(enriched: DataFrame) -> DataFrame:
    """The reportable subset of :func:`enriched_tests`, all columns kept."""
    return enriched.filter(F.col("is_rep"))


def reporting_tests(enriched: DataFrame) -> DataFrame:
    """Reportable tests with set name, carrier name and local day.

    A test is reportable when its stored flag is true, or when the flag is
    NULL and the test is valid, has a period name and is not blocklisted.
    ``loc_day`` is the device time, read as UTC, in the set's zone as
    ``MMdd``; NULL when the time, zone or set is missing.
    """
    return reporting(enriched).select(*REPORTING_COLUMNS)


def device_tests(enriched: DataFrame) -> DataFrame:
    """Every test with its set's product period and a phone label.

    ``device_f_name`` joins the model name (as stored) and the device id with
    ``-``; a NULL name gives just the id.
    """
    return enriched.select(
        "test_id",
        "csid",
        "product_period",
        "device_id",
        F.concat_ws("-", F.col("friendly_name"), F.col("device_id").cast("string")).alias(
            "device_f_name"
        ),
        "test_type_id",
        "period_name",
        "flag_valid",
        "blocklisted",
        "best_network_type",
    )


def excluded_tests(tests: DataFrame) -> DataFrame:
    """Tests that are blocklisted or carry a manual or automatic reason.

    An empty-string reason counts as present; reasons are returned as stored.
    """
    keep = (
        flags.is_true("blocklisted")
        | F.col("manual_blacklist_remark").isNotNull()
        | F.col("auto_bl_reason").isNotNull()
    )
    return tests.filter(keep).select(
        F.col("collection_set_id").alias("csid"),
        "test_id",
        "device_id",
        "test_type_id",
        "blocklisted",
        "manual_blacklist_remark",
        "auto_bl_reason",
    )
