"""Display order of the reports a reviewer reads.

Reports are computed unordered (order costs a global sort and means
nothing to a partitioned table).  :func:`for_display` applies the order a
reviewer expects when a report is shown or exported: flags by rank code
with the header row last, kit comparisons by day, blocklisting by test
type, exclusions by category then count descending, 5G shares by phone
then class (stand-alone, mixed, none).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.flags import nr_class_order


def _orders() -> dict[str, list[Column]]:
    return {
        "market_flags": [F.asc_nulls_last("rank"), F.asc("csid"), F.asc_nulls_last("carrier")],
        "market_comparison": [F.asc("csid"), F.asc_nulls_last("carrier"), F.asc("rank")],
        "kit_rate_comparison": [F.asc_nulls_last("loc_day"), F.asc("csid"), F.asc_nulls_last("carrier")],
        "daily_kit_rates": [
            F.asc_nulls_last("carrier"),
            F.asc_nulls_last("emp"),
            F.asc_nulls_last("loc_day"),
            F.asc_nulls_last("kit_type_id"),
        ],
        "blocklist_rate": [F.asc("csid"), F.asc("test_type_id")],
        "exclusion_summary": [F.asc("csid"), F.asc("exclusion_category"), F.desc("row_count")],
        "device_nr_share": [
            F.asc("csid"),
            F.asc("device_f_name"),
            nr_class_order(F.col("sa_status")).asc(),
            F.asc_nulls_last("product_period"),
        ],
    }


def for_display(name: str, df: DataFrame) -> DataFrame:
    """``df`` ordered as report ``name`` is shown; unchanged if it has none."""
    order = _orders().get(name)
    return df.orderBy(*order) if order else df
