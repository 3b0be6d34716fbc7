"""Checks and walks over the small dimension tables.

* :func:`dimension_validation` - problem rows of the collection-set,
  carrier and override tables, listed before a review run.
* :func:`comparison_chain` - each set's comparison links followed back to
  the oldest ancestor.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import fold
from marketlens.functions.time import is_known_zone


def dimension_validation(
    collection_sets: DataFrame, carriers: DataFrame, comp_overrides: DataFrame
) -> DataFrame:
    """One row per (table, row key, problem); empty when the dimensions are clean.

    ``row_key`` is the first column as text; for overrides the set id and
    entry time joined by ``|``.
    """
    spark = collection_sets.sparkSession
    cs = collection_sets
    set_problems = F.array(
        F.when(F.col("time_zone").isNull(), F.lit("time_zone_missing")),
        F.when(
            F.col("time_zone").isNotNull() & ~is_known_zone(spark),
            F.lit("time_zone_unknown"),
        ),
        F.when(
            ~F.coalesce(F.col("collection_set").endswith(F.col("product_period")), F.lit(False)),
            F.lit("name_without_period"),
        ),
        F.when(F.col("end_date") < F.col("start_date"), F.lit("window_reversed")),
    )
    sets = cs.select(
        F.lit("collection_sets").alias("table_name"),
        F.col("collection_set_id").cast("string").alias("row_key"),
        F.explode(set_problems).alias("problem"),
    )

    w_name = Window.partitionBy(fold("name"))
    carrier_rows = carriers.withColumn("_same", F.count(F.lit(1)).over(w_name)).select(
        F.lit("carriers").alias("table_name"),
        F.col("carrier_id").cast("string").alias("row_key"),
        F.when(F.col("_same") > 1, F.lit("duplicate_name")).alias("problem"),
    )

    ids = cs.select(F.col("collection_set_id").alias("_id")).distinct()
    known_set = ids.withColumn("_set_known", F.lit(True))
    known_comp = ids.select(F.col("_id").alias("_cid"), F.lit(True).alias("_comp_known"))
    ov = comp_overrides.join(
        known_set, comp_overrides["collection_set_id"] == known_set["_id"], "left"
    ).join(known_comp, F.col("comp_csid") == F.col("_cid"), "left")
    ov = ov.withColumn("_latest", F.max("entered_at").over(Window.partitionBy("collection_set_id")))
    override_problems = F.array(
        F.when(
            F.col("_set_known").isNull() | F.col("_comp_known").isNull(), F.lit("unknown_set")
        ),
        F.when(F.col("entered_at") < F.col("_latest"), F.lit("superseded")),
    )
    overrides = ov.select(
        F.lit("comp_overrides").alias("table_name"),
        F.concat_ws(
            "|",
            F.col("collection_set_id").cast("string"),
            F.date_format("entered_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
        ).alias("row_key"),
        F.explode(override_problems).alias("problem"),
    )
    return (
        sets.unionByName(carrier_rows)
        .unionByName(overrides)
        .filter(F.col("problem").isNotNull())
        .distinct()
    )


def comparison_chain(pairs: DataFrame, collection_sets: DataFrame) -> DataFrame:
    """Each set's chain of comparison sets back to its oldest ancestor.

    From every set, step to ``comp`` until it is NULL, names no known set,
    or was already visited.  ``chain`` lists the visited ids in order,
    ``root_csid`` is the last, ``depth`` the number of steps, and ``broken``
    is true when the walk stopped at an unknown set or a repeat.

    The walk advances every chain at once with one join per step; the loop
    ends when no chain is still moving.  Every chain ends, as none visits a
    set twice.
    """
    known = collection_sets.select(F.col("collection_set_id").alias("_next")).withColumn(
        "_next_known", F.lit(True)
    )
    links = pairs.select(F.col("csid").alias("_at"), F.col("comp").alias("_next")).join(
        known, "_next", "left"
    )
    state = collection_sets.select(
        F.col("collection_set_id").alias("csid"),
        F.array(F.col("collection_set_id")).alias("chain"),
        F.col("collection_set_id").alias("_at"),
        F.lit(True).alias("_moving"),
        F.lit(False).alias("broken"),
    )
    spark = collection_sets.sparkSession
    for step in count():
        j = state.join(links, "_at", "left")
        nxt = F.col("_next")
        stop_null = nxt.isNull()
        stop_unknown = nxt.isNotNull() & F.col("_next_known").isNull()
        stop_repeat = nxt.isNotNull() & F.array_contains(F.col("chain"), nxt)
        advance = F.col("_moving") & ~stop_null & ~stop_unknown & ~stop_repeat
        state = j.select(
            "csid",
            F.when(advance, F.concat(F.col("chain"), F.array(nxt))).otherwise(F.col("chain")).alias(
                "chain"
            ),
            F.when(advance, nxt).otherwise(F.col("_at")).alias("_at"),
            advance.alias("_moving"),
            (F.col("broken") | (F.col("_moving") & (stop_unknown | stop_repeat))).alias("broken"),
        )
        if step % 4 == 3 and spark.sparkContext.getCheckpointDir():
            state = state.checkpoint()
        if state.filter(F.col("_moving")).limit(1).count() == 0:
            break
    return state.select(
        "csid",
        F.element_at("chain", -1).alias("root_csid"),
        (F.size("chain") - 1).alias("depth"),
        "chain",
        "broken",
    )
