"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node named in ``links(a, b)``.

    ``component`` is the smallest node reachable over any number of links.
    Nodes can be of any type that Spark can order and join on.

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so labels travel ever longer distances and a long
    path settles in few passes.  The loop ends when no label changes.  Labels
    are checkpointed to the shared folder in each pass, which survives lost
    executors and keeps the plan short.
    """
    known = links.filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = (
        known.select("a", "b").union(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .distinct()
        .checkpoint()
    )
    labels = (
        both.groupBy(F.col("a").alias("node"))
        .agg(F.min("b").alias("_near"))
        .select("node", F.least("node", "_near").alias("component"))
        .checkpoint()
    )
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("_near"))
        )
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("_before"), F.least("component", "_near").alias("_at")
        )
        parents = labels.select(F.col("node").alias("_at"), F.col("component").alias("_above"))
        moved = hooked.join(parents, "_at").select(
            "node", F.least("_at", "_above").alias("component"), "_before"
        ).checkpoint()
        labels = moved.select("node", "component")
        if moved.filter(F.col("component") < F.col("_before")).isEmpty():
            return labels
