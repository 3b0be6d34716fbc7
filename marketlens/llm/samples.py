"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``docs`` with ``label`` for up to ``per_class`` documents of each label.

    A column ``label`` that ``docs`` has already is left out.

    ``labels`` is ``(doc_id, label)``; rows with a null are left out.  The
    documents with the smallest hashes of their id are taken, so the draw
    doesn't depend on partitioning.  The chosen ids, bounded by ``per_class``
    and the number of labels, are broadcast.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labels.select("doc_id", "label")
        .dropna()
        .withColumn("_draw", F.row_number().over(order))
        .filter(F.col("_draw") <= per_class)
        .drop("_draw")
    )
    return docs.drop("label").join(F.broadcast(chosen), "doc_id")
