"""Hard negatives: vectors close to an anchor, but of another label.

Vectors are cut into segments, of which mean and deviation are stored.  Over a
segment of ``m`` numbers, the product of two vectors is ``m`` times the product
of the means, give or take ``m`` times the product of the deviations.  Summed up, that
bounds every score from both sides.  Pairs whose bounds leave the scores asked
for are dropped, first with one segment, then with ever more; only the others
are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import new_work_dir

#: Anchors that are sent to all tasks at once, and those compared in one step.
ANCHORS, _ROWS = 1 << 14, 1 << 9
#: Candidates in one stored block.
CANDIDATES = 1 << 12
#: Numbers of segments, from coarse to fine.
SEGMENTS = (1, 4, 16)
#: Share of undecided pairs from which scoring all of a step is the cheaper way.
_DENSE = 0.05
_BLOCK = "ids binary, labels binary, vectors binary, summaries binary"


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Scaled means and deviations of each vector's segments, coarse ones first.

    The scale makes the product of two means, or deviations, count for all
    numbers of the segment.
    """
    found = []
    for n in SEGMENTS:
        for part in np.array_split(vectors, min(n, vectors.shape[1]), axis=1):
            found += [part.mean(axis=1), part.std(axis=1)]
            found[-2:] = [f * np.sqrt(part.shape[1]) for f in found[-2:]]
    return np.stack(found, axis=1)


def _levels(summary: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Means and deviations of one number of segments after another."""
    at = 0
    for n in SEGMENTS:
        n = min(n, width)
        yield summary[:, at : at + 2 * n : 2], summary[:, at + 1 : at + 2 * n : 2]
        at += 2 * n


@dataclass
class Block:
    """Vectors with their ids, labels and summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summary: np.ndarray

    def __getitem__(self, rows) -> Block:
        return Block(self.ids[rows], self.labels[rows], self.vectors[rows], self.summary[rows])


def scores_within(a: Block, b: Block, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Scores of the ``wanted`` pairs that lie between ``low`` and ``high`` of their row.

    All others are minus infinity.
    """
    width = a.vectors.shape[1]
    # Rounding of the bounds stays far below this share of the lengths.
    slack = 1e-9 * np.sqrt((a.vectors**2).sum(1)[:, None] * (b.vectors**2).sum(1)) + 1e-6
    open_pairs = wanted
    for (mean, spread), (means, spreads) in zip(_levels(a.summary, width), _levels(b.summary, width), strict=True):
        middle, reach = mean @ means.T, spread @ spreads.T + slack
        open_pairs = open_pairs & (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])
        if not open_pairs.any():
            return np.full(wanted.shape, -np.inf)
    if open_pairs.mean() > _DENSE:
        scores = a.vectors @ b.vectors.T
    else:
        scores, (rows, columns) = np.full(wanted.shape, -np.inf), np.nonzero(open_pairs)
        scores[rows, columns] = np.einsum("ij,ij->i", a.vectors[rows], b.vectors[columns])
    return np.where(open_pairs & (scores >= low[:, None]) & (scores <= high[:, None]), scores, -np.inf)


class Best:
    """The ``k`` highest scores of each row so far, ties to the smaller id."""

    def __init__(self, rows: int, k: int):
        self.k, self.scores = k, np.full((rows, k), -np.inf)
        self.ids = np.full((rows, k), np.iinfo(np.int64).max)

    def add(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores`` of the candidates ``ids`` for ``rows``."""
        if scores.shape[1] > self.k:  # only what reaches the k-th score of this step
            kth = np.partition(scores, -self.k, axis=1)[:, -self.k]
            scores = np.where(scores >= kth[:, None], scores, -np.inf)
        at, column = np.nonzero(scores >= np.maximum(self.scores[rows, -1], np.finfo(float).min)[:, None])
        if not len(at):
            return
        old = np.repeat(np.arange(len(scores)), self.k)
        owner = np.concatenate([old, at])
        score = np.concatenate([self.scores[rows].ravel(), scores[at, column]])
        name = np.concatenate([self.ids[rows].ravel(), ids[column]])
        order = np.lexsort((name, -score, owner))
        first = np.searchsorted(owner[order], np.arange(len(scores)))
        top = order[first[:, None] + np.arange(self.k)]
        self.scores[rows], self.ids[rows] = score[top], name[top]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, id and score of everything kept."""
        at, column = np.nonzero(self.scores > -np.inf)
        return at, self.ids[at, column], self.scores[at, column].astype(np.int64)


def _stored(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of ``vectors(vec_id, label, vector)`` with their summaries."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (np.asarray(batch.column(c)).astype(np.int64) for c in (0, 1))
            matrix = batch.column(2).flatten().to_numpy().reshape(-1, width)
            for at in range(0, len(ids), CANDIDATES):
                part = slice(at, at + CANDIDATES)
                parts = (ids[part], labels[part], matrix[part], summaries(matrix[part].astype(float)))
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in parts], [c.split()[0] for c in _BLOCK.split(", ")])

    return vectors.mapInArrow(pack, _BLOCK)


def _read(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Block]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, labels, vectors, summary = (c[row].as_py() for c in batch.columns)
            ids = np.frombuffer(ids, np.int64)
            matrix = np.frombuffer(vectors, np.int64).reshape(-1, width).astype(float)
            yield Block(ids, np.frombuffer(labels, np.int64), matrix, np.frombuffer(summary).reshape(len(ids), -1))


def _search(blocks: DataFrame, anchors: Block, windows: list[tuple[np.ndarray, np.ndarray]], same: bool, k: int) -> DataFrame:
    """``(anchor, slot, vec_id, score, rank)``: each anchor's ``k`` best in each window of scores.

    ``anchor`` is its place in ``anchors``, which every task gets.  Vectors of
    the ``same`` label are searched, without the anchor, or those of others.
    """
    width = anchors.vectors.shape[1]
    sent = blocks.sparkSession.sparkContext.broadcast((anchors, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = sent.value
        best = [Best(len(anchors.ids), k) for _ in windows]
        for block in _read(batches, width):
            for at in range(0, len(anchors.ids), _ROWS):
                rows = slice(at, at + _ROWS)
                asked = anchors[rows]
                wanted = (asked.labels[:, None] == block.labels) == same
                wanted &= asked.ids[:, None] != block.ids
                floors = [np.maximum(low[rows], found.scores[rows, -1]) for (low, _), found in zip(windows, best, strict=True)]
                highs = [high[rows] for _, high in windows]
                scores = scores_within(asked, block, wanted, np.min(floors, axis=0), np.max(highs, axis=0))
                for low, high, found in zip(floors, highs, best, strict=True):
                    found.add(rows, np.where((scores >= low[:, None]) & (scores <= high[:, None]), scores, -np.inf), block.ids)
        for slot, found in enumerate(best):
            anchor, ids, scores = found.rows()
            columns = [anchor, np.full(len(anchor), slot), ids, scores]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "slot", "vec_id", "score"])

    found = blocks.mapInArrow(search, "anchor long, slot long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables are ``(vec_id, label, vector)`` with whole numbers; a score is
    the inner product with the anchor.  An anchor's positives are its best
    ``positives`` other vectors of the same label.  For each, the best
    ``negatives`` vectors of other labels are returned whose score is ``low``
    to ``high`` hundredths of the positive's.  Ties go to the smaller id.

    Rows with a null take no part; a short vector counts as filled up with
    zeros.  Scores are exact while products of lengths stay below 2**53.
    ``ANCHORS`` anchors at a time are sent to all tasks, each of which keeps
    its own best; the other vectors never move.  An anchor that
    is listed twice counts once.  An anchor without positives or without vectors in its range gives no rows, as do empty tables.
    """
    spark = vectors.sparkSession
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    vectors, anchors = (t.select("vec_id", "label", "vector").dropna() for t in (vectors, anchors))
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    filled = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.get("vector", i), F.lit(0)).cast("long"))
    whole = F.when(F.size("vector") == width, F.col("vector").cast("array<long>")).otherwise(filled)
    blocks = _stored(vectors.withColumn("vector", whole), width).checkpoint()
    asked = anchors.withColumn("vector", whole).dropDuplicates(["vec_id"])
    folder = new_work_dir(spark, "negatives")
    spark.createDataFrame([], schema).write.parquet(folder)
    after = None
    while True:
        more = asked if after is None else asked.filter(F.col("vec_id") > after)
        rows = more.orderBy("vec_id").limit(ANCHORS).collect()
        if not rows:
            return spark.read.schema(schema).parquet(folder)
        after = rows[-1].vec_id
        matrix = np.array([r.vector for r in rows], float)
        block = Block(*(np.array([r[c] for r in rows], np.int64) for c in (0, 1)), matrix, summaries(matrix))
        anywhere = np.full(len(rows), np.inf)
        best = np.full((2, positives, len(rows)), -1)
        known = np.zeros((positives, len(rows)), bool)
        for r in _search(blocks, block, [(-anywhere, anywhere)], True, positives).collect():
            best[:, r["rank"] - 1, r.anchor], known[r["rank"] - 1, r.anchor] = (r.vec_id, r.score), True
        windows = [
            (np.where(k, -(-low * s // 100), np.inf), np.where(k, high * s // 100, -np.inf)) for k, s in zip(known, best[1], strict=True)
        ]
        slot, anchor = np.nonzero(known)
        names = [anchor, slot, block.ids[anchor], *best[:, slot, anchor]]
        named = spark.createDataFrame(pa.table(names, ["anchor", "slot", "anchor_id", "positive_id", "positive_score"]))
        found = _search(blocks, block, windows, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        found.join(named, ["anchor", "slot"]).select(*(c.split()[0] for c in schema.split(", "))).write.mode("append").parquet(folder)
