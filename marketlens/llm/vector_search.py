"""Exact search for the largest inner products.

Vectors are turned so that their leading coordinates carry most of the
length.  Candidates are read by descending length, in blocks.  The product of
the leading coordinates plus the product of the remaining lengths bounds each
score from above (Cauchy-Schwarz); only candidates whose bound reaches the
query's current k-th score are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries in one block; a task holds one block of each.
CANDIDATES, QUERIES = 1 << 15, 1 << 11
#: Candidates that are scored at once, between two updates of the k-th scores.
_STEP = 1 << 11
_BLOCK = "block long, size long, longest double, ids binary, vectors binary"


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows ``(vec_id, vector)`` of each partition in order, ``size`` to a block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        ids, vectors = [], []

        def closed() -> pa.RecordBatch:
            matrix, names = np.concatenate(vectors), np.concatenate(ids)
            longest = float(np.sqrt((matrix.astype(float) ** 2).sum(1).max()))
            row = [block, len(names), longest, names.tobytes(), matrix.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["block", "size", "longest", "ids", "vectors"])

        for batch in batches:
            names = batch.column(0).to_numpy()
            matrix = batch.column(1).flatten().to_numpy().astype(np.int32).reshape(len(names), -1)
            for at in range(0, len(names), size):
                ids, vectors = [*ids, names[at : at + size]], [*vectors, matrix[at : at + size]]
                if sum(map(len, ids)) >= size:
                    yield closed()
                    block, ids, vectors = block + 1, [], []
        if ids:
            yield closed()

    return rows.mapInArrow(pack, _BLOCK)


def _rotation(rows: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all candidates, by falling singular value.

    They come from the sum of outer products, ``width`` squared numbers a task.
    """

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = batch.column(0).flatten().to_numpy().reshape(-1, width).astype(float)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total.tolist())], ["row", "sums"])

    parts = rows.select("vector").mapInArrow(outer, "row int, sums array<double>")
    cells = parts.select("row", F.posexplode("sums")).groupBy("row", "pos").agg(F.sum("col").alias("v")).collect()
    gram = np.zeros((width, width))
    for c in cells:
        gram[c.row, c.pos] = c.v
    return np.linalg.eigh(gram)[1][:, ::-1]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_block(
    q_ids: np.ndarray, queries: np.ndarray, c_ids: np.ndarray, candidates: np.ndarray, turn: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query id, candidate ids, scores)`` of each query's best in one block."""
    lead = max(1, queries.shape[1] // 4)
    order = np.argsort(-(candidates.astype(float) ** 2).sum(1), kind="stable")
    c_ids, candidates = c_ids[order], candidates[order].astype(float)
    queries = queries.astype(float)
    q_turned, c_turned = queries @ turn, candidates @ turn
    rest = lambda m: np.sqrt((m[:, lead:] ** 2).sum(1))
    q_rest, c_rest, q_length = rest(q_turned), rest(c_turned), np.sqrt((queries**2).sum(1))
    c_length = np.sqrt((candidates**2).sum(1))
    # Rounding in the turned coordinates stays far below this share of the lengths.
    slack = 1e-9 * q_length * c_length[0] + 1e-6
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)
    for at in range(0, len(candidates), _STEP):
        floor = best[:, -1]
        open_queries = np.flatnonzero(q_length * c_length[at] + slack >= floor)
        if not len(open_queries):
            break  # all later candidates are shorter
        step = slice(at, at + _STEP)
        bound = q_turned[open_queries, :lead] @ c_turned[step, :lead].T
        bound += q_rest[open_queries, None] * c_rest[None, step]
        passed = bound + slack[open_queries, None] >= floor[open_queries, None]
        names, block = c_ids[step], candidates[step]
        if passed.mean() > 0.05:  # dense products are cheaper than picking rows
            exact = np.where(passed, queries[open_queries] @ block.T, -np.inf)
        else:
            exact = np.full(passed.shape, -np.inf)
            rows, columns = np.nonzero(passed)
            exact[rows, columns] = np.einsum("ij,ij->i", queries[open_queries[rows]], block[columns])
        exact[q_ids[open_queries, None] == names] = -np.inf
        for row, q in enumerate(open_queries):
            new = np.flatnonzero(exact[row] >= floor[q]) if floor[q] > -np.inf else np.flatnonzero(passed[row])
            if len(new) > 4 * k:  # keep what reaches the k-th score of this step
                kth = np.partition(exact[row, new], -k)[-k]
                new = new[exact[row, new] >= kth]
            scores = np.concatenate([best[q], exact[row, new]])
            ids = np.concatenate([best_ids[q], names[new]])
            top = _best(scores, ids, k)
            best[q], best_ids[q] = scores[top], ids[top]
    for q, name in enumerate(q_ids):
        real = best[q] > -np.inf
        yield int(name), best_ids[q][real], best[q][real].astype(np.int64)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products.

    Both tables are ``(vec_id, vector)`` with integer vectors; a shorter vector
    counts as filled up with zeros, and null vectors take no part.  A query is not its own candidate; equal scores
    rank by ``vec_id``.  Every query meets every candidate block, and a task
    holds one block of each.  Empty tables give an empty result.
    """
    vectors = vectors.filter(F.col("vector").isNotNull())
    queries = queries.filter(F.col("vector").isNotNull())
    least, width = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if least < width:
        whole = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.get("vector", i), F.lit(0)))
        vectors, queries = vectors.withColumn("vector", whole), queries.withColumn("vector", whole)
    turn = _rotation(vectors, width)
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    ordered = vectors.select("vec_id", "vector", length.alias("length")).repartitionByRange(
        F.desc("length"), "vec_id"
    ).sortWithinPartitions(F.desc("length"), "vec_id")
    blocks = _packed(ordered.select("vec_id", "vector"), CANDIDATES).checkpoint()
    asked = _packed(queries.select("vec_id", "vector"), QUERIES).checkpoint()
    names = [r.block for r in asked.select("block").orderBy("block").collect()]
    pairs = (
        blocks.withColumn("asked", F.explode(F.lit(names).cast("array<long>")))
        .join(asked.select(F.col("block").alias("asked"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q")), "asked")
        .select("q_ids", "q", "ids", "vectors")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q, c_ids, c = (np.frombuffer(batch.column(n)[row].as_py(), t) for n, t in enumerate((np.int64, np.int32) * 2))
                for name, ids, scores in search_block(q_ids, q.reshape(-1, width), c_ids, c.reshape(-1, width), turn, k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"]
                    )

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
