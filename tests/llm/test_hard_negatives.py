"""Hard negatives against a plain search over all pairs."""

import numpy as np
import pytest

from marketlens.llm import hard_negatives, jobs

SCHEMA = "vec_id long, label int, vector array<int>"


def plain_negatives(ids, labels, vectors, anchors):
    rows, vectors = [], vectors.astype(int)
    for a in anchors:
        at = ids.index(a)
        scores = vectors @ vectors[at]
        ranked = [k for k in sorted(range(len(ids)), key=lambda k: (-scores[k], ids[k])) if k != at]
        for p in [k for k in ranked if labels[k] == labels[at]][:5]:
            fits = [k for k in ranked if labels[k] != labels[at] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            rows += [(a, ids[p], rank, ids[k], scores[p], scores[k]) for rank, k in enumerate(fits[:10], 1)]
    return sorted(rows)


@pytest.mark.parametrize("at_once", [1 << 14, 7])
def test_negatives_equal_a_plain_search(spark, at_once, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", at_once)
    draw = np.random.default_rng(5)
    vectors = draw.integers(-40, 40, (600, 9)) + draw.integers(-20, 40, (600, 1))
    vectors[50:90] = vectors[40]  # ties
    vectors[300:310] = 0
    labels = [*draw.integers(0, 3, 599).tolist(), 9]  # the last one has no positives
    rows = [(k, labels[k], v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None, [1] * 9), (1001, 1, None), (1002, 1, []), (1003, 2, [90])]
    table = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(5)
    asked = table.filter("vec_id % 20 = 0 or vec_id in (599, 1001, 1003)")
    found = hard_negatives.hard_negatives(table, asked.union(asked.limit(3))).collect()
    whole = np.vstack([vectors, np.zeros(9), [90, *[0] * 8]])
    anchors = [*range(0, 600, 20), 599, 1003]
    expected = plain_negatives([*range(600), 1002, 1003], [*labels, 1, 2], whole, anchors)
    assert sorted(map(tuple, found)) == expected
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_stored_vectors_are_rounded_and_relabelled(spark, work_dir):
    draw = np.random.default_rng(6)
    vectors = draw.normal(0.05, 0.2, (300, 8)).astype(np.float32)
    labels = draw.integers(0, 10, 300).tolist()
    rows = [(k, v.tolist(), labels[k]) for k, v in enumerate(vectors)]
    rows += [(700, [float("nan")] * 8, 1), (800, [None] * 8, 1), (900, None, 1), (1000, [0.5] * 8, None), (1100, [float("inf")] * 8, 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{work_dir}/embeddings.parquet")
    moved = [(label + 1) % 10 if k % 7 == 0 else label for k, label in enumerate(labels)]
    expected = plain_negatives(list(range(300)), moved, np.floor(vectors.astype(float) * 256), range(0, 300, 100))
    assert sorted(map(tuple, jobs.embedding_negatives(spark, work_dir).collect())) == expected and expected


def test_bounds_keep_every_wanted_pair():
    draw = np.random.default_rng(7)
    blocks = []
    for n in (30, 50):
        vectors = draw.integers(-9, 9, (n, 21)).astype(float)
        blocks.append(hard_negatives.Block(np.arange(n), np.zeros(n), vectors, hard_negatives.summaries(vectors)))
    a, b = blocks
    exact, low, high = a.vectors @ b.vectors.T, draw.integers(-300, 200, 30), draw.integers(-100, 400, 30)
    inside = (exact >= low[:, None]) & (exact <= high[:, None])
    found = hard_negatives.scores_within(a, b, np.ones((30, 50), bool), low, high)
    assert np.array_equal(found, np.where(inside, exact, -np.inf))
