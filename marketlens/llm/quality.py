"""Document quality from random-indexing word vectors and a small network.

Every word has a fixed sparse random vector.  A word's context vector is the
sum of the random vectors of the words around it, over the whole corpus.  The
mean and spread of a document's context vectors go through a two-layer network
whose probabilities are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.samples import labelled_sample
from marketlens.llm.texts import IN_WORD, blocks_of, byte_values, bytes_of, run_hashes, runs

#: Words share this many vectors by their hash.
BUCKETS, DIMENSIONS = 1 << 14, 32
#: Words on each side that count as context, and non-zero cells of a random vector.
REACH, CELLS = 2, 2
#: Numbers that describe a document: means, spreads, likeness of near words, length.
FEATURES = 2 * DIMENSIONS + REACH + 1
#: Labelled documents that the network is fitted on, for each label.
PER_LABEL = 8000
_SLICES = 16
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and runs of signs, case kept, and the texts' offsets in them."""
    words, signs = runs(IN_WORD[data], offsets), runs(~(IN_WORD | _SPACE)[data], offsets)
    starts, ends = (np.concatenate(p) for p in zip(words, signs, strict=True))
    order = np.argsort(starts, kind="stable")
    hashes = run_hashes(data, starts[order], ends[order], byte_values(lower=False))
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(starts[order], offsets)


def _random_cells() -> tuple[np.ndarray, np.ndarray]:
    """The places and signs of the non-zero cells of every bucket's random vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (CELLS, BUCKETS)), rng.choice([-1.0, 1.0], (CELLS, BUCKETS))


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of length 1, summed over all texts of ``docs``.

    Tasks sum their own texts; the sums have a fixed size and are added up by
    slices of the vocabulary.  Buckets that no word fell into stay zero.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _random_cells()
        total = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            data, offsets = bytes_of(batch.column(0))
            for low, high in blocks_of(offsets):
                at = offsets[low : high + 1] - offsets[low]
                tokens, bounds = _tokens(data[offsets[low] : offsets[high]], at)
                owner = np.repeat(np.arange(high - low), np.diff(bounds))
                for step in range(1, REACH + 1):
                    same = owner[step:] == owner[:-step]
                    left, right = tokens[:-step][same], tokens[step:][same]
                    for word, near in ((left, right), (right, left)):
                        for k in range(CELLS):
                            total += np.bincount(word * DIMENSIONS + places[k, near], signs[k, near], len(total))
        parts = [p.astype(np.float32).tobytes() for p in np.split(total, _SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array(parts)], ["slice", "sums"])

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(p, np.float32).astype(float) for part in parts for p in part["sums"])
        yield pd.DataFrame({"slice": [key[0]], "sums": [total.astype(np.float32).tobytes()]})

    schema = "slice int, sums binary"
    added = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInPandas(add, schema)
    sums = {r["slice"]: np.frombuffer(r["sums"], np.float32) for r in added.collect()}
    vectors = np.concatenate([sums.get(k, np.zeros(BUCKETS * DIMENSIONS // _SLICES)) for k in range(_SLICES)])
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """What each text's word vectors come to: their mean and standard deviation,
    the mean product of words one and two apart, and the log word count."""
    data, offsets = bytes_of(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for low, high in blocks_of(offsets):
        at = offsets[low : high + 1] - offsets[low]
        tokens, bounds = _tokens(data[offsets[low] : offsets[high]], at)
        for a in range(low, high):
            if own := int(bounds[a - low + 1] - bounds[a - low]):
                rows = vectors[tokens[bounds[a - low] : bounds[a - low + 1]]]
                mean = rows.mean(axis=0)
                square = np.einsum("ij,ij->j", rows, rows) / own
                like = [np.einsum("ij,ij->", rows[k:], rows[:-k]) / max(1, own - k) for k in range(1, REACH + 1)]
                out[a] = [*mean, *np.sqrt(np.maximum(square - mean**2, 0)), *like, np.log1p(own)]
    return out


@dataclass
class Network:
    """Two layers, the scaling of their inputs, and the temperature."""

    shift: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.shift) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int = 32, epochs: int = 60) -> Network:
    """A network for labels ``y`` of 0 and 1, fitted by Adam.

    A fifth of the rows only serves to choose the temperature, the one under
    which their log loss is least.  Without rows every probability is 0.5.
    """
    rng = np.random.default_rng(5)
    width = x.shape[1]
    start = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    if not len(x):
        return Network(np.zeros(width), np.ones(width), start)
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-3, start)
    aside = rng.random(len(x)) < 0.2
    rows = np.flatnonzero(~aside)
    first, second, t = [np.zeros_like(p) for p in start], [np.zeros_like(p) for p in start], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 128)):
            if not len(batch):
                continue
            z = (x[batch] - net.shift) / net.scale
            h = np.tanh(z @ net.layers[0] + net.layers[1])
            error = 1 / (1 + np.exp(-np.clip(h @ net.layers[2] + net.layers[3], -30, 30))) - y[batch]
            error *= weight[batch] / len(batch)
            inner = np.outer(error, net.layers[2]) * (1 - h**2)
            slopes = [z.T @ inner + 1e-5 * net.layers[0], inner.sum(0), h.T @ error, error.sum(keepdims=True)]
            t += 1
            for p, g, m, v in zip(net.layers, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                p -= 0.003 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    if aside.any():
        z, sign = net.logits(x[aside]), 2 * y[aside] - 1
        losses = {t: (np.logaddexp(0, -sign * z / t) * weight[aside]).mean() for t in np.geomspace(0.25, 8, 41)}
        net.temperature = float(min(losses, key=losses.get))
    return net


def quality_of(text: Column | str, docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Column:
    """The probability that a text has label 1.

    ``docs(doc_id, text)`` gives the context vectors, from all its texts.
    ``labels(doc_id, label)`` gives the labels to learn from; the network is
    fitted on at most ``per_label`` documents of each.  Rows are weighted to
    stand for the labels' true shares.  Null and empty texts are scored like
    any other, as texts without words.
    """
    vectors = context_vectors(docs)

    @arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(pooled(texts, vectors)), pa.list_(pa.float32()))

    sample = labelled_sample(docs, labels, per_label).select("label", features("text").alias("x")).collect()
    shares = {r["label"]: r["count"] for r in labels.dropna().groupBy("label").count().collect()}
    x = np.array([r.x for r in sample], np.float32).reshape(len(sample), FEATURES)
    y = np.array([r.label for r in sample], float)
    weight = np.ones(len(y))
    for label, share in shares.items():
        weight[y == label] = share / max(1, (y == label).sum())
    net = fit_network(x, y, weight / max(weight.mean(), 1e-9) if len(y) else weight)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(net.probabilities(pooled(texts, vectors)), pa.float64())

    return score(text)
