"""Toxic text, found by a small convolutional network over hashed words.

Words are known by their hash only.  Filters of several widths slide over a
text's word vectors; the largest response of each filter anywhere in the text
goes into the score.  The threshold is set for each language, which is itself
told from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.language import LanguageModel, learn_languages
from marketlens.llm.samples import labelled_sample
from marketlens.llm.texts import blocks_of, bytes_of, words_of

WIDTHS, FILTERS, DIMENSIONS = (1, 2, 3), 8, 16
#: Labelled documents that the network is fitted on, for each label.
PER_LABEL = 4000
#: Bytes of text in the longest of them.
LONGEST = 1 << 15
#: Documents of the sample that a word must stand in to get a vector.
LEAST_DOCUMENTS = 3
#: The score that a text at its language's threshold gets.
THRESHOLD = 0.7
#: Histograms of log odds reach from -LIMIT to LIMIT, with so many steps for each unit.
LIMIT, STEPS = 30, 32
BINS = 2 * LIMIT * STEPS
#: Toxic texts for which all languages count in the threshold of each.
PRIOR = 20


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words."""
    data, offsets = bytes_of(texts)
    for low, high in blocks_of(offsets):
        at = offsets[low : high + 1] - offsets[low]
        starts, _, hashes = words_of(data[offsets[low] : offsets[high]], at)
        yield from np.split(hashes, np.searchsorted(starts, at[1:-1]))


@dataclass
class WordFilters:
    """The network.  Row 0 of ``vectors`` stays zero and stands for unknown words."""

    known: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of the words' vectors, closed by unknown words for the widest filter."""
        codes = np.zeros(max(1, len(hashes)) + max(WIDTHS) - 1, np.int64)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            codes[: len(hashes)] = np.where(self.known[at] == hashes, at + 1, 0)
        return codes

    def peaks(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of every filter, and the word where it begins."""
        found, places, n = [], [], len(codes) - max(WIDTHS) + 1
        rows = self.vectors[codes]
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            response = sum(rows[k : k + n] @ weights[k] for k in range(width))
            place = response.argmax(axis=0)
            found.append(response[place, np.arange(FILTERS)])
            places.append(place)
        return np.concatenate(found), np.concatenate(places)

    def logit(self, codes: np.ndarray) -> float:
        """The log odds of a text; a long one is pooled in overlapping parts."""
        part, more = 1 << 15, max(WIDTHS) - 1
        starts = range(0, len(codes) - more, part)
        top = np.max([self.peaks(codes[at : at + part + more])[0] for at in starts], axis=0)
        return float(np.maximum(top + self.bias, 0) @ self.out[:-1] + self.out[-1])


def _new_network(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> WordFilters:
    """An untrained network whose word vectors begin with the words' log odds.

    A word counts once for each text, and only from ``LEAST_DOCUMENTS`` texts
    on: rarer ones would only help to remember single texts.
    """
    owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    known, codes = np.unique(np.concatenate([*texts, np.empty(0, np.uint64)]), return_inverse=True)
    seen = np.unique(codes * max(1, len(texts)) + owners)
    word, text = seen // max(1, len(texts)), seen % max(1, len(texts))
    toxic = np.bincount(word, labels[text], len(known))
    clean = np.bincount(word, 1 - labels[text], len(known))
    kept = toxic + clean >= LEAST_DOCUMENTS
    odds = np.log((toxic[kept] + 0.5) / (labels.sum() + 1)) - np.log((clean[kept] + 0.5) / ((1 - labels).sum() + 1))
    vectors = rng.normal(0, 0.05, (kept.sum() + 1, DIMENSIONS))
    vectors[1:, 0], vectors[0] = odds / 3, 0
    filters = [rng.normal(0, 0.2, (width, DIMENSIONS, FILTERS)) for width in WIDTHS]
    for weights in filters:
        weights[:, 0] = np.abs(weights[:, 0]) + 0.3
    count = FILTERS * len(WIDTHS)
    return WordFilters(known[kept], vectors, filters, np.zeros(count), np.append(np.full(count, 0.1), -1.0))


def train(texts: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, epochs: int = 6) -> WordFilters:
    """A network for texts given as word hashes, fitted text by text with Adagrad."""
    rng = np.random.default_rng(3)
    net = _new_network(texts, labels, rng)
    coded = [net.codes(t) for t in texts]
    sums = {id(p): np.full_like(p, 1e-2) for p in (net.vectors, *net.filters, net.bias, net.out)}

    def step(values: np.ndarray, slope: np.ndarray, at=slice(None), rate: float = 0.03) -> None:
        sums[id(values)][at] += slope**2
        values[at] -= rate * slope / np.sqrt(sums[id(values)][at])

    for _ in range(epochs):
        for text in rng.permutation(len(texts)):
            codes = coded[text]
            peak, place = net.peaks(codes)
            active = np.maximum(peak + net.bias, 0)
            error = weight[text] * (1 / (1 + np.exp(-(active @ net.out[:-1] + net.out[-1]))) - labels[text])
            if abs(error) < 1e-3:
                continue
            inner = error * net.out[:-1] * (active > 0)
            step(net.out, error * np.append(active, 1.0))
            step(net.bias, inner)
            for n, (width, weights) in enumerate(zip(WIDTHS, net.filters, strict=True)):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                for k in range(width):
                    words = codes[place[own] + k]
                    slope = weights[k] * inner[own]
                    step(weights, net.vectors[words].T * inner[own], k)
                    for word in np.unique(words[words > 0]):
                        step(net.vectors, slope[:, words == word].sum(axis=1), word)
    return net


def best_threshold(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The log odds that split two histograms with the least summed error.

    If several do equally well next to each other, it is the middle one.
    """
    missed = np.concatenate([[0], np.cumsum(toxic)])
    raised = np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    good = np.isclose(missed + raised, (missed + raised).min(), atol=1e-9)
    first = int(good.argmax())
    rest = good[first:]
    last = first + (len(rest) if rest.all() else int(rest.argmin())) - 1
    return (first + last) // 2 / STEPS - LIMIT


def language_thresholds(counts: dict[str, np.ndarray], shares: dict[int, int]) -> dict[str, float]:
    """Each language's threshold, and under ``""`` that of all.

    ``counts`` has a histogram of log odds for each label in each language.
    Clean texts are weighted so that both labels stand to each other as in
    ``shares``.  To each language's own texts those of all languages are
    added, with the weight of ``PRIOR`` toxic texts: the fewer toxic texts a
    language has, the closer its threshold is to the common one.
    """
    total = sum(counts.values(), np.zeros((2, BINS)))
    clean, toxic = total.sum(axis=1)
    if not clean or not toxic:
        return {"": 0.0}
    weight = np.array([[shares[0] / clean * toxic / shares[1]], [1.0]])
    common = total * weight
    out = {name: best_threshold(*(own * weight + common * (PRIOR / toxic))) for name, own in counts.items()}
    return out | {"": best_threshold(*common)}


@dataclass
class ToxicityModel:
    """The network, the languages it can tell, and the documents it was fitted on."""

    network: WordFilters
    languages: LanguageModel
    fitted: list[int]

    def place(self, texts: pa.Array) -> pa.Array:
        """Each text's language and log odds, before any threshold."""
        names, _ = self.languages.predict(texts.to_pylist())
        logits = [self.network.logit(self.network.codes(h)) for h in word_hashes(texts)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(logits, pa.float64())], ["lang", "logit"])


def fit(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """A model from ``docs(doc_id, text, lang)`` and ``labels(doc_id, label)``.

    It is fitted on at most ``per_label`` documents of each label, of up to
    ``LONGEST`` bytes each, and never on a fixed fifth of all.
    """

    @arrow_udf("binary")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([h.tobytes() for h in word_hashes(texts)], pa.binary())

    aside = F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(5)) == 0
    sample = labelled_sample(docs, labels.filter(~aside), per_label)
    sample = sample.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST)
    languages = learn_languages(sample)
    rows = sorted(sample.select("doc_id", "label", hashes("text").alias("words")).collect(), key=lambda r: r.doc_id)
    texts = [np.frombuffer(r.words, np.uint64) for r in rows]
    network = train(texts, np.array([r.label for r in rows], float), np.ones(len(rows)))
    return ToxicityModel(network, languages, [r.doc_id for r in rows])


def thresholds_from(placed: DataFrame, labels: DataFrame, fitted: list[int]) -> dict[str, float]:
    """Each language's threshold from ``placed(doc_id, lang, logit)``.

    All labelled documents count but those that the network was ``fitted`` on.
    """
    shares = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    known = placed.sparkSession.createDataFrame([(d,) for d in fitted], placed.select("doc_id").schema)
    step = F.floor((F.col("logit") + LIMIT) * STEPS)
    others = placed.join(labels.join(F.broadcast(known), "doc_id", "left_anti"), "doc_id")
    found = others.groupBy("label", "lang", F.greatest(F.lit(0), F.least(F.lit(BINS - 1), step)).alias("bin")).count()
    counts: dict[str, np.ndarray] = {}
    for r in found.collect():
        counts.setdefault(r["lang"], np.zeros((2, BINS)))[int(r["label"]), r["bin"]] += r["count"]
    return language_thresholds(counts, shares)


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """``(doc_id, score)``: how toxic each text is; toxic from ``THRESHOLD`` on.

    ``docs(doc_id, text, lang)`` and ``labels(doc_id, label)`` give what is
    learned from; ``per_label`` bounds what the network is fitted on.  Scores
    depend on the text alone: each is read once, for its language and log odds,
    and that narrow table gives both the thresholds and the scores.  A text at
    its language's threshold has the score ``THRESHOLD``.  Null and empty texts
    are scored as texts without words, and labels with a null don't count.
    """
    labels = labels.select("doc_id", "label").dropna()
    model = fit(docs, labels, per_label)

    @arrow_udf("lang string, logit double")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.place, batches)

    placed = docs.select("doc_id", place("text").alias("at")).select("doc_id", "at.lang", "at.logit").checkpoint()
    limits = thresholds_from(placed, labels, model.fitted)
    names = F.create_map(*(F.lit(v) for pair in limits.items() for v in pair))
    limit = F.coalesce(F.try_element_at(names, F.col("lang")), F.lit(limits[""]))
    odds = F.col("logit") - limit + float(np.log(THRESHOLD / (1 - THRESHOLD)))
    return placed.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
