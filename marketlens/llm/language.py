"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row
are bound into one vector: the first rotated twice, the second once, and the
three multiplied.  The sum over a text is its profile; the sum over the
profiles of a language's texts is that language's prototype.  A text gets the
language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

DIMENSIONS = 1024
UNDETERMINED = "und"
#: Characters of text that one pass works on.
_PIECE = 1 << 18
_ROWS = 1024


def _slices(rows: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """Parts of ``rows`` whose profiles fit in a few megabytes."""
    return (rows.slice(low, _ROWS) for low in range(0, len(rows), _ROWS))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case code of every letter's code point, and 0 for the rest."""
    table = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(c.lower()[0])
    return table


@lru_cache(maxsize=1 << 14)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def _bound(grams: np.ndarray) -> np.ndarray:
    """The vectors of packed three-letter groups, one in each row."""
    codes = np.stack([grams >> 42, (grams >> 21) & 0x1FFFFF, grams & 0x1FFFFF])
    out = np.ones((len(grams), DIMENSIONS), np.int8)
    for place, row in enumerate(codes):
        known, at = np.unique(row, return_inverse=True)
        out *= np.stack([np.roll(_letter_vector(int(c)), 2 - place) for c in known])[at]
    return out.astype(np.float32)


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts between two blanks on each side, or overlapping parts of long ones, in groups of bounded size."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        padded = f"  {text or ''}  "
        for at in range(0, len(padded) - 2, _PIECE):
            part = padded[at : at + _PIECE + 2]
            if size + len(part) > _PIECE and rows:
                yield rows, parts
                rows, parts, size = [], [], 0
            rows, parts, size = [*rows, row], [*parts, part], size + len(part)
    if rows:
        yield rows, parts


def profiles(texts: list[str | None]) -> np.ndarray:
    """The profile of each text; zeros for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for rows, parts in _pieces(texts):
        codes = _letters()[np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        grams = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
        kept = (grams != 0) & (owner[:-2] == owner[2:])  # no group of letters spans two parts
        owner = owner[:-2]
        coded = pa.array(grams[kept]).dictionary_encode()
        at, known = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        if not len(known):
            continue
        owner = owner[kept]
        for first in range(0, len(known), _ROWS):  # bounds the memory that rare scripts need
            vectors = _bound(known[first : first + _ROWS])
            here = (at >= first) & (at < first + _ROWS) if len(known) > _ROWS else slice(None)
            for low in range(0, len(parts), _ROWS):
                high = min(len(parts), low + _ROWS)
                own, gram = owner[here], at[here] - first
                a, b = np.searchsorted(own, (low, high))
                cells = (own[a:b] - low) * len(vectors) + gram[a:b]
                counts = np.bincount(cells, minlength=(high - low) * len(vectors)).astype(np.float32)
                sums = counts.reshape(high - low, -1) @ vectors
                np.add.at(out, np.asarray(rows[low:high]), sums)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and cosine of each text; the cosine is cut at 0."""
        found = profiles(texts)
        lettered = found.any(axis=1)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosines = _unit(found) @ self.prototypes.T
        best = cosines.argmax(axis=1)
        scores = np.where(lettered, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
        return [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, lettered, strict=True)], scores


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Prototypes from every row of ``docs(text, lang)`` with both values set.

    Each task sums the profiles of its own rows by language, so that one
    vector for each language and task is shuffled, whatever the text volume.
    The number of languages must be small; their vectors go to the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in (part for whole in batches for part in _slices(whole)):
            found = _unit(profiles(batch.column("text").to_pylist()))
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()
            for k, name in enumerate(langs.dictionary.to_pylist()):
                total[name] = total.get(name, 0) + found[codes == k].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))],
            ["lang", "profile"],
        )

    known = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    added = (
        known.mapInArrow(sums, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("cells"))
        .select("lang", "cells.value")
        .orderBy("lang")
        .collect()
    )
    vectors = np.array([r.value for r in added]).reshape(-1, DIMENSIONS)
    return LanguageModel(tuple(r.lang for r in added), _unit(vectors).astype(np.float32))


def language_of(text: Column | str, model: LanguageModel) -> Column:
    """``struct(lang_pred, score)`` for a text column.

    The language is ``und`` with score 0 if the text is null or has no
    letter.  Texts of any length are read whole.
    """

    @arrow_udf("lang_pred string, score double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.predict(part.to_pylist()) for part in _slices(texts)]
            names, scores = [n for part, _ in found for n in part], [s for _, part in found for s in part.tolist()]
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

    return of(text)
