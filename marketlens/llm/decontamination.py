"""Benchmark passages in training text, found with a suffix automaton.

The word sequences of all benchmark items form one generalised suffix
automaton.  Training text is streamed through it; the automaton keeps the
length of the longest benchmark passage that ends at each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.texts import blocks_of, bytes_of, runs, words_of

WINDOW = 10
#: Most benchmark text, in bytes, that is indexed in memory.
MAX_ITEM_BYTES = 16 << 20


@dataclass
class PassageIndex:
    """The suffix automaton of all items' words.

    ``next``, ``link`` and ``length`` are its transitions, suffix links and
    longest lengths.  ``windows`` gives for a state the items whose windows of
    ``window`` words end there; ``short`` gives items of fewer words.
    """

    window: int
    vocabulary: np.ndarray
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    windows: dict[int, set[int]] = field(default_factory=dict)
    short: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    shortest: int = WINDOW

    def _clone(self, state: int, word: int, length: int) -> int:
        """Split off the part of a state that is reached with ``length`` words."""
        old = self.next[state][word]
        self.next.append(dict(self.next[old]))
        self.link.append(self.link[old])
        self.length.append(length)
        self.link[old] = new = len(self.next) - 1
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:  # an earlier item has this passage
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                return known
            return self._clone(last, word, self.length[last] + 1)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new, state = len(self.next) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            fits = self.length[known] == self.length[state] + 1
            self.link[new] = known if fits else self._clone(state, word, self.length[state] + 1)
        return new

    def walk(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """State and length of the longest indexed passage that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def ending(self, state: int, length: int) -> Iterator[tuple[int, set[int]]]:
        """Window length and items of every window that ends a matched passage."""
        while state > 0:
            if length >= self.window > self.length[self.link[state]]:
                yield self.window, self.windows[state]
            for n, item in self.short.get(state, ()):
                if n <= length:
                    yield n, {item}
            state = self.link[state]
            length = self.length[state] if state >= 0 else 0


def index_items(items: list[str | None], window: int = WINDOW) -> PassageIndex:
    """The automaton of the items' words; items without words are left out."""
    data, offsets = bytes_of(pa.array(items, pa.large_string()))
    starts, _, hashes = words_of(data, offsets)
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    index = PassageIndex(window, vocabulary)
    bounds = np.searchsorted(starts, offsets)
    sequences = [codes[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)]
    for words in sequences:
        last = 0
        for word in words:
            last = index._extend(last, word)
    pairs = {a * len(vocabulary) + b for w in sequences for a, b in zip(w, w[1:], strict=False)}
    index.pairs = np.array(sorted(pairs), np.int64)
    index.shortest = min([window, *(len(w) for w in sequences if w)])
    for item, words in enumerate(sequences):
        for state, length in index.walk(words):
            if length >= window:
                while index.length[index.link[state]] >= window:
                    state = index.link[state]
                index.windows.setdefault(state, set()).add(item)
        if 0 < len(words) < window:
            while index.length[index.link[state]] >= len(words):
                state = index.link[state]
            index.short.setdefault(state, []).append((len(words), item))
    return index


def _stretches(codes: np.ndarray, owner: np.ndarray, index: PassageIndex) -> Iterator[tuple[int, int]]:
    """Ranges of words in which each neighbouring pair also stands in an item.

    No passage reaches beyond them, so only they pass through the automaton.
    """
    if not len(codes):
        return
    pair = codes[:-1] * len(index.vocabulary) + codes[1:]
    at = np.minimum(np.searchsorted(index.pairs, pair), max(0, len(index.pairs) - 1))
    joined = (owner[1:] == owner[:-1]) & (codes[:-1] >= 0) & (codes[1:] >= 0)
    joined &= (index.pairs[at] == pair) if len(index.pairs) else False
    breaks = np.flatnonzero(~joined) + 1
    firsts, lasts = np.r_[0, breaks], np.r_[breaks, len(codes)]
    long = (lasts - firsts >= index.shortest) & (codes[firsts] >= 0)
    yield from zip(firsts[long].tolist(), lasts[long].tolist(), strict=True)


@dataclass
class Hits:
    """What was found in one text: word counts, items and the hit byte spans."""

    n_words: int = 0
    n_hit: int = 0
    items: set[int] = field(default_factory=set)
    spans: list[tuple[int, int]] = field(default_factory=list)


def find_passages(texts: pa.Array, index: PassageIndex) -> list[Hits]:
    """Hits of all item windows in each text; ``spans`` are ordered and disjoint."""
    data, offsets = bytes_of(texts)
    found = [Hits() for _ in range(len(texts))]
    for low, high in blocks_of(offsets):
        borders = offsets[low : high + 1] - offsets[low]
        starts, ends, hashes = words_of(data[offsets[low] : offsets[high]], borders)
        bounds = np.searchsorted(starts, borders)
        for k, n in enumerate(np.diff(bounds).tolist(), low):
            found[k].n_words = n
        if not len(index.vocabulary) or not len(starts):
            continue
        owner = np.repeat(np.arange(low, high), np.diff(bounds))
        codes = np.minimum(np.searchsorted(index.vocabulary, hashes), len(index.vocabulary) - 1)
        codes[index.vocabulary[codes] != hashes] = -1
        hit = np.zeros(len(codes), bool)
        for a, b in _stretches(codes, owner, index):
            for at, (state, length) in enumerate(index.walk(codes[a:b].tolist()), a + 1):
                if length >= index.shortest:
                    for n, items in index.ending(state, length):
                        hit[at - n : at] = True
                        found[owner[a]].items |= items
        for a, b in zip(*runs(hit, bounds), strict=True):
            text = found[owner[a]]
            begin = borders[owner[a] - low]
            text.n_hit += int(b - a)
            text.spans.append((int(starts[a] - begin), int(ends[b - 1] - begin)))
    return found


def load_items(benchmark: DataFrame) -> tuple[list[str | None], list[str | None]]:
    """Ids (as text) and texts of the benchmark, whose size is checked first."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_ITEM_BYTES:
        raise ValueError(f"{size} bytes of benchmark text; one index holds {MAX_ITEM_BYTES}: pass it in parts")
    rows = benchmark.select(F.col("item_id").cast("string"), "text").collect()
    return [r[0] for r in rows], [r[1] for r in rows]


def passages_of(text: Column | str, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """``struct(n_words, n_hit, items, spans)`` of benchmark passages in a text.

    A window is ``window`` consecutive words of an item; an item of fewer
    words is one window.  ``n_hit`` counts the words inside any occurrence,
    ``items`` has the ids of the items whose windows occur, sorted as text,
    and ``spans`` the hit byte ranges.  A null or empty text has no words, and
    an empty benchmark hits nothing.
    """
    ids, items = load_items(benchmark)
    index = index_items(items, window)

    @arrow_udf("n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for texts in batches:
            hits = find_passages(texts, index)
            names = [sorted({ids[k] for k in h.items} - {None}) for h in hits]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([h.n_words for h in hits], pa.int64()),
                    pa.array([h.n_hit for h in hits], pa.int64()),
                    pa.array(names, pa.list_(pa.string())),
                    pa.array([[{"start": a, "end": b} for a, b in h.spans] for h in hits], pa.list_(span)),
                ],
                ["n_words", "n_hit", "items", "spans"],
            )

    return of(text)


def decontaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = 0.8
) -> DataFrame:
    """``docs`` without benchmark passages.

    Hit spans are cut out of ``text``.  A document whose words are hit for
    more than ``max_coverage`` is a copy of benchmark items and goes whole.
    All other rows and columns, null texts included, stay as they are.
    """
    ids, items = load_items(benchmark)
    index = index_items(items, window)

    @arrow_udf("text string, dropped boolean")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            kept, dropped = texts.to_pylist(), []
            for k, h in enumerate(find_passages(texts, index)):
                dropped.append(h.n_hit > max_coverage * h.n_words)
                if h.spans:
                    raw = kept[k].encode()
                    ends = [0, *(b for _, b in h.spans)]
                    starts = [*(a for a, _ in h.spans), len(raw)]
                    kept[k] = b"".join(raw[a:b] for a, b in zip(ends, starts, strict=True)).decode()
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.string()), pa.array(dropped, pa.bool_())], ["text", "dropped"]
            )

    cut = cut.asNondeterministic()  # keeps Spark from running it for the filter and again for the text
    made = f"_cut_{uuid4().hex}"
    columns = [F.col(f"{made}.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return docs.withColumn(made, cut("text")).filter(~F.col(f"{made}.dropped")).select(columns)
