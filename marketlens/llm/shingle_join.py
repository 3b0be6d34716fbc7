"""Groups of documents whose sets of word shingles overlap almost whole.

Sets are cut into parts by the shingles' hashes, so many that two similar sets
have an equal part.  Documents joined by equal parts form small families, and
only inside a family are overlaps counted: from the shingles' lists of
documents, short lists are merged and long ones probed.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import blocks_of, byte_values, bytes_of, lists, runs, word_hashes
from marketlens.operators.components import connected_components

#: Sizes up to which sets are cut alike grow by this factor.
_GROWTH = 4 / 3
#: Weight of the longest list's length in the number of lists that are probed.
_PROBE = 0.01
#: Shingles of a family that one task compares at once.
SHARD_SHINGLES = 1 << 22

_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: the first one's place, all distinct shingle hashes, and each text's offsets.

    Hashes of one text are in rising order.  A-Z count as a-z, words end at
    ASCII white space, and a text with fewer than ``words`` is one shingle.
    """
    data, offsets = bytes_of(texts)
    for low, high in blocks_of(offsets):
        at = offsets[low : high + 1] - offsets[low]
        block = data[offsets[low] : offsets[high]]
        starts, ends = runs(_IN_WORD[block], at)
        hashes = np.append(word_hashes(block, starts, ends, byte_values()), np.zeros(words, np.uint64))
        heads = np.searchsorted(starts, at)
        count = np.diff(heads)
        shingles = np.where(count < words, np.minimum(count, 1), count - words + 1)
        owner = np.repeat(np.arange(high - low), shingles)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + heads[owner]
        joined = np.zeros(len(owner), np.uint64)
        for k in range(words):
            word = np.where(k < count[owner], hashes[place + k], np.uint64(0))
            joined = _mixed(joined + word + np.uint64(k))
        order = np.lexsort((joined, owner))
        joined, owner = joined[order], owner[order]
        first = np.ones(len(owner), bool)
        first[1:] = (joined[1:] != joined[:-1]) | (owner[1:] != owner[:-1])
        yield low, joined[first], np.searchsorted(owner[first], np.arange(high - low + 1))


def part_keys(hashes: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Keys of a set of ``size`` rising hashes; two similar different sets share one.

    Sets of similar sizes are cut into equally many parts: as many as the
    hashes in which they can differ, and some to spare, so that not all equal
    parts are empty.  A set near the upper size is also cut like larger ones.
    """
    level = max(0, math.ceil(math.log(size, _GROWTH)) - 1)
    while int(_GROWTH**level) < size:
        level += 1
    found = []
    for n in (level, level + 1):
        most = int(_GROWTH**n)
        if n > level and 100 * size < percent * (int(_GROWTH**level) + 1):
            break
        differing = 2 * most * (100 - percent) // (100 + percent)
        if not differing:
            continue  # only equal sets are similar
        spare = 3 + differing // 100
        parts = differing + 1 + spare
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        keys = np.add.reduceat(hashes, starts) + _mixed(part[starts] + np.uint64(n << 32))
        found.append(keys)
        if parts - len(starts) > spare:
            found.append(_mixed(np.array([~n & 0xFFFFFFFFFFFFFFFF], np.uint64)))
    return _mixed(np.concatenate([np.empty(0, np.uint64), *found]))


def _marked(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's number of shingles, digest of the set, part keys, and documents near it.

    A key that several documents of a block share is listed only for the
    first; the others name that document in ``near``.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for low, hashes, at in shingle_sets(batch.column("text"), words):
                own, sizes = ids[low : low + len(at) - 1], np.diff(at)
                sets = [hashes[a:b] for a, b in zip(at, at[1:], strict=False)]
                keys = [part_keys(s, len(s), percent) if len(s) else s for s in sets]
                flat, owner = np.concatenate(keys), np.repeat(np.arange(len(own)), list(map(len, keys)))
                _, first, code = np.unique(flat, return_index=True, return_inverse=True)
                kept = np.sort(first)
                pairs = np.unique(np.stack([owner, owner[first[code]]], axis=1), axis=0)
                pairs = pairs[pairs[:, 0] != pairs[:, 1]]
                row_starts = np.arange(len(own) + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own),
                        pa.array(sizes, pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        lists(flat[kept].view(np.int64), np.searchsorted(owner[kept], row_starts), pa.int64()),
                        lists(own[pairs[:, 1]], np.searchsorted(pairs[:, 0], row_starts), pa.int64()),
                    ],
                    ["doc_id", "n_shingles", "digest", "keys", "near"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        mark, "doc_id long, n_shingles long, digest binary, keys array<long>, near array<long>"
    )


class ShingleLists:
    """For every shingle of some sets, the list of sets that have it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        #: All lists in a row; a set's entry in a list is ``list * len(sets) + set``.
        self.entries = np.sort(codes * len(sets) + owner)
        self.lengths = np.bincount(codes)
        self.starts = np.append(0, np.cumsum(self.lengths))
        #: How common the shingles of each set are on average.
        self.common = np.bincount(owner, self.lengths[codes], len(sets)) / np.maximum(self.sizes, 1)

    def similar(self, hashes: np.ndarray, percent: int) -> np.ndarray:
        """The sets whose intersection with ``hashes`` is ``percent`` of the union or more."""
        size, n = len(hashes), len(self.sizes)
        at = np.minimum(np.searchsorted(self.shingles, hashes), len(self.shingles) - 1)
        known = at[self.shingles[at] == hashes]
        least = -(-percent * size // 100)  # shingles that any similar set has in common
        if len(known) < least:
            return np.empty(0, np.int64)
        known = known[np.argsort(self.lengths[known], kind="stable")]
        longest = self.lengths[known[-1]]
        probed = min(least - 1, int(least / (_PROBE * math.log2(longest + 1) + 1)))
        short, long = known[: len(known) - probed], known[len(known) - probed :]
        merged = heapq.merge(*((self.entries[self.starts[k] : self.starts[k + 1]] - k * n).tolist() for k in short.tolist()))
        counts = [(s, sum(1 for _ in same)) for s, same in groupby(merged)]
        found, count = np.array([c for c in counts if c[1] + probed >= least], np.int64).reshape(-1, 2).T
        for k in range(0, len(found), 1 << 10):  # bounds what is probed at once
            part = slice(k, k + (1 << 10))
            wanted = long[:, None] * n + found[part]
            place = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            count[part] += (self.entries[place] == wanted).sum(axis=0)
        return found[100 * count >= percent * (size + self.sizes[found] - count)]


def family_links(sets: list[np.ndarray], percent: int) -> tuple[list[tuple[int, int]], int]:
    """Links that connect all similar sets, and the set with the most common shingles.

    Sets already connected with that one needn't be searched for: every link
    they have to others is found from the other end.
    """
    index, label, links = ShingleLists(sets), np.arange(len(sets)), []
    order = np.argsort(-index.common, kind="stable").tolist()
    hub = order[0]
    for k in order:
        if k == hub or label[k] != label[hub]:
            for other in index.similar(sets[k], percent).tolist():
                if label[other] != label[k]:
                    links.append((k, other))
                    label[label == label[other]] = label[k]
    return links, hub


def _searched(shards: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar sets of each shard of a family.

    ``shards`` is ``(family, shard, asked, doc_id, hashes)``.  With rows that
    are ``asked``, those are searched among the others; without, all are
    compared, and the shard's most common set is linked with itself.
    """

    def links(rows: list[tuple[bool, int, np.ndarray]]) -> Iterator[tuple[int, int]]:
        asked, known = ([(d, h) for a, d, h in rows if a == wanted] for wanted in (True, False))
        if not asked:
            found, hub = family_links([h for _, h in known], percent)
            yield from ((known[a][0], known[b][0]) for a, b in [*found, (hub, hub)])
        elif known:
            index = ShingleLists([h for _, h in known])
            yield from ((d, known[k][0]) for d, h in asked for k in index.similar(h, percent).tolist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, group in groupby(rows, key=lambda r: r[:2]):
            found = list(links([(asked, doc, np.frombuffer(h, np.uint64)) for _, _, asked, doc, h in group]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    columns = ["family", "shard", "asked", "doc_id", "hashes"]
    dealt = shards.select(*columns).repartition("family", "shard").sortWithinPartitions("family", "shard")
    return dealt.mapInArrow(search, "a long, b long")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with ``hashes``, the distinct shingles, in place of ``text``."""
    kept = [f for f in docs.schema if f.name != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.drop_columns(["text"])
            for low, hashes, at in shingle_sets(batch.column("text"), words):
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)], pa.binary())
                yield pa.RecordBatch.from_arrays([*others.slice(low, len(sets)).columns, sets], [*others.schema.names, "hashes"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return docs.select(*(f.name for f in kept), "text").mapInArrow(cut, f"{schema}, hashes binary")


def _across_shards(sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Further links between sets that lie in different shards of a large family.

    The most common set of each shard is searched for in all, which connects
    most sets.  Then so are all sets outside the family's largest group.
    """

    def search(asked: DataFrame) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
        copies = asked.select("family", everywhere, F.lit(True).alias("asked"), "doc_id", "hashes")
        return _searched(copies.union(sets.select("family", "shard", F.lit(False), "doc_id", "hashes")), percent)

    hubs = links.filter("a = b").select(F.col("a").alias("doc_id")).distinct()
    links = links.union(search(sets.join(hubs, "doc_id", "left_semi"))).checkpoint()
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    named = sets.select("family", "doc_id").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = (
        named.groupBy("family", "component").count()
        .groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("component"))
    )
    outside = named.join(largest, ["family", "component"], "left_anti").select("doc_id")
    return links.union(search(sets.join(outside, "doc_id", "left_semi"))).checkpoint()


def similar_documents(
    docs: DataFrame, words: int = 3, percent: int = 90, shard_shingles: int = SHARD_SHINGLES
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Documents are linked if the distinct shingles of ``words`` words that both
    have are at least ``percent`` hundredths of those that either has.
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included.  A text of fewer words is one shingle; a null
    text or one without words has none and is linked with nothing.  ``doc_id``
    is unique, but for rows that are repeated whole; rows without one are left
    out.  An empty table gives an empty result.

    Equal sets are compared once.  A family too large for one task is dealt
    out to shards of about ``shard_shingles`` shingles.  Only its sets outside
    the largest group are then sent to every shard.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    marked = _marked(docs, words, percent).checkpoint()
    keys = marked.select("doc_id", F.explode("keys").alias("key"))
    # Read in order, so that a key which very many documents have is never held whole.
    first = F.first("doc_id").over(Window.partitionBy("key").orderBy("doc_id"))
    near = keys.select(first.alias("a"), F.col("doc_id").alias("b")).filter("a <> b")
    near = near.union(marked.select(F.explode("near"), "doc_id")).distinct()
    families = connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    firsts = (
        marked.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    members = firsts.withColumnRenamed("first_id", "doc_id").join(families, "doc_id")
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("total"))
    shards = F.ceil(F.col("total") / shard_shingles).cast("int")
    wanted = (
        members.join(sizes.filter("members > 1").select("family", shards.alias("shards")), "family")
        .select("doc_id", "family", "shards", F.pmod(F.xxhash64("doc_id"), "shards").cast("int").alias("shard"))
        .distinct()
        .checkpoint()
    )
    compared = _sets(docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id"), words)
    if wanted.filter("shards > 1").isEmpty():
        links = _searched(compared.withColumn("asked", F.lit(False)), percent)
    else:
        compared = compared.checkpoint()
        links = _searched(compared.withColumn("asked", F.lit(False)), percent).checkpoint()
        large = compared.filter("shards > 1")
        links = links.union(_across_shards(large, links.join(large.select(F.col("doc_id").alias("a")).distinct(), "a", "left_semi"), percent))
    groups = connected_components(links).withColumnRenamed("node", "first_id")
    # Only sets that several documents have, or that are linked, need a name.
    named = firsts.join(groups, "first_id", "left").filter("copies > 1 or component is not null")
    named = named.select("digest", F.coalesce("component", "first_id").alias("component_id"))
    return marked.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
