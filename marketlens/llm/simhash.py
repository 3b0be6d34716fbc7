"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.operators.components import connected_components

BITS = 64
#: Distinct fingerprints of one block that are compared pair by pair.
PAIRWISE = 64
_CHUNK = 1 << 16


def _fingerprint(text: str | None, words: int, seed: int) -> int:
    tokens = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = list(map(b" ".join, zip(*(tokens[k:] for k in range(words)), strict=False)))
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(shingles), _CHUNK):
        h = np.array([digest(s, seed) for s in shingles[at : at + _CHUNK]], ">u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, words: int = 3, seed: int = 42) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    A-Z are lower-cased, words are split at ASCII white space, and repeated
    shingles count each time.  A text with fewer than ``words`` words is one
    shingle; a null text or one without words gets 0.
    """

    @arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_fingerprint(t.as_py(), words, seed) for t in texts], pa.int64())

    return of(text)


def _blocks(prints: DataFrame, distance: int) -> DataFrame:
    """``(fp, slot, key)``: the bits that two prints within ``distance`` share.

    The fingerprint is cut into ``distance + 2`` parts.  Differing bits spoil
    at most ``distance`` of them, so close prints agree on some two parts.
    """
    parts = distance + 2
    cuts = [BITS * k // parts for k in range(parts + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:], strict=False)]
    signed = lambda m: m - (1 << BITS) if m >> (BITS - 1) else m
    keys = [
        F.struct(F.lit(k).alias("slot"), F.col("fp").bitwiseAND(F.lit(signed(x | y))).alias("key"))
        for k, (x, y) in enumerate(combinations(masks, 2))
    ]
    return prints.select("fp", F.inline(F.array(*keys)))


def _neighbour_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links within ``distance`` (at most 2) in crowded blocks, without pairs.

    Two prints differ in at most two bits exactly if flipping at most one bit
    in each gives the same value.  Each print is listed under its 65 such
    values; one value has at most 65 prints, which are linked to the smallest.
    """
    bits = F.array(F.lit(0), *[F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(BITS)])
    near = prints.select("fp", F.explode(bits).alias("bit")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("bit")).alias("value")
    )
    groups = near.groupBy("value").agg(F.collect_set("fp").alias("fps")).filter(F.size("fps") > 1)
    pairs = groups.select(F.col("value"), F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
    if distance == 2:
        return pairs.select("a", "b")
    # Members of one value are up to two bits apart: for less, compare them.
    pairs = groups.select(F.explode("fps").alias("a"), "fps").select("a", F.explode("fps").alias("b"))
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def close_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that join all distinct prints ``fp`` within ``distance``.

    Prints that share a block are joined and their Hamming distance checked.
    Where more than ``PAIRWISE`` prints share one block, as in a large family
    of near copies, a bit-flip listing finds the same components in a number
    of rows that grows only with the prints.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    blocks = _blocks(prints, distance)
    sizes = blocks.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint()
    few = blocks.join(sizes.filter(F.col("n") <= PAIRWISE), ["slot", "key"])
    a = few.select("slot", "key", F.col("fp").alias("a"))
    b = few.select("slot", "key", F.col("fp").alias("b"))
    pairs = (
        a.join(b, ["slot", "key"])
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
    )
    many = blocks.join(sizes.filter(F.col("n") > PAIRWISE), ["slot", "key"]).select("fp").distinct()
    return pairs.union(_neighbour_links(many, distance)).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document itself included.  All documents without words share
    fingerprint zero.  Exact copies count once until the last join, so a text
    that a third of all documents repeat is one fingerprint.  An empty table
    gives an empty result.  ``fingerprint`` is in 16 hexadecimal digits.
    """
    # Written to the shared folder: the texts are read once, whatever follows.
    marked = docs.select("doc_id", fingerprint("text", words, seed).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(close_links(prints.select("fp"), distance))
    named = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.select("fp", "component").join(first, "component").select("fp", "component_id").checkpoint()
    return marked.join(ids, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, words: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """``docs`` with the document of smallest ``doc_id`` of each near-duplicate group.

    Rows that repeat a kept row's ``doc_id`` and text go as well.  A document
    without ``doc_id`` stays only if its group has no document with one.
    """
    groups, key = near_duplicates(docs, words, distance, seed), f"_kept_{uuid4().hex}"
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(key))
    first = docs.join(kept.distinct(), docs["doc_id"].eqNullSafe(F.col(key)), "left_semi")
    return first.dropDuplicates(["doc_id", "text"])
