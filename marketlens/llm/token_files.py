"""Token ids in fixed-width bit-packed files.

A file is a Parquet table of blocks.  A block has the ids of whole documents,
each id in the fewest bits that hold the vocabulary, with the position of its
first id in the corpus and of each document inside the block.  The place of
every id follows by arithmetic, so any range is unpacked without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import blocks_of, byte_values, bytes_of, runs, word_hashes

#: Token ids of distinct words that a task keeps.
_KNOWN_IDS = 1 << 22
#: Ids that are packed at once; they fill whole bytes at any width.
_PACKED = 1 << 16
_BYTES = np.arange(256)
#: Words end at blanks and line ends.
_IN_WORD, _STOP = ~np.isin(_BYTES, [10, 32]), np.isin(_BYTES, [44, 46])
_LETTER = (_BYTES | 32 >= 97) & (_BYTES | 32 <= 122)

_BLOCKS = (
    "part int, block int, part_start long, width int, n_tokens long, doc_ids array<long>, sizes array<long>, packed binary"
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """``width`` bits for each id, lowest bit first, in whole bytes."""
    packed = []
    for at in range(0, len(ids), _PACKED):
        bits = np.unpackbits(ids[at : at + _PACKED].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
        packed.append(np.packbits(bits, bitorder="little").tobytes())
    return b"".join(packed)


def unpack(packed: bytes, width: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (excluded) of a packed block."""
    at = np.arange(first, last, dtype=np.int64) * width
    data = np.frombuffer(packed + bytes(8), np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(data, 8)[at >> 3].view("<u8")[:, 0]
    return ((words >> (at & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.uint32)


class WordEncoder:
    """A tokenizer whose words are encoded once each.

    The tokenizer must treat white space as a border that no token crosses.
    Where it also ends words at a full stop or comma, or ignores case, those
    variants count as one word.  Known words are kept as hashes with their ids in one array, at some 30
    bytes a word, and forgotten when there are ``_KNOWN_IDS`` ids.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        before = self.tokenizer.pre_tokenizer
        self.stops = before is not None and all(len(before.pre_tokenize_str(f"a{c}a")) == 3 for c in ".,")
        normal = self.tokenizer.normalizer
        self.values = byte_values(lower=normal is not None and normal.normalize_str("AZ") == "az")
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.starts = self.sizes = np.empty(0, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words that aren't known yet; ``words`` has the text of each hash."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        known = np.concatenate([self.words, hashes])
        order = np.argsort(known, kind="stable")
        self.words = known[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the ``n + 1`` offsets of the texts in them."""
        data, offsets = bytes_of(texts)
        borders = offsets
        if self.stops:
            borders = np.append(offsets, np.flatnonzero(_LETTER[data[:-1]] & _STOP[data[1:]]) + 1)
        starts, ends = runs(_IN_WORD[data], borders)
        codes, hashes = pd.factorize(word_hashes(data, starts, ends, self.values))
        if len(self.ids) > _KNOWN_IDS:
            self._forget()
        place = np.searchsorted(self.words, hashes)
        known = place < len(self.words)
        known[known] = self.words[place[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            new = new[np.argsort(hashes[new])]
            first = np.empty(len(hashes), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]  # of equal words the first one is written last
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(hashes[new], [raw[a:b].decode() for a, b in spans])
        rows = np.searchsorted(self.words, hashes)[codes]
        sizes = self.sizes[rows]
        at = np.append(0, np.cumsum(sizes))
        flat = self.ids[np.repeat(self.starts[rows] - at[:-1], sizes) + np.arange(at[-1])]
        return flat, at[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that words stay known."""
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode ``docs(doc_id, text)`` and write its blocks in ``doc_id`` order.

    ``tokenizer`` is the text of a tokenizer definition file.  Each document
    ends with ``end_id``; a null or empty text has only that.  Special tokens
    aren't added.  Documents are dealt out by ranges of ``doc_id``.
    """
    width = _width(tokenizer, end_id)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, block, start = _encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for low, high in blocks_of(bytes_of(texts)[1]):
                tokens, at = encoder.encode(texts.slice(low, high - low))
                closed = np.insert(tokens, at[1:], end_id)
                sizes = np.diff(at) + 1
                row = [part, block, start, width, len(closed), ids.slice(low, high - low).to_pylist(), sizes, pack(closed, width)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, _TYPES, strict=True)], names=_NAMES
                )
                block, start = block + 1, start + len(closed)

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(blocks, _BLOCKS)
        .write.parquet(path)
    )


_NAMES = [c.split()[0] for c in _BLOCKS.split(", ")]
_TYPES = [
    pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(),
]


def _width(tokenizer: str, end_id: int) -> int:
    from tokenizers import Tokenizer

    largest = max([end_id, *Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=True).values()])
    return max(1, largest.bit_length())


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(start, width, n_tokens, doc_ids, sizes, packed)`` of the written blocks.

    ``start`` counts all ids before the block.  Only one sum for each written
    part is brought together to find it.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    sums = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return blocks.join(starts, "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "width", "n_tokens", "doc_ids", "sizes", "packed"
    )


def document_tokens(blocks: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the blocks.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, width, n, doc_ids, sizes, packed = (c[row].as_py() for c in batch.columns)
                ids, at = unpack(packed, width, 0, n).astype("<u4"), np.concatenate([[0], np.cumsum(sizes)])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (doc_ids, start + at[:-1], sizes, sums)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
