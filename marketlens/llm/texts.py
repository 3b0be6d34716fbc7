"""Byte-level helpers that the text operators share.

They work on Arrow string arrays without making a Python object per word:
a batch of texts is one run of bytes plus the offset at which each text
starts, and words are found and hashed with numpy over the whole run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one numpy pass works on, which bounds a task's memory.
BLOCK_BYTES = 2 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes from which a word's hash is a digest.
_LONG = 128


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the ``n + 1`` text offsets.

    A null text counts as an empty one.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks_of(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes; a longer text is alone."""
    n, first = len(offsets) - 1, 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of true bytes that cross no text border."""
    if not len(member):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edge = np.empty(len(member) + 1, bool)
    edge[0], edge[-1] = member[0], member[-1]
    np.not_equal(member[1:], member[:-1], out=edge[1:-1])
    borders = np.unique(offsets[(offsets > 0) & (offsets < len(member))])
    joined = borders[member[borders - 1] & member[borders]]
    flips = np.flatnonzero(edge)
    if len(joined):
        flips = np.sort(np.concatenate([flips, joined, joined]))
    return flips[0::2], flips[1::2]


#: Bytes that belong to words: digits, letters and all of UTF-8 beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of a run of texts, ignoring A-Z case."""
    starts, ends = runs(IN_WORD[data], offsets)
    return starts, ends, word_hashes(data, starts, ends, byte_values())


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    up, down = np.full(n + 1, _STEP), np.full(n + 1, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_CACHE: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def run_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each run of bytes; ``values`` gives a number per byte.

    Prefix sums of ``value * step**position`` give every run's hash by one
    subtraction, made independent of its place by the inverse power.
    """
    if len(_CACHE.get("powers", ((),))[0]) <= len(data):
        _CACHE["powers"] = _powers(1 << len(data).bit_length())
    up, down = _CACHE["powers"]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    h = (total[ends] - total[starts]) * down[starts]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Like :func:`run_hashes`, for words of any length.

    Powers modulo 2**64 can cancel out in long words of few different letters,
    such as ``abbabaab...``, so long words get a digest of all their bytes.
    """
    found = run_hashes(data, starts, ends, values)
    for k in np.flatnonzero(ends - starts >= _LONG):
        digest = hashlib.blake2b(values[data[starts[k] : ends[k]]].tobytes(), digest_size=8).digest()
        found[k] = int.from_bytes(digest, "little")
    return found


def byte_values(lower: bool = True, seed: int = 7) -> np.ndarray:
    """A random odd 64-bit number per byte; A-Z share those of a-z if ``lower``."""
    values = np.random.default_rng(seed).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


def gather(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices that lay out rows ``codes`` of a ragged table one after another.

    ``sizes`` has the length of each table row.  Also returns the offset at
    which each laid-out row starts, and the total at the end.
    """
    heads = np.concatenate([[0], np.cumsum(sizes)])
    at = np.concatenate([[0], np.cumsum(sizes[codes])])
    return np.repeat(heads[codes] - at[:-1], sizes[codes]) + np.arange(at[-1]), at


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
