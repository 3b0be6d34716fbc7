"""Passages that an earlier document already has, found with a run-length index.

Two equal strings of ``length`` bytes have the same smallest hash among their
short substrings, their anchor.  Documents are cut into overlapping stretches
of equal anchor.  Hashes are compared first: a stretch that an earlier document
has as a whole goes, and needs no further look.  Of different stretches with
one anchor, the first of each kind are shuffled by it, so equal strings meet in
one task.  There they form a run-length Burrows-Wheeler index, and their
matching statistics tell which strings an earlier document has.  An anchor with
very many kinds would crowd one task: their strings are dealt one by one, by
hash, and joined with the first document that has each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlens.llm.run_index import RunIndex
from marketlens.llm.texts import blocks_of, byte_values, bytes_of, lists, run_hashes

LENGTH = 50
#: Stretches that one index holds, up to one anchor more.
_INDEXED = 8_000
#: Different stretches of one anchor that meet in one task; with more, their strings are dealt one by one.
_CROWDED = 8_000
#: What is to be done with a stretch.
_COPY, _COMPARED, _CROWDED_ONE = range(3)
#: Bytes of text that are cut up at a time; each needs about 100 bytes of memory.
_CUT_BYTES = 1 << 18


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchor, start and end of every stretch of a run of texts.

    Each string of ``length`` bytes inside a text lies in exactly one stretch
    of its anchor.  A stretch is shorter than two strings.
    """
    part = max(1, length * 2 // 5)
    count = len(data) - length + 1
    if count < 1:
        return (np.empty(0, np.int64),) * 3
    at = np.arange(len(data) - part + 1)
    least = run_hashes(data, at, at + part, byte_values(lower=False))
    width, wanted = 1, length - part + 1
    while width < wanted:  # the minimum over ever more neighbours
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(count + 1, np.int8)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    final = inside.copy()
    final[:-1] &= ~inside[1:] | (least[1:] != least[:-1])
    firsts, lasts = np.flatnonzero(new), np.flatnonzero(final)
    # Periodic text keeps its anchor for long: cut it.
    cuts = (lasts - firsts) // wanted + 1
    turn = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts = np.repeat(firsts, cuts) + turn * wanted
    ends = np.minimum(starts + wanted - 1, np.repeat(lasts, cuts)) + length
    return (least[starts] & np.uint64(0x7FFFFFFF)).astype(np.int32), starts, ends


def _blocks(batch: pa.RecordBatch, length: int, size: int = _CUT_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """Bytes, and anchor, hash, row, text start, start and end of the stretches of a few rows."""
    data, offsets = bytes_of(batch["text"])
    for low, high in blocks_of(offsets, size):
        borders = offsets[low : high + 1] - offsets[low]
        block = data[offsets[low] : offsets[high]]
        anchors, starts, ends = stretches(block, borders, length)
        hashes = run_hashes(block, starts, ends, byte_values(lower=False))
        owner = np.searchsorted(borders, starts, "right") - 1
        yield block, anchors, hashes, owner + low, borders[owner], starts, ends


def _list_stretches(length: int, parts: int):
    """Anchors, hashes and documents of stretches, in one row for each part of all anchors."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for _, anchors, hashes, owner, *_ in _blocks(batch, length, 2 * _CUT_BYTES):
                part = anchors % parts
                order = np.argsort(part, kind="stable")
                at = np.searchsorted(part[order], np.arange(parts + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(parts), pa.int32()),
                        lists(anchors[order], at, pa.int32()),
                        lists(hashes[order].view(np.int64), at, pa.int64()),
                        lists(ids[owner[order]], at, pa.int64()),
                    ],
                    ["part", "anchors", "hashes", "ids"],
                )

    return listed


def _flat(batches: Iterator[pa.RecordBatch], columns: list[str]) -> list[np.ndarray]:
    """The values of list columns, each in one row."""
    rows = [[b[c].flatten().to_numpy() for c in columns] for b in batches]
    return [np.concatenate(c) for c in zip(*rows, strict=True)] if rows else [np.empty(0, np.int64)] * len(columns)


def _share(most: int, parts: int):
    """What is to be done with the stretches that other documents share.

    A stretch is named by its hash, whose last two bits say what it is: a copy
    of one in an earlier document (``_COPY``), or the first of its kind, to be
    compared with others of its anchor (``_COMPARED``; ``_CROWDED_ONE`` if
    there are more than ``most`` of them).  There is one row for each part of
    all documents.
    """

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, hashes, ids = _flat(batches, ["anchors", "hashes", "ids"])
        if not len(ids):
            return
        order = np.lexsort((ids, hashes, anchors))
        anchors, hashes, ids = anchors[order], hashes[order], ids[order]
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (hashes[1:] != hashes[:-1]))
        kinds = np.flatnonzero(new)  # equal stretches
        first, kind = ids[kinds], np.cumsum(new) - 1
        heads = np.flatnonzero(np.append(True, anchors[kinds][1:] != anchors[kinds][:-1]))
        sizes = np.diff(np.append(heads, len(kinds)))
        several = np.minimum.reduceat(first, heads) < np.maximum.reduceat(first, heads)
        todo = np.where(sizes > most, _CROWDED_ONE, _COMPARED)
        copy = ids > first[kind]
        kept = copy | np.repeat(several, sizes)[kind]
        kept[1:] &= new[1:] | (ids[1:] != ids[:-1])
        codes = (hashes & ~3 | np.where(copy, _COPY, np.repeat(todo, sizes)[kind]))[kept]
        ids = ids[kept]
        part = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts
        order = np.argsort(part, kind="stable")
        found, at = np.unique(part[order], return_index=True)
        at = np.append(at, len(ids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), lists(ids[order], at, pa.int64()), lists(codes[order], at, pa.int64())],
            ["part", "ids", "codes"],
        )

    return share


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes of each document of some parts."""
    ids, codes = _flat(batches, ["ids", "codes"])
    order = np.argsort(ids, kind="stable")
    known, at = np.unique(ids[order], return_index=True)
    yield pa.RecordBatch.from_arrays(
        [pa.array(known, pa.int64()), lists(codes[order], np.append(at, len(ids)), pa.int64())], ["doc_id", "codes"]
    )


def _coded(batch: pa.RecordBatch, length: int, wanted: list[int]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, tuple[np.ndarray, ...]]]:
    """Blocks of the rows that have one of the ``wanted`` codes, and the code of each stretch (-1: none)."""
    shared = batch["shared"].fill_null([])
    row = np.repeat(np.arange(len(shared)), pc.list_value_length(shared).to_numpy())
    codes = shared.flatten().to_numpy()
    kept = np.isin(codes & 3, wanted)
    if not kept.any():
        return
    some, row = np.unique(row[kept], return_inverse=True)
    batch, codes = batch.select(["doc_id", "print", "text"]).take(pa.array(some)), codes[kept]
    name = lambda row, hashes: (hashes >> 2) + row * 0x1E3779B97F4A7C15  # tells rows apart
    names = name(row, codes)
    order = np.argsort(names)
    names, codes = names[order], codes[order] & 3
    for block in _blocks(batch, length):
        own = name(block[3], block[2].view(np.int64))
        at = np.minimum(np.searchsorted(names, own), len(names) - 1)
        yield batch, np.where(names[at] == own, codes[at], -1), block


def _cut_up(length: int):
    """Stretches to be compared, and the spans that copies cover.

    Such a span has no ``stretch`` and, to be dealt out evenly, a negative anchor.
    """
    names = ["anchor", "doc_id", "print", "at", "end", "stretch"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, codes, (block, anchors, _, owner, text_start, starts, ends) in _coded(whole, length, [_COPY, _COMPARED]):
                copy = np.pad(codes == _COPY, (1, 1))
                same = np.pad(owner[1:] == owner[:-1], (1, 1))  # as the stretch before
                first = np.flatnonzero(copy[1:-1] & ~(copy[:-2] & same[:-1]))
                last = np.flatnonzero(copy[1:-1] & ~(copy[2:] & same[1:]))
                rows = pa.array(owner[first])
                ids = batch["doc_id"].take(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((-1 - (ids.to_numpy() & 0x3FFFFFFF)).astype(np.int32)),
                        ids,
                        batch["print"].take(rows),
                        pa.array((starts[first] - text_start[first]).astype(np.int32)),
                        pa.array((ends[last] - text_start[last]).astype(np.int32)),
                        pa.nulls(len(first), pa.binary()),
                    ],
                    names,
                )
                kept = np.flatnonzero(codes == _COMPARED)
                for a in range(0, len(kept), _INDEXED):
                    some = kept[a : a + _INDEXED]
                    s, e, rows = starts[some], ends[some], pa.array(owner[some])
                    heads = np.concatenate([[0], np.cumsum(e - s)])
                    flat = block[np.repeat(s - heads[:-1], e - s) + np.arange(heads[-1])]
                    buffers = [None, pa.py_buffer(heads.astype(np.int32)), pa.py_buffer(flat)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(anchors[some]),
                            batch["doc_id"].take(rows),
                            batch["print"].take(rows),
                            pa.array((s - text_start[some]).astype(np.int32)),
                            pa.array((e - text_start[some]).astype(np.int32)),
                            pa.Array.from_buffers(pa.binary(), len(some), buffers),
                        ],
                        names,
                    )

    return cut


def _single_strings(length: int):
    """Two hashes and the place of every string whose anchor is crowded."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, codes, (block, _, _, owner, text_start, starts, ends) in _coded(whole, length, [_CROWDED_ONE]):
                crowded = np.flatnonzero(codes == _CROWDED_ONE)
                for a in range(0, len(crowded), _INDEXED):
                    kept = crowded[a : a + _INDEXED]
                    counts = ends[kept] - starts[kept] - length + 1
                    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    at, rows = np.repeat(starts[kept], counts) + turn, pa.array(np.repeat(owner[kept], counts))
                    hashes = [run_hashes(block, at, at + length, byte_values(lower=False, seed=k)) for k in (7, 8)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(pa.array(h.view(np.int64)) for h in hashes),
                            batch["doc_id"].take(rows),
                            batch["print"].take(rows),
                            pa.array((at - np.repeat(text_start[kept], counts)).astype(np.int32)),
                        ],
                        ["hash", "other_hash", "doc_id", "print", "start"],
                    )

    return single


def _letters(texts: pa.Array) -> np.ndarray:
    """One text in each row as byte + 1, and 0 after its end."""
    sizes = pc.binary_length(texts).to_numpy()
    out = np.zeros((len(texts), sizes.max()), np.int16)
    data, _ = bytes_of(texts.cast(pa.large_binary()).view(pa.large_string()))
    out[np.arange(out.shape[1]) < sizes[:, None]] = data.astype(np.int16) + 1
    return out


def _earlier(rows: pa.Table, length: int) -> pa.RecordBatch | None:
    """Spans of the stretches' strings that a smaller ``doc_id`` has too."""
    anchors, ids = rows["anchor"].to_numpy(), rows["doc_id"].to_numpy()
    heads = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    shared = np.minimum.reduceat(ids, heads) < np.maximum.reduceat(ids, heads)
    kept = np.flatnonzero(np.repeat(shared, np.diff(np.append(heads, len(ids)))))
    if not len(kept):
        return None
    rows, ids = rows.take(pa.array(kept)), ids[kept]
    coded = rows["stretch"].combine_chunks().dictionary_encode()
    codes = coded.indices.to_numpy()
    first = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first, codes, ids)
    letters = _letters(coded.dictionary)
    matched, owners = RunIndex(letters, first, length).matches(letters)
    found = (matched >= length)[codes] & (owners[codes] < ids[:, None])
    edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, start = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1]
    at = rows["at"].to_numpy()[row]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[row]),
            pa.array(rows["print"].to_numpy()[row]),
            pa.array((at + start).astype(np.int32)),
            pa.array((at + end + length - 1).astype(np.int32)),
        ],
        ["doc_id", "print", "start", "end"],
    )


def _find(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            if (settled := int(np.searchsorted(anchors, 0))):
                spans = batch.slice(0, settled).select(["doc_id", "print", "at", "end"])
                yield spans.rename_columns(["doc_id", "print", "start", "end"])
            batch = batch.slice(settled)
            if not batch.num_rows:
                continue
            waiting, size = [*waiting, batch], size + batch.num_rows
            last = batch["anchor"][-1]
            if size >= _INDEXED and waiting[0]["anchor"][0] != last:
                rows = pa.Table.from_batches(waiting)
                whole = int(np.searchsorted(rows["anchor"].to_numpy(), last.as_py()))
                if (found := _earlier(rows.slice(0, whole), length)) is not None:
                    yield found
                waiting, size = rows.slice(whole).to_batches(), size - whole
        if waiting and (found := _earlier(pa.Table.from_batches(waiting), length)) is not None:
            yield found

    return find


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, spans)`` for documents with repeated strings.

    ``spans`` are byte ranges ``start`` to ``end`` that may overlap, with the
    hash ``print`` of their text, which tells rows of one ``doc_id`` apart.
    """
    key, common = (f"_{k}_{uuid4().hex}" for k in range(2))  # names that no document column has
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    listed = named.mapInArrow(_list_stretches(length, parts), "part int, anchors array<int>, hashes array<long>, ids array<long>")
    shared = (
        listed.repartition(parts, "part")
        .mapInArrow(_share(_CROWDED, parts), "part int, ids array<long>, codes array<long>")
        .repartition(parts, "part")
        .mapInArrow(_by_document, "doc_id long, codes array<long>")
        .toDF(key, common)
    )
    # All columns pass, so that this join and the caller's read one shuffle of ``docs``.
    # The text, which is most of a row, goes to Python just once.
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    others = [F.struct(*others).alias("row")] if others else []
    joined = docs.join(shared, F.col("doc_id") == F.col(key), "left").select(
        "doc_id", F.hash("text").alias("print"), "text", F.col(common).alias("shared"), *others
    )
    cut = joined.mapInArrow(_cut_up(length), "anchor int, doc_id long, print int, at int, end int, stretch binary")
    met = cut.repartition(parts, "anchor").sortWithinPartitions("anchor")
    found = met.mapInArrow(_find(length), "doc_id long, print int, start int, end int")
    keys = ["hash", "other_hash"]
    single = joined.mapInArrow(_single_strings(length), "hash long, other_hash long, doc_id long, print int, start int")
    firsts = single.groupBy(keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    # Joined by one hash, so that Spark shuffles the first documents anew and can split or broadcast what is skewed.
    firsts = firsts.toDF("_hash", "_other", "first", "last")
    same = (F.col("hash") == F.col("_hash")) & (F.col("other_hash").bitwiseXOR(F.col("_other")) == 0)
    later = single.join(firsts, same & (F.col("doc_id") > F.col("first")))
    found = found.union(later.select("doc_id", "print", "start", (F.col("start") + length).alias("end")))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("print", "start", "end")).alias("spans"))


def _joined(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Disjoint spans in order; those that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans, strict=True):
        raw, cuts = (text.as_py() or "").encode(), _joined(found.as_py())
        borders = [0, *(x for cut in cuts for x in cut), len(raw)]
        kept = b"".join(raw[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))
        rows.append((len(raw), len(raw) - len(kept), len(cuts), kept, hashlib.sha256(kept).hexdigest()))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    names = ["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def remove_repeats(docs: DataFrame, length: int = LENGTH, name: str = "repeats") -> DataFrame:
    """``docs`` with a struct ``name`` on what is left of each text.

    Every byte goes that is covered by a string of ``length`` bytes which also
    starts in a document with a smaller ``doc_id``.  Strings are compared in
    the texts as given, and none crosses documents.  The struct has
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept``
    (bytes, as a cut may split a character) and ``kept_sha256``.  A null text
    counts as empty.  Rows with the same ``doc_id`` don't remove from one
    another; rows without one lose and remove nothing.
    """
    key, found = (f"_{k}_{uuid4().hex}" for k in range(2))
    spans = repeated_spans(docs, length).toDF(key, found)
    own = F.filter(found, lambda span: span["print"] == F.hash("text"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != name]
    left = arrow_udf(_kept, "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    left = left.asNondeterministic()  # keeps Spark from running it once for each use of the result
    return docs.join(spans, F.col("doc_id") == F.col(key), "left").select(*columns, left("text", own).alias(name))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    Documents of which nothing is left go; other rows and columns stay.  A
    character that a cut would split is removed whole.
    """
    found = f"_repeats_{uuid4().hex}"
    left, removed = remove_repeats(docs, length, found), F.col(f"{found}.n_removed")
    text = F.when(removed == 0, F.col("text")).otherwise(arrow_udf(_readable, "string")(f"{found}.kept"))
    emptied = (removed > 0) & (removed == F.col(f"{found}.n_bytes"))
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return left.filter(~emptied).select(columns)


def _readable(kept: pa.Array) -> pa.Array:
    return pa.array([k.as_py().decode(errors="ignore") for k in kept], pa.string())
