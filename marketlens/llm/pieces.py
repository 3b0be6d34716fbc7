"""SentencePiece encoding that keeps the source position of every piece."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm.texts import blocks_of, bytes_of, gather, lists

SPACE = "▁"
#: Bytes of text that are encoded at a time; each needs about 100 bytes of memory.
_BLOCK_BYTES = 1 << 19


class CharacterMap:
    """The compiled character map of a SentencePiece model.

    It holds the size of a double-array trie, the trie, and the replacement
    strings, each ended by a zero byte.  A trie leaf has its string's offset.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """The replacement of the longest mapped prefix at ``at``, and its length."""
        if not self.trie:
            return None
        found, children = None, lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = children(self.trie[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.trie[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= children(unit)
            if unit & 0x100:
                found = (self.trie[node] & 0x7FFFFFFF, end + 1 - at)
        if found is None:
            return None
        first, length = found
        return self.replacements[first : self.replacements.index(0, first)], length


class Normalizer:
    """Text normalisation by a model's rules, with its source alignment."""

    def __init__(self, rules, map_only: bool = False):
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix = rules.add_dummy_prefix and not map_only
        self.collapse = rules.remove_extra_whitespaces
        self.plain = not self.map.trie and not self.collapse

    def __call__(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The normalised texts and their alignment, one text after another.

        The alignment has an entry for each byte of a normalised text and one
        for its end: the offset of the byte in the source text it comes from.
        """
        if not self.plain or self.prefix:
            rows = [self._align(t) for t in texts.to_pylist()]
            return [t for t, _ in rows], np.concatenate([np.empty(0, np.int64), *(o for _, o in rows)])
        data, offsets = bytes_of(texts)
        # Only spaces change, to a longer sign.
        sizes = np.insert(np.where(data == 32, len(SPACE.encode()), 1), offsets[1:], 1)
        begin = np.repeat(offsets[:-1], np.diff(offsets) + 1)
        places = np.arange(len(sizes)) - np.repeat(np.arange(len(texts)), np.diff(offsets) + 1) - begin
        return pc.replace_substring(texts, " ", SPACE).to_pylist(), np.repeat(places, sizes)

    def _align(self, text: str) -> tuple[str, np.ndarray]:
        source, space = text.encode(), SPACE.encode()
        out, origin, at, after_space = bytearray(), [], 0, self.collapse
        while at < len(source):
            found = self.map.longest(source, at)
            if found is None:
                lead = source[at]
                length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = source[at : at + length], length
            new, length = found
            if after_space:
                new = new.lstrip(b" ")
            if new or not self.collapse:
                if self.prefix and not out:
                    out, origin = bytearray(space), [at] * len(space)
                after_space = self.collapse and new.endswith(b" ")
            new = new.replace(b" ", space)
            out += new
            origin += [at] * len(new)
            at += length
        while self.collapse and out.endswith(space):
            at = origin[-len(space)]
            del out[-len(space) :], origin[-len(space) :]
        return out.decode(), np.array([*origin, at])


class PieceEncoder:
    """Encodes texts to the ids that the SentencePiece library gives.

    Texts are normalised here, with their alignment; the library only merges
    pieces.  Where no piece and no rule reaches over the start of a run of
    spaces, each distinct word of a batch is encoded once.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as definition

        proto = definition.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        names = [p.piece for p in proto.pieces]
        self.by_word = (
            proto.trainer_spec.model_type == definition.TrainerSpec.BPE
            and rules.add_dummy_prefix
            and not rules.remove_extra_whitespaces
            and not rules.precompiled_charsmap
            and not any(SPACE in n.lstrip(SPACE) for n in names)
        )
        self.normalize = Normalizer(rules, map_only=self.by_word)
        self.end_id = next(k for k, n in enumerate(names) if n == proto.trainer_spec.eos_piece)
        kind = definition.ModelProto.SentencePiece
        self.sizes = np.array([1 if p.type == kind.BYTE else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == kind.UNKNOWN)
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.merge = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def _merged(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, source starts and source ends in a row, and each unit's number of pieces."""
        normal, origin = self.normalize(units)
        rows = self.merge.encode(normal, num_threads=1)
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        ids = np.fromiter(chain.from_iterable(rows), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(rows)), counts)
        sizes = self.sizes[ids]
        for k in np.unique(owner[ids == self.unknown]):  # as long as the text they stand for
            sizes[owner == k] = [len(p.encode()) for p in self.merge.encode(normal[k], out_type=str)]
        ends = np.cumsum(sizes) + owner  # each earlier text has one more entry, for its end
        return ids, origin[ends - sizes], origin[ends], counts

    def _units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Units of text, each one's source offset, and the texts' first units."""
        if not self.by_word:
            return texts, np.zeros(len(texts), np.int64), np.arange(len(texts) + 1)
        # The leading space is the model's dummy prefix.
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = bytes_of(spaced)
        border = data == 32
        border[1:] &= data[:-1] != 32
        border[offsets[:-1][np.diff(offsets) > 0]] = True
        for k in np.flatnonzero(pc.match_substring(texts, SPACE).to_numpy(zero_copy_only=False)):
            border[offsets[k] + 1 : offsets[k + 1]] = False  # its own sign could join a space
        starts = np.flatnonzero(border)
        units = pa.Array.from_buffers(
            pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        )
        firsts = np.searchsorted(starts, offsets)
        owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
        return units, starts - offsets[owner] - 1, firsts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, span starts and span ends in a row, and the texts' offsets in them.

        Every text ends with the end id, whose span is empty.
        """
        texts = texts.fill_null("")
        units, origin, firsts = self._units(texts)
        coded = units.dictionary_encode()
        *merged, sizes = self._merged(coded.dictionary)
        codes = coded.indices.to_numpy()
        at, heads = gather(codes, sizes)
        flat = [column[at] for column in merged]
        shift = np.repeat(origin, sizes[codes])
        ends = heads[firsts]
        length = np.diff(bytes_of(texts)[1])
        ids = np.insert(flat[0], ends[1:], self.end_id)
        spans = [np.insert(np.maximum(f + shift, 0), ends[1:], length) for f in flat[1:]]
        return ids, *spans, ends + np.arange(len(ends))


def encode_pieces(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """``(doc_id, ids, starts, ends)``: the pieces of every text.

    ``model`` is the content of a SentencePiece model file.  ``ids`` are those
    of the library with an end id; piece ``k`` comes from the source bytes
    ``starts[k]`` to ``ends[k]``.  A null or empty text has the end id only.
    With ``decode``, the column ``decoded`` has the text that the library makes
    of the ids again.
    """
    columns = ["ids array<int>", "starts array<int>", "ends array<int>", *["decoded string"] * decode]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encoder, library = PieceEncoder(model), SentencePieceProcessor(model_proto=model)
        for batch in batches:
            ids, texts = batch.columns
            for low, high in blocks_of(bytes_of(texts)[1], _BLOCK_BYTES):
                *found, at = encoder.encode(texts.slice(low, high - low))
                row = [ids.slice(low, high - low), *(lists(c, at, pa.int32()) for c in found)]
                if decode:
                    decoded = (library.decode(found[0][a:b].tolist()) for a, b in zip(at, at[1:], strict=False))
                    row.append(pa.array(decoded, pa.string()))
                yield pa.RecordBatch.from_arrays(row, ["doc_id", *(c.split()[0] for c in columns)])

    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *columns])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
