"""Shared beginnings of conversations, and what storing each once would save.

Conversations are sorted by their turns and cut into shards of neighbours.  A
shard's turns form a trie, kept as balanced parentheses: an open one for each
node on the way down, a closed one on the way up.  Everything asked of a node
follows from the place of its closing parenthesis.  Only nodes on the border
between two shards stand in both; their parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import blocks_of

#: Turns in one shard, unless a single conversation is longer.
SHARD_TURNS = 1 << 17
#: Entries whose least excess is kept together, at each level.
_FAN = 8
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = (
    "shard long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
    " n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string"
)
_TYPES = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
_FIELDS = pa.schema([(c.split()[0], _TYPES[c.split()[1]]) for c in _NODE.split(",")])


def turn_paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, path)``: the turns of every conversation in order.

    ``turns`` is ``(conv_id, turn, role, text)``.  Each becomes a digest of its
    role and text and the number of its words.  A null role or text counts as
    empty, a null turn comes first, and turns of the same number are ordered by
    digest.  Repeated rows are turns of their own.  Rows without ``conv_id``
    belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(" ", F.length(role), role, text)))
    step = F.struct(
        F.col("turn"), digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).alias("words")
    )
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(step)).alias("path"))
    )


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the open parentheses at ``opens`` close.

    ``excess`` counts the parentheses open after each place.  The search looks
    for the first later place with less, over the least excess of ever larger
    blocks, and then back down into the block that has it.
    """

    def grouped(values: np.ndarray) -> np.ndarray:
        return np.pad(values, (0, -len(values) % _FAN), constant_values=len(excess)).reshape(-1, _FAN)

    levels = [grouped(excess)]
    while len(levels[-1]) > 1:
        levels.append(grouped(levels[-1].min(axis=1)))
    goal, at = excess[opens][:, None], opens + 1
    top, left = np.zeros(len(opens), np.int64), np.arange(len(opens))
    for k, level in enumerate(levels):
        group, first = np.divmod(at[left], _FAN)
        fits = (level[group] < goal[left]) & (np.arange(_FAN) >= first[:, None])
        found = fits.any(axis=1)
        at[left] = np.where(found, group * _FAN + fits.argmax(axis=1), group + 1)
        top[left] = k
        left = left[~found]
    for k in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(top >= k)
        at[down] = at[down] * _FAN + (levels[k - 1][at[down]] < goal[down]).argmax(axis=1)
    return at


def common_turns(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it."""
    size = np.diff(offsets)
    common = np.minimum(size[1:], size[:-1])
    owner = np.repeat(np.arange(len(common)), common)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(common) - common, common)
    differ = digests[offsets[1:-1][owner] + place] != digests[offsets[:-2][owner] + place]
    np.minimum.at(common, owner[differ], place[differ])
    return np.append(0, common)


def _path_keys(digests: np.ndarray) -> list[bytes]:
    """One key for each depth of a path, from the root on."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for digest in [b"", *(d.tobytes() for d in digests)]:
        state.update(digest)
        keys.append(state.copy().digest())
    return keys


def shard_nodes(
    shard: int, ids: np.ndarray, offsets: np.ndarray, digests: np.ndarray, words: np.ndarray, before: int, after: int
) -> pa.RecordBatch:
    """The trie nodes of sorted conversations.

    ``before`` and ``after`` are the turns that the first one shares with its
    predecessor in an earlier shard and the last one with its successor, or -1
    if there is none.  Nodes shared that way get a key, and only what this
    shard adds to them: a node counts as new where it comes first, and as
    childless where it comes last.
    """
    size, common = np.diff(offsets), common_turns(digests, offsets)
    runs = np.stack([np.append(0, size[:-1]) - common, size - common], axis=1)  # closed, then opened
    runs[0] = 0, size[0] + 1  # the root comes first
    signs = np.repeat(np.tile([-1, 1], len(ids)), runs.ravel())
    excess = np.cumsum(np.append(signs, np.full(size[-1] + 1, -1)))
    opens = np.flatnonzero(signs == 1)
    close, depth, count = find_close(excess, opens), excess[opens] - 1, len(opens)
    last_place = np.cumsum(runs.sum(axis=1)) - 1
    first, end = np.searchsorted(last_place, opens), np.searchsorted(last_place, close)
    n_convs = end - first
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.stack([first, end], axis=1).ravel())[::2]

    ranked = np.sort(depth * count + np.arange(count))
    parent = ranked[np.searchsorted(ranked, (depth - 1) * count + np.arange(count)) - 1] % count
    parent[0] = -1

    within = np.arange(len(digests)) - np.repeat(offsets[:-1], size)
    n_words = np.append(0, words[within >= np.repeat(common, size)])
    new = np.arange(count) > before
    childless = np.diff(excess[: opens[-1] + 2])[opens] < 0
    childless[-1] &= size[-1] > after
    total = lambda values: np.append(0, np.cumsum(values))
    below = np.arange(count) + (close - opens + 1) // 2
    inside = lambda values: total(values)[below] - total(values)[: count]

    codes, keys = np.full(count, -1), []
    spine = np.flatnonzero(end == len(ids))
    for nodes, path, shared in ((np.arange(size[0] + 1), 0, before), (spine, len(ids) - 1, after)):
        if shared >= 0:
            codes[nodes[: shared + 1]] = np.arange(shared + 1) + len(keys)
            keys += _path_keys(digests[offsets[path] : offsets[path] + shared])
    at = lambda k: pa.array(keys, pa.binary()).take(pa.array(k, mask=k < 0))
    parent_codes = np.where(parent < 0, -1, codes[parent])

    own_end = np.searchsorted(opens, last_place, "right") - 1
    hashes, texts = np.full(count, hashlib.sha256(b"").hexdigest(), object), np.full(count, None, object)
    borders = np.flatnonzero(np.diff(own_end, prepend=-1, append=count))
    for a, b in zip(borders, borders[1:], strict=False):
        text, node = ",".join(map(str, ids[a:b].tolist())), own_end[a]
        if codes[node] < 0:
            hashes[node] = hashlib.sha256(text.encode()).hexdigest()
        else:
            texts[node] = text
    columns = [
        np.full(count, shard), at(codes), at(parent_codes), smallest, depth,
        pa.array(smallest[parent], mask=(parent < 0) | (parent_codes >= 0)), n_convs,
        np.bincount(parent[1:][new[1:]], minlength=count), inside(childless),
        inside((n_convs - new) * n_words), hashes, texts,
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, t) if isinstance(c, np.ndarray) else c for c, t in zip(columns, _FIELDS.types, strict=True)], schema=_FIELDS)


def _shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, offsets, digests and word counts of some neighbouring conversations."""
    for batch in batches:
        lists = batch.column("digests")
        offsets = np.asarray(lists.offsets).astype(np.int64) - lists.offsets[0].as_py()
        digests = np.array(lists.flatten().to_pylist(), "V16")
        words = batch.column("words").flatten().to_numpy()
        for a, b in blocks_of(offsets, limit):
            turns = slice(offsets[a], offsets[b])
            yield batch.column("conv_id")[a:b].to_numpy(), offsets[a : b + 1] - offsets[a], digests[turns], words[turns]


def _borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that each partition shares with the one before and the one after.

    Two numbers for each partition come to the driver.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first or batch["digests"][0].as_py(), batch["digests"][-1].as_py()
                first = [] if first is None else first
        if last is not None:
            row = [[TaskContext.get().partitionId()], [first], [last]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(row, [pa.int64(), *[pa.list_(pa.binary())] * 2], strict=True)], ["part", "first", "last"]
            )

    def common(a: Column, b: Column) -> Column:
        differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
        return F.when(a.isNull() | b.isNull(), -1).when(differs == 0, F.size(a)).otherwise(differs - 1)

    order = Window.orderBy("part")
    rows = ordered.select("digests").mapInArrow(ends, "part long, first array<binary>, last array<binary>").select(
        "part",
        common(F.lag("last").over(order), F.col("first")).alias("before"),
        common(F.col("last"), F.lead("first").over(order)).alias("after"),
    )
    return {r.part: (r.before, r.after) for r in rows.collect()}


def _joined_ends(parts: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` of texts that are read in order, one piece at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])
        key = state = None
        for batch in batches:
            for k, text in zip(batch["key"], batch["ends"], strict=True):
                if k.as_py() != key:
                    if state:
                        yield row()
                    key, state = k.as_py(), hashlib.sha256(text.as_py().encode())
                else:
                    state.update(b"," + text.as_py().encode())
        if state:
            yield row()

    pieces = parts.filter(F.col("ends").isNotNull()).select("key", "shard", "ends")
    return pieces.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(digest, "key binary, ends_sha256 string")


def shared_prefixes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations ``(conv_id, path)``.

    ``path`` is as ``turn_paths`` gives it, and ``conv_id`` is unique.  The node
    of depth 0 is the empty beginning that all have.  A node's members are the
    conversations that begin with it; it is named by the smallest,

    * ``conv_id``, ``depth`` and its parent's ``parent_conv_id`` (null at the root),
    * ``n_convs`` members, ``n_children`` longer beginnings by one turn,
    * ``n_leaves`` beginnings in its subtree that no conversation continues,
    * ``saved_tokens``: words saved below it, itself included, if each turn was
      stored once for all members,
    * ``ends_sha256``: digest of the ids of members that end here.

    No conversations give no rows.  A single conversation is held by one task,
    with 20 bytes for each turn; how many share a beginning has no limit.
    """
    flat = paths.select("conv_id", F.col("path.digest").alias("digests"), F.col("path.words").alias("words"))
    # Written first: dealing by ranges reads its input twice.
    ordered = flat.checkpoint().repartitionByRange("digests", "conv_id").sortWithinPartitions("digests", "conv_id").checkpoint()
    borders = _borders(ordered)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, waiting = TaskContext.get().partitionId(), None
        before, last = borders.get(part, (-1, -1))
        for n, shard in enumerate(_shards(batches, shard_turns)):
            if waiting:
                ids, offsets, digests, _ = waiting
                pair = [digests[offsets[-2] :], shard[2][: shard[1][1]]]
                after = int(common_turns(np.concatenate(pair), np.cumsum([0, *map(len, pair)]))[1])
                yield shard_nodes((part << 32) + n - 1, *waiting, before, after)
                before = after
            waiting = shard
        if waiting:
            yield shard_nodes((part << 32) + n, *waiting, before, last)

    found = ordered.mapInArrow(nodes, _NODE).checkpoint()
    parts = found.filter(F.col("key").isNotNull())
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = (
        parts.groupBy("key")
        .agg(*(F.min(c).alias(c) for c in ("shard", "parent_key", "conv_id", "depth")), *(F.sum(c).alias(c) for c in sums))
        .join(_joined_ends(parts), "key", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
        .checkpoint()
    )
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    whole = found.filter(F.col("key").isNull())
    rows = whole.select("shard", "parent_key", *columns).union(merged.select("shard", "parent_key", *columns))
    # Named for each shard, so that the many children of one node don't meet in one task.
    parents = parts.select("shard", "key").join(merged.select("key", F.col("conv_id").alias("above")), "key")
    return rows.join(parents.withColumnRenamed("key", "parent_key"), ["shard", "parent_key"], "left").select(
        *(F.coalesce("parent_conv_id", "above").alias(c) if c == "parent_conv_id" else F.col(c) for c in columns)
    )
