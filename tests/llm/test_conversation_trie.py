"""Shared beginnings of conversations against a plain trie; all turns are made up."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from marketlens.llm import conversation_trie, jobs

SCHEMA = "conv_id long, turn long, role string, text string, conversation string"


def plain_nodes(paths):
    """The expected rows, from a dictionary of all prefixes."""
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children, rows = defaultdict(list), []
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def below(prefix):
        leaves = [below(c) for c in children[prefix]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        return sum(n for n, _ in leaves) or 1, sum(s for _, s in leaves) + (len(members[prefix]) - 1) * words

    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        rows.append((convs[0], len(prefix), parent, len(convs), len(children[prefix]), *below(prefix), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def turns_of(rows):
    """Each conversation's turns as ``(role, text)``; unnumbered ones come first."""
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: tuple(t[2:] for t in sorted(turns)) for c, turns in found.items()}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    texts = ["", None, "a b", "a  b\n", "é ü x", "b"]
    rows = [(c, t, draw.choice(["user", None]), draw.choice(texts), "x") for c in range(1, 300) for t in range(draw.randrange(6))]
    rows += [(c, t, "user", f"hello {t} " * 3, "x") for c in range(300, 700) for t in range(3)]  # one very common conversation
    rows += [(1000, t, "user", f"turn {t}", "x") for t in range(900)] + [(None, 1, "user", "nobody", "x"), (7, None, None, None, None)]
    return rows


@pytest.mark.parametrize("limit", [1 << 17, 20])
def test_nodes_equal_a_plain_trie(spark, rows, limit):  # with 20, nearly every node lies on a border
    paths = conversation_trie.turn_paths(spark.createDataFrame(rows, SCHEMA).repartition(7))
    found = conversation_trie.shared_prefixes(paths, limit).collect()
    assert sorted(map(tuple, found), key=str) == plain_nodes(turns_of(rows))


def test_no_conversations_give_no_nodes(spark):
    paths = conversation_trie.turn_paths(spark.createDataFrame([], SCHEMA))
    assert conversation_trie.shared_prefixes(paths).count() == 0


def test_conversations_take_over_the_first_turns_of_their_group(spark, rows, work_dir):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{work_dir}/conversations.parquet")
    own, rebuilt = turns_of(rows), {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 4
        rebuilt[conv] = own.get(conv - conv % 20, ())[:h] + turns[h:]
    found = jobs.conversation_prefixes(spark, work_dir).collect()
    assert sorted(map(tuple, found), key=str) == plain_nodes(rebuilt)


def test_closing_parentheses():
    draw = np.random.default_rng(1)
    signs = draw.permutation(np.repeat([1, -1], 500))
    turn = int(np.argmin(np.cumsum(signs))) + 1
    signs = np.concatenate([[1], np.roll(signs, -turn), [-1]])
    stack, pairs = [], {}
    for at, sign in enumerate(signs):
        if sign == 1:
            stack.append(at)
        else:
            pairs[stack.pop()] = at
    opens = np.flatnonzero(signs == 1)
    assert conversation_trie.find_close(np.cumsum(signs), opens).tolist() == [pairs[p] for p in opens.tolist()]
