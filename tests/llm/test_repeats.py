"""Repeated passages, compared with a search for every string."""

import hashlib

import numpy as np
import pytest

from marketlens.llm import repeats
from marketlens.llm.repeats import remove_repeats, without_repeats
from marketlens.llm.run_index import RunIndex

SCHEMA = "doc_id long, text string, repeats string"


def _expected(rows, length):
    first = {}
    for doc_id, text, _ in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - length + 1):
            if doc_id is not None:
                first[raw[k : k + length]] = min(doc_id, first.get(raw[k : k + length], doc_id))
    out = []
    for doc_id, text, _ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - length + 1):
            if doc_id is not None and first[raw[k : k + length]] < doc_id:
                gone[k : k + length] = True
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out.append((doc_id, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def _rows():
    """Made-up texts with shared passages, copies, periodic and odd rows."""
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("abcdefé "), 6)) for _ in range(60)]
    text = lambda n: " ".join(draw.choice(words, n))
    passage, rows = text(30), []
    for k in range(60):
        own = text(int(draw.integers(1, 60)))
        rows.append((k, own + passage[k % 9 :] + text(5) if k % 3 else own, "x"))
    rows += [(100, rows[4][1], None), (101, rows[4][1][:90] + "Z" + rows[4][1][90:], None)]
    rows += [(102, "a" * 400, None), (103, "ab" * 200, None), (104, "a" * 77, None)]
    rows += [(7, passage, None), (7, passage, None), (None, passage, None), (105, None, None), (106, "", None)]
    return rows


def test_every_repeated_string_is_found(spark):
    rows = _rows()
    left = remove_repeats(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "repeats.*").drop("kept")
    assert sorted(map(tuple, left.collect()), key=str) == _expected(rows, 50)


@pytest.mark.parametrize("most", [0, 20])
def test_strings_of_crowded_anchors_are_found(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "_CROWDED", most)
    test_every_repeated_string_is_found(spark)


def test_copies_go_and_other_rows_stay(spark):
    rows = [(1, "one " * 20, "r"), (2, "one " * 20, "r"), (3, None, "r"), (4, "", "r"), (5, "é" * 60, "r"), (6, "xé" + "é" * 60, "r")]
    left = without_repeats(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "repeats"]
    assert sorted(map(tuple, left.collect())) == [rows[0], *rows[2:5], (6, "x", "r")]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics(seed):
    draw = np.random.default_rng(seed)
    make = lambda n: [bytes(draw.integers(97, 99, draw.integers(3, 12)).tolist()) for _ in range(n)]
    texts, patterns, length = make(12), make(12), 4

    def letters(rows):
        out = np.zeros((len(rows), 12), np.int16)
        for k, row in enumerate(rows):
            out[k, : len(row)] = np.frombuffer(row, np.uint8).astype(np.int16) + 1
        return out

    lengths, owners = RunIndex(letters(texts), np.arange(12), length).matches(letters(patterns))
    for k, pattern in enumerate(patterns):
        for at in range(len(pattern)):
            longest = max(n for n in range(len(pattern) - at + 1) if any(pattern[at : at + n] in t for t in texts))
            assert lengths[k, at] == longest
            having = [n for n, t in enumerate(texts) if pattern[at : at + length] in t]
            assert owners[k, at] == (having[0] if longest >= length else -1)


def test_copies_are_settled_without_an_index(spark, monkeypatch):
    """Only the first of equal stretches is compared, however many documents have them."""
    passage = "".join(map(chr, np.random.default_rng(5).integers(97, 123, 600)))
    docs = spark.createDataFrame([(k, passage) for k in range(40)], "doc_id long, text string")
    monkeypatch.setattr(repeats, "_earlier", None)  # fails if it is called
    left = remove_repeats(docs).select("doc_id", "repeats.n_removed", "repeats.n_spans").collect()
    assert sorted(map(tuple, left)) == [(0, 0, 0), *((k, 600, 1) for k in range(1, 40))]


def test_texts_reach_python_once(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    plan = repeats.repeated_spans(docs)._jdf.queryExecution().analyzed().toString()
    rows = [line for line in plan.splitlines() if " AS row#" in line]
    assert rows and all("struct(lang, lang#" in line for line in rows)
