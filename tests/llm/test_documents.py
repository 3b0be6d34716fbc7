"""Operators on small made-up documents, compared with plain versions."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import arrow_udf
from marketlens.llm import decontamination, language, pieces, quality, simhash, token_files, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")

#: Made-up texts: null, empty, blank, repeated, long, and with unusual letters.
TEXTS = [
    None, "", " ", "\n\t ", "One", "one two three four five", "ONE two three four five", "a  b   c ", "▁ ▁▁x",
    "Straße  naïve 東京   é \U0001f600 ", "word " * 30_000, "x" * 5_000, "1 2 3\r\n4\x00 5",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


@needs_tokenizers
def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    library = SentencePieceProcessor(model_proto=model)
    found = pieces.encode_pieces(docs, model, decode=True)
    for row in found.collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode(text, add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids)
        assert row.starts == sorted(row.starts) and row.ends[-1] == len(text.encode())


@needs_tokenizers
def test_pieces_of_a_model_with_a_character_map():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as definition

    with open(f"{TOKENIZERS}/piece_bpe_32k.model", "rb") as f:
        model = definition.ModelProto.FromString(f.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    rules = definition.ModelProto.FromString(rules).normalizer_spec
    model.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = True
    model = model.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["", " ", "  a  b ", "\ufb01 \u2460  x", "\uff26\uff55ll\u3000wide", "x\u2581 y ", "\u6f22 \U0001f600"]
    ids, starts, ends, at = pieces.PieceEncoder(model).encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[at[k] : at[k + 1]].tolist() == library.encode(text, add_eos=True)
    # The ligature of 3 bytes, then a space and the circled digit.
    assert (starts[at[3]], ends[at[3]]) == (0, 3) and (starts[at[3] + 1], ends[at[3] + 1]) == (3, 4)


@needs_tokenizers
def test_token_files_come_back_whole(spark, docs, work_dir):
    from tokenizers import Tokenizer

    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as f:
        definition = f.read()
    token_files.write_tokens(docs, definition, f"{work_dir}/ids", end_id=1)
    rows = token_files.document_tokens(token_files.read_tokens(spark, f"{work_dir}/ids")).orderBy("doc_id").collect()
    library, start = Tokenizer.from_str(definition), 0
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def _fingerprint(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {k: int(r.fingerprint, 16) for k, r in rows.items()} == dict(enumerate(map(_fingerprint, TEXTS)))
    assert [rows[k].component_id for k in range(7)] == [0, 0, 0, 0, 4, 5, 5]
    assert simhash.one_of_each(docs).count() == len({r.component_id for r in rows.values()})


@pytest.mark.parametrize("crowded", [False, True])
def test_links_join_all_close_prints(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "PAIRWISE", 1 if crowded else 64)
    draw = np.random.default_rng(5)
    seeds = draw.integers(0, 1 << 63, 12).tolist()
    prints = {s ^ int(1 << a | 1 << b) for s in seeds for a, b in draw.integers(0, 62, (9, 2)).tolist()}
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    expected = {p: p for p in prints}
    for _ in prints:
        expected = {p: min(expected[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
    assert {p: found.get(p, p) for p in prints} == expected


def test_benchmark_passages(spark):
    item = "Zero one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([("b", item), ("a", "short item"), ("n", None)], "item_id string, text string")
    texts = [f"before, {item.upper()}! after", "a SHORT, item here", item[:40], None, "", item]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, items string")
    rows = docs.select("doc_id", decontamination.passages_of("text", benchmark).alias("f")).orderBy("doc_id").collect()
    assert [(r.f.n_words, r.f.n_hit, r.f["items"]) for r in rows] == [
        (14, 12, ["b"]), (4, 2, ["a"]), (9, 0, []), (0, 0, []), (0, 0, []), (12, 12, ["b"])
    ]
    left = decontamination.decontaminated(docs, benchmark, max_coverage=0.9).orderBy("doc_id").collect()
    assert [r.text for r in left] == ["before, ! after", "a  here", item[:40], None, ""]
    assert decontamination.decontaminated(docs, benchmark.limit(0)).count() == len(texts)


def _labelled(spark):
    """Made-up texts of two kinds; every third is held out."""
    draw, rows = np.random.default_rng(1), []
    kinds = [["gentle", "river", "garden", "music", "bread"], ["vile", "hateful", "rotten", "scum", "bread"]]
    for k in range(240):
        words = draw.choice(kinds[k % 2], 25)
        rows.append((k, " ".join(words), "en", k % 2))
    rows += [(900, None, None, None), (901, "", "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")


def _quality(docs, labels):
    return docs.select("doc_id", quality.quality_of("text", docs, labels).alias("score"))


@pytest.mark.parametrize("scorer", [_quality, toxicity.toxicity_scores])
def test_held_out_accuracy(spark, scorer):
    docs = _labelled(spark)
    labels = docs.filter("doc_id % 3 != 1").select("doc_id", "label")
    rows = docs.join(scorer(docs, labels), "doc_id").filter("doc_id % 3 = 1 OR label IS NULL").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    known = [r for r in rows if r.label is not None]
    assert np.mean([(r.score >= 0.5) == r.label for r in known]) > 0.95


def test_every_language_has_its_own_threshold(spark):
    """Made-up texts; German has few toxic ones, and the network sees only some documents."""
    docs = _labelled(spark).filter("label IS NOT NULL")
    few = docs.filter("doc_id < 60").selectExpr(
        "doc_id + 1000 AS doc_id", "concat('der hund und die katze gingen ', text) AS text", "'de' AS lang", "label"
    )
    docs = docs.union(few)
    labels = docs.select("doc_id", "label")
    model = toxicity.fit(docs, labels, per_label=60)
    place = arrow_udf(model.place, "lang string, logit double")
    placed = docs.select("doc_id", place("text").alias("at")).select("doc_id", "at.*")
    assert set(toxicity.thresholds_from(placed, labels, model.fitted)) == {"", "en", "de"}


def test_thresholds_follow_the_texts_of_a_language():
    def counts(clean, toxic, n):
        out = np.zeros((2, toxicity.BINS))
        out[0, clean], out[1, toxic] = n, n
        return out

    limits = toxicity.language_thresholds(
        {"many": counts(900, 1000, 1000), "some": counts(1100, 1200, 200), "one": counts(1100, 1200, 1)}, {0: 1201, 1: 1201}
    )
    place = {name: (z + toxicity.LIMIT) * toxicity.STEPS for name, z in limits.items()}
    assert 900 < place["many"] <= 1000 and 1100 < place["some"] <= 1200
    assert 900 < place["one"] <= 1000 and 900 < place[""] <= 1000


def test_languages(spark):
    en, de = "the cat and the dog went with them ", "der hund und die katze gingen mit ihnen "
    known = spark.createDataFrame([(en * 3, "en"), (de * 3, "de"), (None, "en"), (en, None)], "text string, lang string")
    model = language.learn_languages(known)
    texts = ["with the dog", "mit der katze", None, "", "12 !?", de * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", language.language_of("text", model).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang_pred for r in rows] == ["en", "de", "und", "und", "und", "de"]
    assert language.learn_languages(known.limit(0)).languages == ()


def test_neighbours_do_not_change_a_language(monkeypatch):
    texts = ["12 !?", "the dog", None, "ab", "", "x", "7", "die katze", "é", "the cat and the dog", "no"]
    alone = np.concatenate([language.profiles([t]) for t in texts])
    assert alone.any(axis=1).tolist() == [any(c.isalpha() for c in t or "") for t in texts]
    assert (language.profiles(texts) == alone).all()
    monkeypatch.setattr(language, "_PIECE", 5)  # long texts are read in parts
    assert (language.profiles(texts) == alone).all()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.one_of_each(none).count() == 0


def test_languages_are_judged_for_a_bounded_number_of_texts_at_once():
    assert [len(part) for part in language._slices(pa.array(["a"] * 2500))] == [1024, 1024, 452]
