"""The operators applied to the stored tables of a folder.

Every job has the signature ``(spark, base_dir) -> DataFrame`` and covers the
whole table; texts are represented by counts and digests in its result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import conversation_trie, decontamination, hard_negatives, language, pieces, quality, repeats, shingle_join, simhash, token_files, toxicity, url_filters, vector_search
from marketlens.llm.url_filters import ALLOW, BLOCK, UrlRule
from marketlens.session import new_work_dir
from marketlens.sources.tables import table_path

#: Host rules of the crawl: blocked and allowed hosts with path prefixes.
HOST_RULES = (
    UrlRule("net/", BLOCK),
    UrlRule("example.net/en/", ALLOW),
    UrlRule("example.com/de/", BLOCK),
    UrlRule("org/fr/", ALLOW),
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A fixed share of documents, by the checksum of their id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = [*HOST_RULES, *url_filters.unwanted_words()]
    return url_filters.judge_urls(_table(spark, base_dir, "pages"), rules)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document: hit words, items and a verdict."""
    found = decontamination.passages_of("text", _table(spark, base_dir, "benchmark"))
    hits = _table(spark, base_dir, "documents").select("doc_id", found.alias("f")).select("doc_id", "f.*")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of every document that repeat 50-byte strings of earlier ones."""
    left = repeats.remove_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", *(f"repeats.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out of learning."""
    docs = _table(spark, base_dir, "documents")
    held_out = _fold(4) == 2
    model = language.learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", model).alias("f"))
    return found.select("doc_id", "held_out", "f.*")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files and read them back."""
    path = f"{new_work_dir(spark, 'tokens')}/blocks"
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        token_files.write_tokens(_table(spark, base_dir, "documents"), f.read(), path, end_id=1)
    return token_files.document_tokens(token_files.read_tokens(spark, path))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the decoded text."""
    return piece_digests(_table(spark, base_dir, "documents"))


def piece_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of ``docs(doc_id, text)``."""
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return pieces.encode_pieces(docs, model, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _rounded_vectors(spark: SparkSession, base_dir: str, steps: int) -> DataFrame:
    """``embeddings`` with ``vector``: whole multiples of one part in ``steps``.

    Vectors that are null or hold null or non-finite components are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = _table(spark, base_dir, "embeddings").filter(F.col("embedding").isNotNull() & finite)
    return rows.withColumn("vector", F.transform(x, lambda v: F.floor(v * steps)))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector, in 64ths."""
    rounded = _rounded_vectors(spark, base_dir, 64).select("vec_id", F.col("vector").cast("array<int>"))
    return vector_search.top_inner_products(rounded, rounded.filter(F.col("vec_id") % 20 == 0))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; a third is held out of learning."""
    docs, held_out = _table(spark, base_dir, "documents"), _fold(3) == 1
    labels = _table(spark, base_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality.quality_of("text", docs.select("doc_id", "text"), labels)
    found = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document; a third is held out of learning."""
    docs, held_out = _table(spark, base_dir, "documents"), _fold(3) == 1
    labels = _table(spark, base_dir, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.toxicity_scores(docs.select("doc_id", "text", "lang"), labels)
    found = scores.select("doc_id", held_out.alias("held_out"), "score")
    return found.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beginnings that conversations share, after each took over its group's first turns.

    Twenty neighbouring ids form a group.  Up to three first turns, as many as
    the checksum of its id says, are those of the group's first conversation.
    """
    own = conversation_trie.turn_paths(_table(spark, base_dir, "conversations"))
    group = F.col("conv_id") - F.col("conv_id") % 20
    firsts = own.filter(F.col("conv_id") == group).select(
        F.col("conv_id").alias("group"), F.slice("path", 1, 3).alias("head")
    )
    taken = (F.crc32(F.col("conv_id").cast("string")) % 4).cast("int")
    head = F.coalesce(F.slice("head", F.lit(1), taken), F.slice("path", 1, 0))
    rest = F.slice("path", taken + 1, F.size("path"))
    rebuilt = own.withColumn("group", group).join(firsts, "group", "left").select("conv_id", F.concat(head, rest).alias("path"))
    return conversation_trie.shared_prefixes(rebuilt)


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, in 256ths.

    Every seventh vector counts under the next label, so that negatives are
    also mined against labels that are wrong now and then.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _rounded_vectors(spark, base_dir, 256).withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def overlapping_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that have nine tenths of their three-word shingles in common."""
    return shingle_join.similar_documents(_table(spark, base_dir, "documents"), words=3, percent=90)
