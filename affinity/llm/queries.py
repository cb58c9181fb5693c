"""The operators applied to a table folder.

Each function takes ``(spark, data_dir)`` and returns one row per document, piece,
page or match, with a digest of the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import alignment, collocations, extraction, language, mixing, nearest, overlap, packing, quality, secret_scan, suffix_tree, tokens, urls
from affinity.sources.tables import load_table

#: Host and path rules for pages.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    mixed = mixing.taken_words(*mixing.mix_sources(load_table(spark, data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return overlap.overlap_groups(load_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens along a Hilbert curve."""
    return packing.pack_documents(load_table(spark, data_dir, "documents"), tokenizer_path())


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores; every tenth document is held out of the training."""
    docs = load_table(spark, data_dir, "documents")
    scores = suffix_tree.score_texts(docs, fold(10) != 0)
    return scores.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages; a quarter of the documents is held out of the training."""
    docs = load_table(spark, data_dir, "documents")
    found = language.identify_languages(docs, docs.where(fold(4) != 2))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return tokens.count_tokens(load_table(spark, data_dir, "documents"), tokenizer_path())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements and the verdicts of the base rules and the full policy."""
    ledger = quality.apply_policy(quality.quality_ledger(load_table(spark, data_dir, "documents")), "v2")
    base = quality.fails(quality.POLICIES["base"]).alias("base_failed")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base, "kept", "failures")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which URLs the host and path rules block."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return urls.judge_urls(load_table(spark, data_dir, "pages"), rules)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind and a digest of their places."""
    found = secret_scan.find_secrets(load_table(spark, data_dir, "documents"))
    spans = secret_scan.all_spans(found)
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    certain = F.filter(spans, lambda s: s["rank"] <= len(secret_scan.CERTAIN))
    return found.select("doc_id", *[count(kind) for kind in secret_scan.CERTAIN], F.sha2(text(certain), 256).alias("base_sha256"), text(spans).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return nearest.search(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and links between the tokens that two tokenizers make of each document."""
    aligned = alignment.align_tokens(load_table(spark, data_dir, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best."""
    return collocations.collocations(load_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    return extraction.main_texts(load_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
