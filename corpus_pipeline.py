"""Prepare a document corpus for training: drop texts in no language, keep one of
each group of near-copies, mask credentials, mix the sources to their weights and
pack what is left into token sequences.

Each stage works on all documents that the one before kept. ``run`` writes every
stage's result as Parquet below the session's checkpoint folder and reads it again,
so a later stage never repeats earlier work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from affinity.llm import language, mixing, overlap, packing, secret_scan
from affinity.llm.queries import fold, tokenizer_path
from affinity.session import checkpoint_dir
from affinity.sources.tables import load_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts, those without letters,
    and those for which no language is likelier than all others together."""
    return language.in_known_language(docs, docs.where(fold(4) != 2))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-copies."""
    return overlap.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's words to its target; repeated passes repeat documents."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the mix into sequences of 1024 tokens, with their token ids."""
    return packing.pack_documents(docs, tokenizer_path(), keep_ids=True)


STAGES = [
    ("language", identify_languages),
    ("near-copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = load_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
