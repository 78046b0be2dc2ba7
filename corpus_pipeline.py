"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that its predecessor kept and writes its result
as Parquet, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontaminate, exact_dedup, language_id, ngram_join
from ledgerflow.llm.tables import in_small_batches, read_corpus, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised; the labels of the full table are learned from."""
    return language_id.in_known_language(in_small_batches(docs), read_corpus(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar texts: five-word n-grams, 80 percent."""
    return ngram_join.without_near_copies(in_small_batches(docs))


def test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return decontaminate.without_test_items(in_small_batches(docs), read_corpus(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left and decode them again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit integers)
    and ``decoded_sha256``, the digest of the text that the ids decode to.
    """
    tokens = bpe.encoded(in_small_batches(docs), bpe.tokenizer_file("byte_bpe_50k.tiktoken"))
    return tokens.select("doc_id", "n_tokens", "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES: list[tuple[str, Stage]] = [
    ("language ID", known_language),
    ("exact dedup", exact_copies),
    ("n-gram Jaccard join", near_copies),
    ("benchmark decontamination", test_items),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``, each stored before the next begins."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
