"""Exact deduplication that treats frequent texts apart from all others.

A few texts can make up a large part of a corpus. Misra-Gries counting finds
every digest that holds more than a given share of the rows, their exact
winners are computed with map-side aggregation, and the bounded list of
winners is broadcast, so the copies of a frequent text are never shuffled.
All other digests are grouped by an ordinary shuffle. Everything runs on
built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import chosen_rows, numbered, numbered_texts, read_corpus, stored

#: A digest above this share of all rows counts as frequent; at most 1 / share digests can be.
FREQUENT_SHARE = 0.001


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def text_digests(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` with each text's digest and its length in code points."""
    return docs.select(
        *keep,
        F.sha2(normalised(F.col("text")).cast("binary"), 256).alias("text_sha256"),
        F.length(F.coalesce("text", F.lit(""))).alias("_length"),
    )


def frequent_digests(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Digests that may hold more than ``share`` of the rows, by Misra-Gries counting.

    ``freqItems`` keeps at most 1 / share counters per task and merges them;
    it can report too many digests but misses none.
    """
    return digests.stat.freqItems(["text_sha256"], share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))


def winners(digests: DataFrame) -> DataFrame:
    """Per digest the row that stays and the size of its group.

    The longest original text wins, then the smallest ``doc_id`` (null last),
    then the first row.
    """
    rank = F.struct(-F.col("_length"), F.col("doc_id").isNull(), "doc_id", "_row")
    return (
        digests.groupBy("text_sha256")
        .agg(F.min(rank).alias("_best"), F.count(F.lit(1)).alias("group_size"))
        .select(
            "text_sha256", F.col("_best.doc_id").alias("keep_id"), F.col("_best._row").alias("_keep_row"), "group_size"
        )
    )


def exact_groups(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows of ``doc_id, text_sha256, _length, _row``.

    ``digests`` is read several times and should be a stored table. In every
    group exactly one row has ``kept``, also when rows repeat.
    """
    frequent = F.broadcast(stored(frequent_digests(digests, share), "frequent-digests"))
    top = stored(winners(digests.join(frequent, "text_sha256", "left_semi")), "frequent-winners")
    marked = digests.join(F.broadcast(top), "text_sha256", "left")
    rest = digests.join(frequent, "text_sha256", "left_anti")
    grouped = marked.where(F.col("group_size").isNotNull()).unionByName(rest.join(winners(rest), "text_sha256"))
    return grouped.withColumn("kept", F.col("_row") == F.col("_keep_row"))


def exact_duplicates(docs: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Which rows of ``docs`` (``doc_id``, ``text``) repeat another text, white space aside.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. Null and empty texts form one group. An empty table gives no rows.
    """
    digests = stored(
        text_digests(docs.withColumn("_row", F.monotonically_increasing_id()), "doc_id", "_row"), "text-digests"
    )
    return exact_groups(digests, share).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def without_exact_copies(docs: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of equal texts, with all their columns."""
    rows = numbered(docs, "dedup-rows")
    kept = exact_groups(stored(text_digests(numbered_texts(rows), "doc_id", "_row"), "text-digests"), share).where("kept")
    return chosen_rows(rows, kept, "dedup-kept").select("document.*")


def exact_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(read_corpus(spark, folder, "documents"))
