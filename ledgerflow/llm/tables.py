"""Reading the corpus tables and storing intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.session import work_dir

#: Row numbers that are sent to every executor, at most: 8 MB, and a few times that as a lookup table.
BROADCAST_IDS = 1_000_000
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table ``name`` of ``folder``, a Parquet file or a folder of Parquet files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Later steps then read the stored rows, also after an executor is lost,
    instead of computing them again, and Spark deletes the shuffle files of the
    step at once instead of keeping them until the driver collects garbage.
    Zstandard takes about half the space of the usual compression for texts.
    """
    path, conf = work_dir(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(_CLEAN_UP)
    conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame, rows: int = 2_000) -> DataFrame:
    """``docs``, in a session that hands at most ``rows`` rows at once to Python.

    Rows with whole texts are large, and Spark's usual batch of 10,000 of them is
    held several times over. A lower limit of the session is left as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(name)) <= rows:
        docs.sparkSession.conf.set(name, str(rows))
    return docs


def numbered(docs: DataFrame, label: str) -> DataFrame:
    """A stored copy of ``docs`` with a unique number per row, so that decisions find their row again.

    ``doc_id`` cannot serve for that: it may be null or repeated. The columns
    of ``docs`` are kept together in the struct ``document``, apart from
    ``_row``, so they may have any names.
    """
    return stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("_row")), label)


def numbered_texts(rows: DataFrame) -> DataFrame:
    """``_row``, ``doc_id`` and ``text`` of the rows that ``numbered`` gave."""
    return rows.select("_row", F.col("document.doc_id").alias("doc_id"), F.col("document.text").alias("text"))


def chosen_rows(rows: DataFrame, ids: DataFrame, label: str, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``_row`` is among ``ids`` (or is not, with ``left_anti``).

    Up to ``BROADCAST_IDS`` ids go to the rows; only a longer list is worth
    shuffling whole texts for.
    """
    return rows.join(broadcast_if_small(stored(ids.select("_row"), label), BROADCAST_IDS), "_row", how)


def drawn_by_hash(rows: DataFrame, spread: Column, most: int) -> DataFrame:
    """At most ``most`` of the ``rows``, those with the smallest 64-bit hash ``spread``.

    A bound on the hash leaves little more than that, so each task sorts and
    sends its share only, however large the table is.
    """
    share = 1.2 * most / max(rows.count(), 1)
    few = rows if share >= 1 else rows.where(spread < int(2**64 * share) - 2**63)
    return few.orderBy(spread, *rows.columns).limit(most)


def text_parts(docs: DataFrame, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` of text ``docs`` makes, at least one per shuffle partition."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // part_bytes))


def with_lookup(rows: DataFrame, table: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Inner join of ``rows`` with ``table`` on ``key``, unique in ``table``, when some keys hold many rows.

    Keys above ``share`` of the rows (at most 1 / share of them) meet their
    table rows by broadcast and are not shuffled. ``rows`` is read several
    times and should be a stored table.
    """
    frequent = stored(rows.stat.freqItems([key], share).select(F.explode(f"{key}_freqItems").alias(key)), "frequent-keys")
    frequent = F.broadcast(frequent)
    few = F.broadcast(table.join(frequent, key, "left_semi"))
    return rows.join(few, key).unionByName(rows.join(frequent, key, "left_anti").join(table, key))
