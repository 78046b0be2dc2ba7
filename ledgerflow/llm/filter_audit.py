"""How quality filters interact: what each would remove before, after and without the others.

Five filters can run in 120 orders. A document survives a set of filters when
it fails none of them, and there are 32 such sets, so each document becomes a
32-bit word: bit ``s`` tells whether it survives the set ``s``. Adding up the
words bit by bit gives the survivors of every set, and all figures of all orders
follow from those 32 counts. The words are added with carry-save adders: three
words become a word of sums and a word of carries worth twice as much, until
few are left to read.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus, stored

#: Too short, repetitive, loud, full of symbols, and a copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
SETS = 1 << len(FILTERS)
#: Bytes of text whose words are split at once.
PIECE = 1 << 20

_UPPER = bytes(range(65, 91))
_SYMBOLS = re.compile(rb"[#$%&*|]")
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: The survival word of each combination of failed filters.
SURVIVAL = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], dtype=np.uint32)


def count_words(data: bytes) -> tuple[int, int]:
    """The number of words in UTF-8 bytes and of different ones."""
    total, seen, start = 0, set(), 0
    while start < len(data):
        cut = _SPACE.search(data, start + PIECE)
        end = cut.start() if cut else len(data)
        words = data[start:end].split()
        total += len(words)
        seen.update(words)
        start = end
    return total, len(seen)


def failed_filters(text: str) -> int:
    """The filters A to D that a text fails, one bit each from the lowest."""
    data = text.encode()
    words, different = count_words(data)
    upper = len(data) - len(data.translate(None, _UPPER))
    return (
        (words < LEAST_WORDS)
        | (100 * different < 50 * words) << 1
        | (100 * upper > 2 * len(text)) << 2
        | (_SYMBOLS.search(data) is not None) << 3
    )


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, by carry-save addition."""
    counts, worth = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * third :]])
        for word in words:
            counts += worth * ((int(word) >> np.arange(32)) & 1)
        words = np.concatenate(carries) if carries else words[:0]
        worth *= 2
    return counts


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, digests = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            failed.append(failed_filters(text))
            digests.append(hashlib.sha256(text.encode()).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
            names=["doc_id", "part", "failed", "digest"],
        )


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each set of filters per part, among all documents, good ones and toxic ones."""
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        owner = parts.indices.to_numpy(zero_copy_only=False)
        order = np.argsort(owner, kind="stable")
        words = SURVIVAL[batch.column("failed").to_numpy()][order]
        marks = [np.ones(len(owner), bool), *(batch.column(c).to_numpy(zero_copy_only=False)[order] for c in ("good", "toxic"))]
        cuts = np.searchsorted(owner[order], np.arange(len(parts.dictionary) + 1))
        counts = [[positional_counts(words[a:b][mark[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for mark in marks]
        yield pa.RecordBatch.from_arrays(
            [parts.dictionary, *(pa.array(c, pa.list_(pa.int64())) for c in counts)], names=["part", "alive", "good", "toxic"]
        )


def order_steps(alive: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """The figures of every step of every filter order, from the survivors of each set."""
    n = len(FILTERS)
    shapley = [
        sum(
            math.factorial(size := s.bit_count()) * math.factorial(n - 1 - size) * int(alive[s] - alive[s | 1 << f])
            for s in range(SETS) if not s >> f & 1
        )
        for f in range(n)
    ]
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, f in enumerate(order, 1):
            after, others = before | 1 << f, (SETS - 1) & ~(1 << f)
            removed = alive[before] - alive[after]
            rows.append((
                "".join(FILTERS[i] for i in order), step, alive[after], removed, alive[0] - alive[1 << f] - removed,
                alive[others] - alive[SETS - 1], good[before] - good[after], toxic[before] - toxic[after], shapley[f],
            ))
            before = after
    return rows


_STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
_STEP_KINDS = (pa.string(), pa.int32(), *[pa.int64()] * 7)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _STEPS.split(", ")]
    for batch in batches:
        for row in batch.to_pylist():
            steps = order_steps(*(np.array(row[c]) for c in ("alive", "good", "toxic")))
            columns = [pa.array(c, k) for c, k in zip(zip(*steps, strict=True), _STEP_KINDS, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(steps), pa.string()), *columns], names=names)


def survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part the documents that survive each of the 32 sets of filters.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. A set of filters is a number with one bit for each
    letter of ``FILTERS``, A lowest. Returns ``part`` and the arrays ``alive``,
    ``good`` (quality 1) and ``toxic`` (toxic 1). Null texts count as empty and a
    null part as an empty string. A document without a label is neither good nor
    toxic, and one with several counts if any says so. Rows without a
    ``doc_id`` come after all others when copies are sought and have no label.
    """
    judged = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"), "text")
        .mapInArrow(_judge, "doc_id long, part string, failed int, digest binary"),
        "filter-failures",
    )
    # The id is part of the join key, so copies of a frequent text spread over all tasks.
    first = judged.groupBy(F.col("digest").alias("text")).agg(F.min("doc_id").alias("first_id"))
    copy = F.when(F.col("text").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    marked = judged.join(first, (F.col("digest") == F.col("text")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left").select(
        "doc_id", "part", (F.col("failed") + copy).alias("failed")
    )
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    mark = lambda c: F.coalesce(F.col(c), F.lit(False)).alias(c)
    counted = marked.join(known, "doc_id", "left").select("part", "failed", mark("good"), mark("toxic")).mapInArrow(
        _survivors, "part string, alive array<long>, good array<long>, toxic array<long>"
    )
    total = lambda c: F.array(*[F.sum(F.col(c)[i]) for i in range(SETS)]).alias(c)
    return counted.groupBy("part").agg(total("alive"), total("good"), total("toxic"))


def filter_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the five filters, per part (see ``survivors`` for the inputs).

    Returns ``part``, ``filter_order``, ``step``, and document counts: ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed earlier), ``unique_fails`` (failing no other filter), ``good_lost``
    and ``toxic_lost`` (removed here), and ``shapley``, what the filter removes
    summed over all orders. An empty table gives no rows.
    """
    return survivors(docs, labels).mapInArrow(_report, _STEPS)


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Filter interactions among all ``documents``, per source."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("part"))
    return filter_orders(docs, read_corpus(spark, folder, "labels"))
