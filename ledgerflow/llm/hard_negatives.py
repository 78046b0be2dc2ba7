"""Hard negatives: rows of another label that lie almost as close to an anchor as its positives.

Scores are exact integer inner products. Matrix products run in float32, which
is fast but holds only 24 bits, so the matrices are taken modulo several small
primes: each product of residues is exact, and the signed score follows from its
residues by Chinese remaindering.

Anchors meet all rows in tiles: anchors and rows are both dealt into groups of
bounded size, and each pair of groups is one task's work. A tile sends on only
the few rows per anchor that can still be chosen. The first pass finds each
anchor's positives, the second the negatives inside each positive's score window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus, stored

#: Odd primes below 256: with up to 1,024 columns the products of residues add up to less than 2**24.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
COLUMNS_AT_ONCE = 1024
#: Whole-number components from here on count as not finite, since their scores might not fit in 64 bits.
LARGEST = 1 << 24
#: Anchors, and rows, in one tile, at most about.
TILE_ROWS = 1 << 19
#: Rows that are worth a tile of their own.
LEAST_ROWS = 1 << 12
#: Anchors and rows multiplied at once.
BLOCK = (256, 4096)


def primes_for(bound: int) -> tuple[int, ...]:
    """As many primes as scores between ``-bound`` and ``bound`` need."""
    product = 1
    for n, p in enumerate(PRIMES, 1):
        product *= p
        if product > 4 * bound:
            return PRIMES[:n]
    raise ValueError(f"scores up to {bound} do not fit in 64 bits")


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p``, around zero."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


def residues(matrix: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """An integer matrix modulo each prime, as float32 around zero."""
    return [((matrix + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """All inner products of the rows of two matrices, given by their residues."""
    digits: list[np.ndarray] = []
    for a, b, p in zip(left, right, primes, strict=True):
        r = np.zeros((len(a), len(b)), dtype=np.float32)
        for i in range(0, a.shape[1], COLUMNS_AT_ONCE):
            r = _centred(r + _centred(a[:, i : i + COLUMNS_AT_ONCE] @ b[:, i : i + COLUMNS_AT_ONCE].T, p), p)
        for digit, q in zip(digits, primes, strict=False):  # what is left above the digits found so far
            r = _centred((r - digit) * np.float32(pow(q, -1, p)), p)
        digits.append(r)
    total = digits[-1].astype(np.int64)
    for digit, p in reversed(list(zip(digits[:-1], primes, strict=False))):
        total = total * p + digit.astype(np.int64)
    return total


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    vectors = column.combine_chunks()
    vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class Best:
    """The best rows per group: highest score first, ties by the rows' order."""

    def __init__(self, most: int) -> None:
        self.most = most
        self.found: list[tuple[np.ndarray, ...]] = []

    def add(self, group: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        if len(group):
            order = np.lexsort((row, -score, group))
            group, row, score = group[order], row[order], score[order]
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            chosen = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)])) < self.most
            self.found.append((group[chosen], row[chosen], score[chosen]))

    def all(self) -> tuple[np.ndarray, ...]:
        found, self.found = self.found, []
        if found:
            self.add(*(np.concatenate(c) for c in zip(*found, strict=True)))
            return self.found[0]
        return (np.zeros(0, np.int64),) * 3


class Tile:
    """Some anchors and some rows, both in ascending order of ``vec_id`` with null last."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, width: int, primes: tuple[int, ...]) -> None:
        by_id = [("vec_id", "ascending"), ("_row", "ascending")]
        self.anchors, self.rows, self.primes = anchors.sort_by(by_id), rows.sort_by(by_id), primes
        self.left, self.right = _matrix(self.anchors.column("vector"), width), _matrix(self.rows.column("vector"), width)
        numbers = lambda table, name: table.column(name).to_numpy()
        self.own, self.other = numbers(self.anchors, "_row"), numbers(self.rows, "_row")
        self.label, self.other_label = numbers(self.anchors, "label"), numbers(self.rows, "label")

    def scores(self, some: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scores of the anchors ``some`` with the rows ``others``, a block at a time."""
        for j in range(0, len(others), BLOCK[1]):
            right = others[j : j + BLOCK[1]]
            values = residues(self.right[right], self.primes)
            for i in range(0, len(some), BLOCK[0]):
                left = some[i : i + BLOCK[0]]
                yield left, right, exact_products(residues(self.left[left], self.primes), values, self.primes)

    def positives(self, most: int) -> tuple[np.ndarray, ...]:
        """Per anchor the best other rows of its label."""
        best = Best(most)
        for label in np.unique(self.label):
            for left, right, scores in self.scores(np.flatnonzero(self.label == label), np.flatnonzero(self.other_label == label)):
                least = np.iinfo(np.int64).min
                scores[self.own[left][:, None] == self.other[right]] = least
                bar = np.partition(scores, -most, axis=1)[:, -most] if scores.shape[1] > most else np.full(len(left), least)
                i, j = np.nonzero((scores >= bar[:, None]) & (scores > least))
                best.add(left[i], right[j], scores[i, j])
        return best.all()

    def negatives(self, low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
        """Per anchor and score window the best rows of another label inside it; groups are numbered anchor by anchor."""
        windows = low.shape[1]
        best = Best(most)
        for left, right, scores in self.scores(np.arange(len(self.own)), np.arange(len(self.other))):
            inside = (scores >= low[left].min(axis=1)[:, None]) & (scores <= high[left].max(axis=1)[:, None])
            i, j = np.nonzero(inside)
            different = self.label[left[i]] != self.other_label[right[j]]
            i, j = i[different], j[different]
            found = scores[i, j]
            for w in range(windows):
                fits = (found >= low[left[i], w]) & (found <= high[left[i], w])
                best.add(left[i[fits]] * windows + w, right[j[fits]], found[fits])
        return best.all()


def percent_of(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of whole numbers, rounded down or ``up``, without overflow."""
    whole, rest = np.divmod(scores, 100)
    return whole * percent + (-(-rest * percent // 100) if up else rest * percent // 100)


def _tiles(anchors: DataFrame, rows: DataFrame, groups: int, blocks: int, work: Callable, schema: str) -> DataFrame:
    """Run ``work`` on every pair of a group of anchors and a block of rows."""
    deal = lambda parts: F.pmod(F.xxhash64("_row"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = anchors.withColumn("_group", deal(groups)).withColumn("_block", every(blocks))
    right = rows.withColumn("_block", deal(blocks)).withColumn("_group", every(groups))
    return left.groupBy("_group", "_block").cogroup(right.groupBy("_group", "_block")).applyInArrow(work, schema)


def _ranked(found: DataFrame, most: int, *group: str) -> DataFrame:
    """The best rows of each group over all tiles, with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "_row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Rows that can be compared, with each component as ``floor(scale * x)``.

    Rows with a null ``label`` or ``embedding`` are left out, and so are those
    with a component that is null, not finite or beyond ``LARGEST`` after scaling.
    """
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & fits).withColumn(
        "vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    )


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and positive the nearest rows of another label inside a score window.

    ``vectors`` has ``vec_id``, a whole number as ``label``, and ``vector`` (whole numbers below
    ``LARGEST``); the rows for which ``anchor`` holds are compared with all rows.
    An anchor's positives are the ``positives`` best other rows of its label; a
    negative scores at least ``low`` and at most ``high`` percent of the
    positive's score. Ties go to the smaller ``vec_id``, null last, and repeated
    rows count each. Missing components of shorter vectors count as zero.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; pairs without a negative give no row.
    """
    whole = lambda c: F.col(c).cast("long").alias(c)
    rows = stored(
        vectors.select(whole("vec_id"), whole("label"), "vector", F.coalesce(anchor, F.lit(False)).alias("anchor"), F.monotonically_increasing_id().alias("_row")),
        "comparable-vectors",
    )
    largest = F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))
    n, n_anchors, width, most = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector")), largest).first()
    width, most = width or 0, most or 0
    primes = primes_for(width * most * most)
    kind = "array<smallint>" if most < 1 << 15 else "array<int>"
    rows = rows.withColumn("vector", F.col("vector").cast(kind))
    groups = max(1, ceil(n_anchors / TILE_ROWS))
    # More blocks let more tasks work, but each holds a copy of the anchors; those stay fewer than the rows.
    blocks = max(1, ceil(n / TILE_ROWS), min(ceil(n / LEAST_ROWS), n * groups // max(n_anchors, 1)))
    anchors, others = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        tile = Tile(left, right, width, primes)
        at, row, score = tile.positives(positives)
        return pa.table({"anchor": tile.own[at], "vec_id": tile.rows.column("vec_id").take(row), "_row": tile.other[row], "score": score})

    near = _ranked(_tiles(anchors, others, groups, blocks, find_positives, "anchor long, vec_id long, _row long, score long"), positives, "anchor")
    near = near.groupBy(F.col("anchor").alias("_row")).agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    anchors = stored(anchors.join(near, "_row").withColumns({"ids": F.col("near.vec_id"), "scores": F.col("near.score")}).drop("near"), "anchors")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        tile = Tile(left, right, width, primes)
        scores = _matrix(tile.anchors.column("scores"), positives)
        missing = np.arange(positives) >= tile.anchors.column("scores").combine_chunks().value_lengths().to_numpy()[:, None]
        floor, ceiling = percent_of(scores, low, up=True), percent_of(scores, high, up=False)
        floor[missing], ceiling[missing] = np.iinfo(np.int64).max, np.iinfo(np.int64).min
        group, row, score = tile.negatives(floor, ceiling, negatives)
        return pa.table({
            "anchor": tile.own[group // positives], "place": group % positives,
            "vec_id": tile.rows.column("vec_id").take(row), "_row": tile.other[row], "score": score,
        })

    found = _ranked(
        _tiles(anchors.drop("ids"), others, groups, blocks, find_negatives, "anchor long, place long, vec_id long, _row long, score long"),
        negatives, "anchor", "place",
    )
    place = F.col("place").cast("int")
    return found.join(anchors.select(F.col("_row").alias("anchor"), F.col("vec_id").alias("anchor_id"), "ids", "scores"), "anchor").select(
        "anchor_id", F.get("ids", place).alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.get("scores", place).alias("positive_score"), F.col("score").alias("negative_score"),
    )


def hard_negative_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives in all ``embeddings`` for every fiftieth row.

    Every seventh row gets the next label first, which gives the anchors
    near rows that carry another label.
    """
    vectors = whole_vectors(read_corpus(spark, folder, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)
