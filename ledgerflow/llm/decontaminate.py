"""Benchmark decontamination by BM25 retrieval.

The test items form an inverted index, and every passage of every training
document is a query against it. Scores are BM25 weights relative to an item's
score for its own text, so one threshold fits all items. Block-max WAND finds
all items above the threshold: it skips items whose terms, by the maxima of
their lists and of blocks within the lists, cannot reach it. A found item
counts as leaked if both its question and its answer overlap the passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import chosen_rows, numbered, numbered_texts, read_corpus
from ledgerflow.llm.words import WordBlock, word_blocks

#: Least share of an item's own BM25 score.
LEAST_SCORE = 0.6
#: Least share of the word trigrams of the question, and of the answer, in the passage.
LEAST_OVERLAP = 0.7
#: Items in one index; more are searched index by index.
INDEX_ITEMS = 20_000
_POSTINGS = 64
#: Equal stretches of the item numbers with maxima of their own, to rule out most passages at once: few first, then more.
_STRETCHES = (16, 256)
#: Most maxima in one table; a large index has fewer and longer stretches.
_MAXIMA = 4_000_000
_K1, _B = 1.2, 0.75
#: Punctuation and symbols at the start or end of a word.
_EDGE_MARKS = r"(?<!\S)[\p{P}\p{S}]++|(?<![\p{P}\p{S}])[\p{P}\p{S}]++(?!\S)"
_LEAK = "item_id long, score double, question_overlap double, answer_overlap double"


class ItemIndex:
    """BM25 lists of test items with block maxima.

    ``items`` are (id, question, answer) texts. Without an answer the last
    third of the words takes its place. Items without words are left out.
    """

    def __init__(self, items: list[tuple[int, str, str | None]]) -> None:
        self.ids: list[int] = []
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        terms, sizes = [], []
        for item, question, answer in items:
            words = _hashes(f"{question or ''} {answer or ''}")
            if not len(words):
                continue
            cut = len(_hashes(question or "")) if answer else -(-2 * len(words) // 3)
            self.ids.append(item)
            self.parts.append((_trigrams(words[:cut]), _trigrams(words[min(cut, len(words) - 1) :])))
            terms.append(words)
            sizes.append(len(words))
        self.longest = max(sizes, default=0)
        owners = np.repeat(np.arange(len(sizes)), sizes)
        every = np.concatenate(terms) if terms else np.zeros(0, np.uint64)
        self.terms, term = np.unique(every, return_inverse=True)
        pairs, counts = np.unique(term * max(len(sizes), 1) + owners, return_counts=True)
        term, items_of = pairs // max(len(sizes), 1), pairs % max(len(sizes), 1)
        found_in = np.bincount(term, minlength=len(self.terms))
        rare = np.log1p((len(sizes) - found_in + 0.5) / (found_in + 0.5))
        length = np.array(sizes, float)[items_of] / max(np.mean(sizes or [1]), 1)
        weights = rare[term] * counts * (_K1 + 1) / (counts + _K1 * (1 - _B + _B * length))
        weights /= np.bincount(items_of, weights=weights)[items_of] if len(weights) else 1
        cuts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.lists = [(items_of[a:b].tolist(), weights[a:b].tolist()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.blocks = [[max(w[i : i + _POSTINGS]) for i in range(0, len(w), _POSTINGS)] for _, w in self.lists]
        self.most = np.array([max(b) for b in self.blocks])
        self.most_by_stretch = []
        for wanted in _STRETCHES:
            n = max(1, min(wanted, _MAXIMA // max(len(self.terms), 1)))
            table = np.zeros((len(self.terms), n), dtype=np.float32)
            np.maximum.at(table, (term, items_of * n // max(len(sizes), 1)), weights)
            self.most_by_stretch.append(table)

    def search(self, terms: list[int], least: float) -> Iterator[tuple[int, float]]:
        """All items whose terms among ``terms`` weigh ``least`` or more, with that weight (block-max WAND)."""
        cursors = [[self.lists[t][0][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            for i, (_, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    pivot = i
                    break
            if pivot < 0:
                return
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            bound, skip_to = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.ids)
            for cursor in cursors[: pivot + 1]:
                items = self.lists[cursor[2]][0]
                at = bisect_left(items, item, cursor[1])
                if at < len(items):
                    block = at // _POSTINGS
                    bound += self.blocks[cursor[2]][block]
                    skip_to = min(skip_to, items[min(len(items), (block + 1) * _POSTINGS) - 1] + 1)
            if bound >= least:
                skip_to = item + 1
                score = 0.0
                for _, at, t in cursors[: pivot + 1]:
                    items, weights = self.lists[t]
                    at = bisect_left(items, item, at)
                    if at < len(items) and items[at] == item:
                        score += weights[at]
                if score >= least:
                    yield item, score
            for cursor in cursors[: pivot + 1]:
                items = self.lists[cursor[2]][0]
                cursor[1] = bisect_left(items, max(skip_to, item + 1), cursor[1])
                cursor[0] = items[cursor[1]] if cursor[1] < len(items) else -1
            cursors = [c for c in cursors if c[0] >= 0]

    def _possible(self, place: np.ndarray, term: np.ndarray, least: float) -> np.ndarray:
        """Passages in which the maxima of some stretch of items reach ``least``; ``place`` is sorted."""
        chosen = np.bincount(place, weights=self.most[term])[place] >= least
        for table in self.most_by_stretch:
            place, term = place[chosen], term[chosen]
            if not len(place):
                break
            starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            sizes = np.diff(np.r_[starts, len(place)])
            chosen = np.repeat(_sums(table, term, starts, sizes).max(axis=1) >= least - 1e-4, sizes)
        return np.unique(place[chosen]) if len(place) else place

    def leaks(self, block: WordBlock, least_score: float, least_overlap: float) -> dict[int, dict[int, tuple[float, float, float]]]:
        """Per text of a block the leaked items with their score and overlaps.

        Passages are twice as long as the longest item and start every such
        length, so every item lies whole in one of them.
        """
        found: dict[int, dict[int, tuple[float, float, float]]] = {}
        if not len(self.terms) or not len(block.hashes):
            return found
        owner = np.repeat(np.arange(len(block)), np.diff(block.bounds))
        at = np.minimum(np.searchsorted(self.terms, block.hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == block.hashes)
        passage = (np.arange(len(owner)) - block.bounds[:-1][owner]) // self.longest
        passages = np.diff(block.bounds) // self.longest + 1
        first = np.cumsum(passages) - passages
        here = first[owner[known]] + passage[known]
        # A passage is a stretch and the one after it, so a word counts for its own stretch and the one before.
        pairs = np.concatenate([here, here[passage[known] > 0] - 1]) * len(self.terms) + np.concatenate([at[known], at[known][passage[known] > 0]])
        pairs = np.sort(pairs)
        pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]]] if len(pairs) else pairs
        place, term = pairs // len(self.terms), pairs % len(self.terms)
        # WAND's first test for all passages at once: without a pivot there is nothing to search.
        for p in self._possible(place, term, least_score):
            text = int(np.searchsorted(first, p, "right")) - 1
            begin = block.bounds[text] + (p - first[text]) * self.longest
            words = None
            for item, score in self.search(term[slice(*np.searchsorted(place, [p, p + 1]))].tolist(), least_score):
                if words is None:
                    passage_words = block.hashes[begin : min(begin + 2 * self.longest, block.bounds[text + 1])]
                    words = [_trigrams(passage_words, n) for n in (1, 2, 3)]
                overlaps = [float(np.isin(part, np.concatenate(words)).mean()) for part in self.parts[item]]
                if min(overlaps) >= least_overlap:
                    best = found.setdefault(text, {})
                    best[self.ids[item]] = max(best.get(self.ids[item], (0.0, 0.0, 0.0)), (min(score, 1.0), *overlaps))
        return found


def _sums(table: np.ndarray, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per group the sum of its rows of ``table``; ``rows[start : start + size]`` are the row numbers of a group.

    Adds the first rows of all groups at once, then the second ones and so on,
    which is faster than adding up group by group when groups are small.
    """
    order = np.argsort(-sizes, kind="stable")
    first, left = starts[order], np.searchsorted(-sizes[order], -np.arange(sizes.max()))
    sums = np.zeros((len(starts), table.shape[1]), dtype=table.dtype)
    for i, n in enumerate(left):  # the n largest groups have a row i
        sums[:n] += table[rows[first[:n] + i]]
    found = np.empty_like(sums)
    found[order] = sums
    return found


def _trigrams(words: np.ndarray, width: int = 3) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of the whole if there are fewer."""
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i]
    return np.unique(runs) if width else np.zeros(1, dtype=np.uint64)


def _hashes(text: str) -> np.ndarray:
    return next(word_blocks(pa.array([text], pa.string()), fold_case=True)).hashes


def bare_words(text: Column) -> Column:
    """A text without the marks at the edges of its words; a word of marks only goes, unless the text has no other."""
    bare = F.regexp_replace(text, _EDGE_MARKS, "")
    return F.when(bare.rlike(r"\S"), bare).otherwise(text)


def leaked_items(docs: DataFrame, items: DataFrame, *keep: str, least_score: float = LEAST_SCORE, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """The test items that occur in documents.

    ``items`` has ``item_id``, ``text`` (the question, or question and answer)
    and optionally ``answer``. Returns the columns ``keep`` of ``docs`` with
    ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``, one row
    per document and item found in it. Null texts hold nothing. Words are
    compared with A-Z in lower case and without marks at their edges, so that
    ``end.`` and ``(End)`` are the same word.
    """
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), bare_words(F.col("text")).alias("text"), bare_words(answer).alias("answer"))
    groups = max(1, -(-items.count() // INDEX_ITEMS))
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep), _LEAK])
    found = None
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        index = ItemIndex([tuple(r) for r in sorted(part, key=lambda r: (r[0] is None, r))] if part else [])

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (block.first + text, item, *figures)
                    for block in word_blocks(batch.column("text"), fold_case=True)
                    for text, leaks in index.leaks(block, least_score, least_overlap).items()
                    for item, figures in leaks.items()
                ]
                at, *columns = zip(*rows, strict=True) if rows else [()] * 5
                kept = batch.select(list(keep)).take(pa.array(at, pa.int64()))
                kinds = (pa.int64(), *[pa.float64()] * 3)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                    names=[*keep, "item_id", "score", "question_overlap", "answer_overlap"],
                )

        more = docs.select(*keep, bare_words(F.col("text")).alias("text")).mapInArrow(run, schema)
        found = more if found is None else found.unionByName(more)
    return found


def without_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no test item occurs, with all columns."""
    rows = numbered(docs, "decontamination-rows")
    leaked = leaked_items(numbered_texts(rows), items, "_row").select("_row").distinct()
    return chosen_rows(rows, leaked, "leaked-rows", "left_anti").select("document.*")


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` items that occur in ``documents``: one row per document and item."""
    return leaked_items(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"), "doc_id")
