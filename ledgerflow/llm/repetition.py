"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Text that repeats itself is a mark of menus, spam and broken extraction. For
several n-gram lengths, rolling hashes find the n-grams that occur twice or more
in a text, and the share of characters under them is compared with a limit.
Short n-grams are judged by the most frequent one alone, since ordinary prose
repeats some of them. Lines are compared in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus
from ledgerflow.llm.words import WordBlock, mixed, range_hashes, word_blocks

#: Largest percentage of the characters in words that the most frequent n-gram of a length may cover.
TOP_LIMITS = {2: 20, 3: 18, 4: 16}
#: Largest percentage of the characters in words that all repeated n-grams of a length may cover.
REPEATED_LIMITS = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}
#: Largest percentage of characters in words that repeated lines may hold.
LINE_LIMIT = 20
LEAST_WORDS = 50
#: Largest percentage of words in repeated windows of three words.
REPEATED_WORDS_LIMIT = 50

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEW_LINE = 10


class TextRepeats:
    """Repeated n-grams and lines of each text of a block."""

    def __init__(self, block: WordBlock) -> None:
        self.block = block
        self.n_words = np.diff(block.bounds)
        letters = np.zeros(len(block.data) + 1, dtype=np.int64)
        np.cumsum((block.data & 0xC0) != 0x80, out=letters[1:])  # characters before each byte
        self.word_sums = np.r_[0, np.cumsum(letters[block.ends] - letters[block.starts])]
        self.word_chars = np.diff(self.word_sums[block.bounds])
        self.owner = np.repeat(np.arange(len(block)), self.n_words)

    def symbols(self) -> np.ndarray:
        """Symbol characters per text."""
        return np.diff(np.searchsorted(np.flatnonzero(_SYMBOL[self.block.data]), self.block.offsets))

    def groups(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows of ``width`` words that occur twice or more in their text: first word, group and text, by group."""
        at, hashes = self.block.windows(width)
        text = self.owner[at]
        order = np.lexsort((at, hashes, text))
        at, hashes, text = at[order], hashes[order], text[order]
        same = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        repeated = np.r_[False, same] | np.r_[same, False] if len(at) else np.zeros(0, dtype=bool)
        number = np.cumsum(np.r_[True, ~same]) if len(at) else at
        return at[repeated], number[repeated], text[repeated]

    def covered(self, at: np.ndarray, width: int) -> np.ndarray:
        """Which words lie in a window that starts at one of the words ``at``."""
        change = np.bincount(at, minlength=len(self.owner) + 1)[: len(self.owner) + 1]
        change -= np.bincount(at + width, minlength=len(self.owner) + 1)
        return np.cumsum(change[:-1]) > 0

    def per_text(self, words: np.ndarray) -> np.ndarray:
        """How many characters the chosen words have in each text."""
        sums = np.r_[0, np.cumsum(np.diff(self.word_sums) * words)]
        return np.diff(sums[self.block.bounds])

    def top_chars(self, width: int) -> np.ndarray:
        """Characters in the occurrences of the n-gram that covers most, per text.

        Occurrences that overlap count the characters they share once.
        """
        best = np.zeros(len(self.block), dtype=np.int64)
        at, number, text = self.groups(width)
        if len(at):
            # Windows of a group stand in order, so each adds what the one before it does not cover.
            begin = at.copy()
            follows = number[1:] == number[:-1]
            begin[1:][follows] = np.maximum(at[1:], at[:-1] + width)[follows]
            chars = self.word_sums[at + width] - self.word_sums[begin]
            starts = np.flatnonzero(np.r_[True, ~follows])
            np.maximum.at(best, text[starts], np.add.reduceat(chars, starts))
        return best

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text the lines with a word that equal an earlier one, and the characters of their words."""
        block = self.block
        breaks = np.flatnonzero(block.data == _NEW_LINE)
        starts = np.sort(np.r_[block.offsets[:-1], breaks + 1])  # an empty text adds a line without words
        ends = np.sort(np.r_[breaks, block.offsets[1:]])
        first, last = np.searchsorted(block.starts, starts), np.searchsorted(block.starts, ends)
        filled = last > first
        starts, ends, first, last = starts[filled], ends[filled], first[filled], last[filled]
        text = self.owner[first]
        hashes = mixed(range_hashes(block.data, starts, ends, table=_LINE_VALUES) + (ends - starts).astype(np.uint64))
        order = np.lexsort((starts, hashes, text))
        again = np.zeros(len(order), dtype=bool)
        again[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
        count = lambda weights: np.bincount(text[again], weights=weights, minlength=len(block)).astype(np.int64)
        return count(None), count((self.word_sums[last] - self.word_sums[first])[again])

    def passes(self, line_chars: np.ndarray) -> np.ndarray:
        """Whether each text stays within all limits on repetition."""
        found = [(self.top_chars(width), limit) for width, limit in TOP_LIMITS.items()]
        found += [(self.per_text(self.covered(self.groups(width)[0], width)), limit) for width, limit in REPEATED_LIMITS.items()]
        found.append((line_chars, LINE_LIMIT))
        return np.logical_and.reduce([100 * chars <= limit * self.word_chars for chars, limit in found])


_LINE_VALUES = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64)
_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def _judge(block: WordBlock) -> tuple[np.ndarray, ...]:
    repeats = TextRepeats(block)
    n_words = repeats.n_words
    n_lines, line_chars = repeats.lines()
    in_windows = np.r_[0, np.cumsum(repeats.covered(repeats.groups(3)[0], 3))]
    n_repeat = np.diff(in_windows[block.bounds])
    failed = (n_words < LEAST_WORDS) | (100 * n_repeat > REPEATED_WORDS_LIMIT * n_words)
    return n_words, repeats.word_chars, repeats.symbols(), n_lines, n_repeat, failed, ~failed & repeats.passes(line_chars)


def judged(docs: DataFrame) -> DataFrame:
    """Judge every text of ``docs`` (``doc_id``, ``text``) by the repetition rules.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in windows of three words found twice or
    more), ``base_failed`` (too few words, or too many in such windows) and
    ``kept`` (neither that nor any limit on repeated n-grams and lines broken).
    Null texts have no words and fail. Texts are read whole; a very long one
    takes some ten times its size in memory. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text")):
                ids = batch.column("doc_id").slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, _judge(block))], names=["doc_id", *_COLUMNS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _COLUMNS[:5])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {counts}, base_failed boolean, kept boolean")


def repetition_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition rules on all ``documents``."""
    return judged(read_corpus(spark, folder, "documents"))
