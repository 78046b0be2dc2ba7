"""Document quality learned from preference pairs.

Every labelled good text should score above every labelled poor one. The
Bradley-Terry model gives the chance that one text beats another as the
logistic function of their score difference, and scores are linear in features
of the text. Fitting minimises the logistic loss over all pairs of a good and a
poor text. A text's part in it depends only on its own score and on how the
scores of the other kind are distributed, so each step counts scores in narrow
bins and then reads every labelled text once, and no pair is formed. The cut
between good and poor is the quantile of the learned scores at the share of poor
texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.language_id import held_out
from ledgerflow.llm.tables import read_corpus, stored
from ledgerflow.llm.words import WordBlock, word_blocks

#: Bins in which scores are counted.
SCORE_BINS = 4096
#: Weight of the squared model weights in the loss.
_RIDGE = 0.002
#: The score at the cut between poor and good texts.
CUT_SCORE = 0.3

_SYMBOLS = [b for b in range(33, 127) if not chr(b).isalnum()]
#: Groups of bytes whose shares are features: lower case, upper case, digits, line breaks, non-ASCII, each symbol.
_GROUPS = np.zeros(256, dtype=np.int64)
_GROUPS[97:123], _GROUPS[65:91], _GROUPS[48:58], _GROUPS[10], _GROUPS[128:] = 1, 2, 3, 4, 5
_GROUPS[_SYMBOLS] = np.arange(6, 6 + len(_SYMBOLS))
_N_GROUPS = 6 + len(_SYMBOLS)
N_FEATURES = _N_GROUPS + 8


def text_features(block: WordBlock) -> np.ndarray:
    """Features of each text of a block, shape (texts, features); zeros for texts without words."""
    n = len(block)
    words = np.diff(block.bounds)
    owner = np.repeat(np.arange(n), words)
    sizes = np.diff(block.offsets)
    counts = np.bincount(np.repeat(np.arange(n), sizes) * _N_GROUPS + _GROUPS[block.data], minlength=n * _N_GROUPS)
    shares = counts.reshape(n, _N_GROUPS) / np.maximum(sizes, 1)[:, None]
    per_text = lambda x: np.bincount(owner, weights=x, minlength=n) / np.maximum(words, 1)
    lengths = (block.ends - block.starts).astype(float)
    same = lambda gap: np.r_[np.zeros(min(gap, len(owner)), bool), (block.hashes[gap:] == block.hashes[:-gap]) & (owner[gap:] == owner[:-gap])]
    order = np.lexsort((block.hashes, owner))
    repeated = np.r_[False, (block.hashes[order][1:] == block.hashes[order][:-1]) & (owner[1:] == owner[:-1])] if len(owner) else owner
    mean = per_text(lengths)
    last = block.data[block.ends - 1] if len(owner) else np.zeros(0, np.uint8)
    extra = [
        np.log1p(words) / 10,
        mean / 10,
        np.sqrt(np.maximum(per_text(lengths**2) - mean**2, 0)) / 10,
        per_text(same(1)),
        per_text(same(2)),
        per_text(repeated),
        per_text(lengths == 1),
        per_text((last < 128) & (_GROUPS[last] >= 6)),
    ]
    return np.column_stack([np.sqrt(shares), *extra])


@dataclass
class QualityModel:
    """Weights on standardised features, the cut between poor and good scores, and how many poor and good texts were learned from."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0
    texts: tuple[float, float] = (0.0, 0.0)

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -6, 6)

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.standard(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, equal to ``CUT_SCORE`` at the cut."""
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.cut + np.log(CUT_SCORE / (1 - CUT_SCORE)), -40, 40)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.concatenate([text_features(b) for b in word_blocks(batch.column("text"))] or [np.zeros((0, N_FEATURES))])
        values = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), N_FEATURES).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], names=["doc_id", "features"])


def _summed(rows: DataFrame, figures: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``figures(features, good)`` over all ``rows``; each task sends one array. None without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                features = batch.column("features").flatten().to_numpy().reshape(-1, N_FEATURES)
                more = figures(features, batch.column("quality").to_numpy() == 1)
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["sums"])

    parts = [np.array(r["sums"]) for r in rows.select("features", "quality").mapInArrow(run, "sums array<double>").collect()]
    return np.sum(parts, axis=0) if parts else None


def _score_counts(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray, float]:
    """How many poor and good texts score in each bin, and the greatest possible score, where the last bin ends."""
    most = 6 * float(np.abs(model.weights).sum()) + 1e-9

    def figures(features: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.bincount(_bins(model.raw(features), most) + SCORE_BINS * good, minlength=2 * SCORE_BINS).astype(float)

    poor, good = _summed(rows, figures).reshape(2, SCORE_BINS)
    return poor, good, most


def _bins(scores: np.ndarray, most: float) -> np.ndarray:
    return np.clip((scores / most + 1) * SCORE_BINS / 2, 0, SCORE_BINS - 1).astype(np.int64)


def _step(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """The change of the weights towards the least loss, from the slope and curvature over all pairs."""
    poor, good, most = _score_counts(rows, model)
    n_poor, n_good = model.texts
    poor, good = poor / n_poor, good / n_good
    ahead = np.arange(1 - SCORE_BINS, SCORE_BINS) * 2 * most / SCORE_BINS
    wrong = 1 / (1 + np.exp(np.clip(ahead, -40, 40)))  # chance that the text behind wins
    against = lambda others, chance: np.convolve(others, chance)[SCORE_BINS - 1 : 2 * SCORE_BINS - 1]
    slopes = np.stack([against(good, wrong[::-1]), -against(poor, wrong)])
    curves = np.stack([against(good, wrong * (1 - wrong)), against(poor, wrong * (1 - wrong))])

    def figures(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
        x, at = model.standard(features), (is_good.astype(int), _bins(model.raw(features), most))
        share = 1 / np.where(is_good, n_good, n_poor)
        curve = curves[at] * share
        return np.concatenate([
            (slopes[at] * share) @ x, (curve * is_good) @ x, (curve * ~is_good) @ x, [(curve * is_good).sum()], ((x.T * curve) @ x).ravel(),
        ])

    slope, of_good, of_poor, total, square = np.split(_summed(rows, figures), np.cumsum([N_FEATURES] * 3 + [1]))
    # Features of the two texts of a pair count as independent here; that only shortens steps.
    both = np.outer(of_good, of_poor) / max(total[0], 1e-12)
    curvature = square.reshape(N_FEATURES, N_FEATURES) - both - both.T + _RIDGE * np.eye(N_FEATURES)
    return -np.linalg.solve(curvature, slope + _RIDGE * model.weights)


def fit(docs: DataFrame, labels: DataFrame, steps: int = 25) -> QualityModel:
    """Learn from the texts of all rows of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Features are small, so they are joined with the labels and stored, and no
    text is shuffled. Without labels of both kinds every text scores the same.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    features = docs.select("doc_id", "text").mapInArrow(_features, f"doc_id {kind}, features array<double>")
    rows = stored(features.join(known, "doc_id").select("quality", "features"), "quality-features")
    sums = _summed(rows, lambda x, good: np.concatenate([[(~good).sum(), good.sum()], x.sum(axis=0), (x**2).sum(axis=0)]))
    if sums is None:
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES))
    texts, (mean, square) = sums[:2], sums[2:].reshape(2, N_FEATURES) / sums[:2].sum()
    model = QualityModel(mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3, np.zeros(N_FEATURES), texts=(texts[0], texts[1]))
    if not texts.all():
        return model
    for _ in range(steps):
        change = _step(rows, model)
        model.weights = model.weights + change
        if np.abs(change).max() < 0.01:
            break
    poor, good, most = _score_counts(rows, model)
    ends, below = np.linspace(-most, most, SCORE_BINS + 1), np.r_[0, np.cumsum(poor + good)]
    # Between the scores next to the quantile there may be a gap of empty bins.
    low, high = -np.interp(-texts[0], -below[::-1], -ends[::-1]), np.interp(texts[0], below, ends)
    model.cut = float(low + (1 - texts[0] / texts.sum()) * (high - low))
    return model


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``CUT_SCORE`` on) to ``doc_id`` and ``held_out`` of each text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(text_features(b)) for b in word_blocks(batch.column("text"))]
            score = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= CUT_SCORE).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"],
            )

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double, predicted int")


def quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all ``documents``, learned from four fifths of the ``labels``."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", held_out(0, 5))
    labels = read_corpus(spark, folder, "labels").select("doc_id", "quality").where(~held_out(0, 5))
    return scored(docs, fit(docs.where(~F.col("held_out")), labels))
