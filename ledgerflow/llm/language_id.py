"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions, labels every position with a
distribution over the languages, and a document's probabilities are the mean
over its positions. A gate per unit decides how much of the state each byte
replaces. Training is plain backpropagation through time in numpy on a bounded
sample of labelled passages; prediction reads whole texts, cut into windows
that run side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus
from ledgerflow.llm.words import text_bytes

UNKNOWN = "und"
#: Bytes that one pass of the network reads in a row.
WINDOW = 64
#: Windows that run side by side.
LANES = 4096
#: Texts that are copied and read at once.
SLICE = 1024
#: Labelled passages to learn from, at most.
SAMPLE_ROWS = 4000
UNITS = 8


@dataclass
class Direction:
    """Weights of one reading direction: the first half of the rows are gates, the second candidates."""

    byte: np.ndarray  # (2 * units, 256)
    state: np.ndarray  # (2 * units, units)

    def run(self, inputs: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """States after each step for bytes of shape (steps, lanes); with ``keep`` also the activations."""
        units, (steps, lanes) = self.state.shape[1], inputs.shape
        states = np.zeros((steps + 1, units, lanes), dtype=np.float32)
        kept = np.empty((steps, 2 * units, lanes), dtype=np.float32) if keep else None
        for t in range(steps):
            a = self.state @ states[t]
            a += self.byte.take(inputs[t], axis=1)
            np.tanh(a, out=a)
            a[:units] += 1
            a[:units] *= 0.5
            if kept is not None:
                kept[t] = a
            step = a[units:]
            change = step - states[t]
            change *= a[:units]
            np.add(states[t], change, out=states[t + 1])
        return states, kept

    def gradients(self, inputs: np.ndarray, states: np.ndarray, kept: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time; ``outer`` is the loss gradient at each step's state."""
        units, (steps, lanes) = self.state.shape[1], inputs.shape
        d_byte, d_state = np.zeros_like(self.byte), np.zeros_like(self.state)
        back = np.zeros((units, lanes), dtype=np.float32)
        for t in range(steps - 1, -1, -1):
            gate, candidate = kept[t, :units], kept[t, units:]
            back = back + outer[t]
            da = np.concatenate([back * (candidate - states[t]) * 2 * gate * (1 - gate), back * gate * (1 - candidate**2)])
            d_state += da @ states[t].T
            for row in range(2 * units):
                d_byte[row] += np.bincount(inputs[t], weights=da[row], minlength=256)
            back = back * (1 - gate) + self.state.T @ da
        d_byte[:, 0] = 0
        return d_byte, d_state


@dataclass
class LanguageModel:
    """Both directions and the layer that labels positions."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray  # (languages, 2 * units + 1)

    def weights(self) -> list[np.ndarray]:
        return [self.forward.byte, self.forward.state, self.backward.byte, self.backward.state, self.output]

    def positions(self, inputs: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Language probabilities of every position, shape (steps, languages, lanes)."""
        ahead, kept_ahead = self.forward.run(inputs, keep)
        behind, kept_behind = self.backward.run(inputs[::-1], keep)
        units = ahead.shape[1]
        p = self.output[:, :units] @ ahead[1:]
        p += self.output[:, units:-1] @ behind[:0:-1]
        p += self.output[:, -1:]
        p -= p.max(axis=1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        return p, (ahead, kept_ahead, behind, kept_behind)

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean position probabilities of each text, shape (texts, languages); zeros without text."""
        sizes = np.diff(offsets)
        windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), windows)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = offsets[:-1][owner] + inner * WINDOW
        lengths = np.minimum(WINDOW, offsets[1:][owner] - starts)
        totals = np.zeros((len(sizes), len(self.languages)))
        steps = np.arange(WINDOW)[:, None]
        for i in range(0, len(owner), LANES):
            at, size = starts[i : i + LANES], lengths[i : i + LANES]
            inside = steps < size
            p, _ = self.positions(np.where(inside, data[np.minimum(at + steps, len(data) - 1)], 0))
            sums = np.einsum("tkn,tn->kn", p, inside.astype(np.float32))
            for k in range(len(self.languages)):
                totals[:, k] += np.bincount(owner[i : i + LANES], weights=sums[k], minlength=len(sizes))
        return totals / np.maximum(sizes, 1)[:, None]


def train(passages: list[bytes], labels: list[str], epochs: int = 8, seed: int = 1) -> LanguageModel:
    """Fit a model on labelled passages by Adam on the positions' cross entropy."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    model = LanguageModel(
        languages,
        Direction(draw(2 * UNITS, 256), draw(2 * UNITS, UNITS)),
        Direction(draw(2 * UNITS, 256), draw(2 * UNITS, UNITS)),
        draw(len(languages), 2 * UNITS + 1),
    )
    pieces = [(p[i : i + WINDOW], languages.index(y)) for p, y in zip(passages, labels, strict=True) for i in range(0, len(p), WINDOW)]
    sizes = np.array([len(p) for p, _ in pieces])
    inputs = np.frombuffer(b"".join(p.ljust(WINDOW, b"\0") for p, _ in pieces), np.uint8).reshape(-1, WINDOW).T.astype(np.int64)
    short = rng.random(len(pieces)) < 0.3  # short texts occur too
    sizes[short] = np.minimum(sizes[short], rng.integers(3, WINDOW, short.sum()))
    inside = np.arange(WINDOW)[:, None] < sizes
    inputs = np.where(inside, inputs, 0)
    for side in (model.forward, model.backward):
        side.byte[:UNITS, 0] = -20  # closes the gates on padding
    wanted = np.array([y for _, y in pieces])
    share = np.bincount(wanted, minlength=len(languages))
    balance = np.sqrt(len(wanted) / len(languages) / np.maximum(share, 1)).astype(np.float32)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(wanted))
        for i in range(0, len(order), 512):
            pick = order[i : i + 512]
            x, y = inputs[:, pick], wanted[pick]
            p, (ahead, kept_ahead, behind, kept_behind) = model.positions(x, keep=True)
            p[:, y, np.arange(len(y))] -= 1
            p *= (inside[:, pick] * balance[y] / WINDOW / len(y)).astype(np.float32)[:, None]
            both = np.concatenate([ahead[1:], behind[:0:-1], np.ones_like(ahead[1:, :1])], axis=1)
            outer = np.einsum("ku,tkn->tun", model.output[:, :-1], p)
            slopes = [
                *model.forward.gradients(x, ahead, kept_ahead, outer[:, :UNITS]),
                *model.backward.gradients(x[::-1], behind, kept_behind, outer[::-1, UNITS:]),
                np.einsum("tkn,tun->ku", p, both),
            ]
            step += 1
            for w, g, (m, v) in zip(model.weights(), slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def training_sample(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[bytes], list[str]]:
    """A random passage of up to 256 characters from at most ``rows`` different labelled texts, drawn by hash.

    Copies of a text count as one, so no frequent text can fill the sample.
    """
    at = F.pmod("spread", F.greatest(F.length("text") - 255, F.lit(1))).cast("int") + 1
    texts = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang", F.xxhash64("text").alias("spread"))
    share = 1.2 * rows / max(texts.agg(F.approx_count_distinct("spread", 0.02)).first()[0], 1)
    few = texts if share >= 1 else texts.where(F.col("spread") < int(2**64 * share) - 2**63)
    found = (
        few.groupBy("spread").agg(F.min(F.struct("lang", F.col("text").substr(at, F.lit(256)).alias("passage"))).alias("one"))
        .orderBy("spread").limit(rows).select("one.*").collect()
    )
    return [r["passage"].encode() for r in found], [r["lang"] for r in found]


def predicted(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang_pred`` and ``score`` (its probability) for a text of any length.

    Texts that are null or have no letter get ``und`` with score 0, and so does
    every text if there was nothing to learn from (``model`` is None). Only
    texts go to Python; the other columns of a table stay where they are.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.arrow_udf("lang_pred string, score double")
    def read(texts: pa.Array) -> pa.Array:
        p = np.concatenate([np.zeros((0, len(model.languages))), *(model.documents(*text_bytes(texts.slice(i, SLICE))) for i in range(0, len(texts), SLICE))])
        best = pa.array(model.languages, pa.string()).take(pa.array(p.argmax(axis=1)))
        return pa.StructArray.from_arrays([best, pa.array(np.minimum(p.max(axis=1), 1.0))], names=["lang_pred", "score"])

    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(letters, read(F.when(letters, text))).otherwise(nothing)


def identify(docs: DataFrame, model: LanguageModel | None, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score`` of each text (see ``predicted``)."""
    return docs.select(*keep, predicted(F.col("text"), model).alias("_found")).select(*keep, "_found.*")


def in_known_language(docs: DataFrame, labelled: DataFrame, least: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``least`` probability, with all columns.

    Texts without a letter go; everything in one of the learned languages stays.
    """
    return docs.where(predicted(F.col("text"), fit(labelled))["score"] >= least)


def fit(labelled: DataFrame) -> LanguageModel | None:
    """A model learned from ``text`` and ``lang``; None when no row has both."""
    passages, labels = training_sample(labelled)
    return train(passages, labels) if passages else None


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents``, learned from three quarters of them."""
    docs = read_corpus(spark, folder, "documents").withColumn("held_out", held_out(2, 4))
    return identify(docs, fit(docs.where(~F.col("held_out"))), "doc_id", "held_out").select("doc_id", "held_out", "lang_pred", "score")
