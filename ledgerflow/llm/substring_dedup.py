"""Removal of passages that an earlier document already has.

Every window of 50 consecutive words gets a Rabin-Karp hash. The hashes are
counted in Spark, in parts by content: a window counts as repeated in a
document when some document with a smaller id has it too. Overlapping repeated
windows merge into maximal intervals of words, which are then cut out.

Each task first settles what its own texts decide, so a window that occurs in
many of them leaves the task once. What travels is 8 bytes per distinct window
and the document's id in as few bytes as the ids need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import read_corpus, stored, text_parts
from ledgerflow.llm.words import WordBlock, mixed, word_blocks

#: Text whose windows are compared in one task, in bytes.
PART_BYTES = 24_000_000
_WINDOWS = "part int, doc_id long, first_id long, id_bytes int, hashes binary, ids binary"
_REPEATS = "doc_id long, hashes binary"


def _repeated(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by hash and id, and in that order which windows a smaller id has too."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
    smallest = np.repeat(ids[starts], np.diff(np.r_[starts, len(hashes)]))
    return order, ids > smallest


def _parts_of(block: WordBlock, at: np.ndarray, width: int, parts: int) -> np.ndarray:
    """The part of the windows that start at the words ``at``.

    It follows from the smallest hash of a short run of words inside the window.
    Equal windows thus meet in one part, and so do most neighbouring windows.
    """
    short = min(8, width)
    starts, hashes = block.windows(short)
    least = np.full(len(block.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    least[starts] = hashes
    size, wanted = 1, width - short + 1
    while 2 * size <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    value = np.minimum(least[at], least[at + wanted - size])
    return (((mixed(value) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def _by_document(hashes: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(ids, kind="stable")
    hashes, ids = hashes[order], ids[order]
    cuts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1], True]) if len(ids) else np.zeros(1, np.int64)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(ids[a]), hashes[a:b].tobytes()


def _hash_windows(width: int, parts: int):
    """Window hashes of each block of texts, dealt to parts by content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for block in word_blocks(batch.column("text")):
                at, hashes = block.windows(width)
                owner = np.searchsorted(block.bounds, at, "right") - 1
                ids = all_ids[block.first + owner]
                order, again = _repeated(hashes, ids)
                rows = [(doc % parts, doc, None, None, found, None) for doc, found in _by_document(hashes[order[again]], ids[order[again]])]
                first = ~again
                first[1:] &= np.diff(hashes[order]) != 0
                chosen = np.sort(order[first])
                part = _parts_of(block, at[chosen], width, parts)
                chosen = chosen[np.argsort(part, kind="stable")]
                hashes, ids = hashes[chosen], ids[chosen]
                cuts = np.r_[0, np.cumsum(np.bincount(part, minlength=parts))]
                for p in np.flatnonzero(np.diff(cuts)):
                    own, mine = ids[cuts[p] : cuts[p + 1]], hashes[cuts[p] : cuts[p + 1]]
                    base = own.min()
                    small = (own - base).astype(np.uint64)
                    kind = np.min_scalar_type(small.max())
                    rows.append((int(p), None, int(base), kind.itemsize, mine.tobytes(), small.astype(kind).tobytes()))
                for i in range(0, len(rows), 4096):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows[i : i + 4096], strict=True), _WINDOW_TYPES, strict=True)],
                        names=["part", "doc_id", "first_id", "id_bytes", "hashes", "ids"],
                    )

    return run


_WINDOW_TYPES = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())


def _find_repeats(table: pa.Table) -> pa.Table:
    """The windows of one part that a smaller id has too, by document; rows already settled pass through."""
    docs, found, hashes, ids = [], [], [], []
    for row in table.to_pylist():
        if row["first_id"] is None:
            docs.append(row["doc_id"])
            found.append(row["hashes"])
        else:
            hashes.append(np.frombuffer(row["hashes"], np.uint64))
            ids.append(np.frombuffer(row["ids"], f"u{row['id_bytes']}").astype(np.int64) + row["first_id"])
    if hashes:
        values, owners = np.concatenate(hashes), np.concatenate(ids)
        order, again = _repeated(values, owners)
        for doc, blob in _by_document(values[order[again]], owners[order[again]]):
            docs.append(doc)
            found.append(blob)
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "hashes": pa.array(found, pa.binary())})


def _cut(width: int):
    """Cut the words under repeated windows out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_texts, counts, spans = [], [], []
            for text, found in zip(batch.column("text"), batch.column("_found"), strict=True):
                words = (text.as_py() or "").encode().split()
                repeated = [np.frombuffer(x, np.uint64) for x in found.as_py() or []]
                cut: list[dict[str, int]] = []
                if repeated:
                    block = next(word_blocks(pa.array([text.as_py()], pa.string())))
                    at, hashes = block.windows(width)
                    at = at[np.isin(hashes, np.concatenate(repeated))]
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    change[at] += 1
                    change[at + width] -= 1
                    covered = np.cumsum(change) > 0
                    edges = np.flatnonzero(np.diff(np.r_[False, covered]))
                    cut = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                counts.append(len(words))
                spans.append(cut)
                for span in reversed(cut):
                    del words[span["start"] : span["end"]]
                kept_texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array(kept_texts, pa.string()),
                ],
                names=["doc_id", "n_words", "removed", "kept_text"],
            )

    return run


def without_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut every word that lies in a window of ``width`` words which a smaller ``doc_id`` has too.

    Windows are judged on the input, not on what is left. Returns one row per
    row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``,
    ``removed`` (intervals of word numbers, end excluded) and ``kept_text``
    (the other words joined by one space). Null texts have no words. Texts
    without an id have no place in the order: they stay whole and remove
    nothing. Rows that repeat an id do not remove each other's words.

    Window hashes have 64 bits, so two different windows are taken for equal
    with a chance of 2**-64 per pair.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    windows = ordered.mapInArrow(_hash_windows(width, text_parts(ordered, PART_BYTES)), _WINDOWS)
    repeats = stored(windows.groupBy("part").applyInArrow(_find_repeats, _REPEATS), "repeated-windows")
    found = repeats.groupBy("doc_id").agg(F.collect_list("hashes").alias("_found"))
    return texts.join(found, "doc_id", "left").select("doc_id", "text", "_found").mapInArrow(
        _cut(width), "doc_id long, n_words long, removed array<struct<start: int, end: int>>, kept_text string"
    )


def substring_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of 50 words and more in all ``documents``: how many words go and the digest of the rest."""
    lengths = F.transform("removed", lambda r: (r["end"] - r["start"]).cast("long"))
    return without_repeated_passages(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"),
    )
