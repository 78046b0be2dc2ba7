"""Token ids in bit-plane files.

Documents are stored in ascending order of ``doc_id``. Consecutive documents
form chunks; a chunk's ids are cut into blocks of fixed size, every block is
transposed so that the ids' lowest bytes come first, then their second bytes
and so on, and each plane is compressed with zstandard. High bytes hardly vary,
so their planes almost vanish. Each chunk carries an index of its documents.

A file is a Parquet file with one row per chunk: Spark's commit protocol then
keeps the output of lost or repeated tasks out of the table, and any reader
finds a document through the index columns without unpacking other chunks.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import PATTERN, tokenizer_file
from ledgerflow.llm.chunks import MEMORY, ChunkEncoder, as_ids
from ledgerflow.llm.tables import read_corpus
from ledgerflow.session import work_dir

#: Ids that are transposed together.
BLOCK = 4096
#: A chunk is closed once it has this many ids.
CHUNK_IDS = 1 << 18
END_ID = 0
_CHUNKS = "file int, chunk int, n_ids long, planes array<binary>, doc_ids array<long>, lengths array<long>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The four compressed byte planes of 32-bit ids, transposed block by block."""
    padded = np.zeros(-(-len(ids) // BLOCK) * BLOCK, dtype="<u4")
    padded[: len(ids)] = ids
    planes = padded.view(np.uint8).reshape(-1, BLOCK, 4).transpose(2, 0, 1)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(np.ascontiguousarray(plane).tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` packed."""
    unpack = zstandard.ZstdDecompressor().decompress
    size = -(-n_ids // BLOCK) * BLOCK
    if not size:
        return np.zeros(0, dtype="<u4")
    data = np.stack([np.frombuffer(unpack(p, max_output_size=size), np.uint8) for p in planes], axis=1)
    return np.ascontiguousarray(data).view("<u4").ravel()[:n_ids]


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(0x100 + n) for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def _coder(tokenizer_json: str) -> tuple[ChunkEncoder, Callable[[str], bytes], list[str]]:
    """The encoder of a Python worker by words, the one for whole texts, and the strings that stand for special tokens.

    Words go straight to the tokenizer's model, which takes half the time of a
    full call, so the file must describe plain byte-level BPE.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_json)
    steps = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(steps, pre_tokenizers.ByteLevel) or steps.add_prefix_space or not steps.use_regex:
        raise ValueError(f"{tokenizer_json} is not a plain byte-level tokenizer")
    letters, tokens = byte_letters(), tokenizer.model.tokenize

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    space = letters[0x20]

    def word(match: str) -> bytes:
        plain = match.isascii() and match.isprintable()
        spelled = match.replace(" ", space) if plain else match.encode().decode("latin-1").translate(letters)
        return array("I", [t.id for t in tokens(spelled)]).tobytes()

    later = lru_cache(maxsize=MEMORY // 4)(word)  # matches without a leading space
    split = regex.compile(PATTERN).findall

    def chunk(text: str) -> bytes:
        if text.isascii() and text[1:].isalpha():  # letters are never split
            return word(text)
        first, *rest = split(text)
        if not rest:
            return word(first)
        return b"".join([coder[m[1:]] if len(m) > 1 and m[0] == " " and not m[1].isspace() else later(m) for m in (first, *rest)])

    coder = ChunkEncoder(chunk)
    return coder, encode, [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def _pack(tokenizer_json: str):
    """Encode the ordered documents of a partition into chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, encode, special = _coder(tokenizer_json)
        end = np.array([END_ID], dtype="<u4").tobytes()
        file = chunk = 0
        ids: list[bytes] = []
        docs: list[int | None] = []

        def close() -> pa.RecordBatch:
            every = as_ids(b"".join(ids))
            row = {
                "file": file, "chunk": chunk, "n_ids": len(every), "planes": to_planes(every),
                "doc_ids": list(docs), "lengths": [len(x) // 4 for x in ids],
            }
            ids.clear()
            docs.clear()
            return pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

        held = 0
        for batch in batches:
            for number, doc, value in zip(*(batch.column(c) for c in ("file", "doc_id", "text")), strict=True):
                file, text = number.as_py(), value.as_py() or ""
                # A special token ends the text before it, so such texts are encoded in one go.
                whole = any(s in text for s in special)
                ids.append((encode(text) if whole else coder.ids(text)) + end)
                docs.append(doc.as_py())
                held += len(ids[-1]) // 4
                if held >= CHUNK_IDS:
                    yield close()
                    chunk, held = chunk + 1, 0
        if ids:
            yield close()

    return run


_SCHEMA = pa.schema([
    ("file", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary())),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    """Write the ids of every text of ``docs``, each followed by ``END_ID``, in ascending order of ``doc_id``.

    Null texts count as empty, rows without an id come first, and rows that
    repeat an id follow each other. ``path`` must not exist yet.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").withColumn("file", F.spark_partition_id()).mapInArrow(_pack(tokenizer_json), _CHUNKS).write.option(
        "compression", "none"
    ).parquet(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            one = {c: batch.column(c)[row].as_py() for c in ("n_ids", "planes", "doc_ids", "lengths", "_start")}
            data = from_planes(one["planes"], one["n_ids"]).tobytes()
            ends = np.cumsum(one["lengths"])
            starts = ends - one["lengths"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(one["doc_ids"], pa.int64()), pa.array(starts + one["_start"]), pa.array(one["lengths"], pa.int64()),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``."""
    chunks = spark.read.schema(_CHUNKS).parquet(path)
    files = chunks.groupBy("file").agg(F.sum("n_ids").alias("_ids"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("chunk" if keys else "file").rowsBetween(Window.unboundedPreceding, -1)
    before_file = files.select("file", F.coalesce(F.sum("_ids").over(earlier()), F.lit(0)).alias("_before"))
    starts = (
        chunks.select("file", "chunk", F.coalesce(F.sum("n_ids").over(earlier("file")), F.lit(0)).alias("_inside"))
        .join(before_file, "file").select("file", "chunk", (F.col("_before") + F.col("_inside")).alias("_start"))
    )
    return chunks.join(F.broadcast(starts), ["file", "chunk"]).mapInArrow(_unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_file_documents(spark: SparkSession, folder: str, tokenizer_json: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to token files, and report each document as the files hold it."""
    path = work_dir(spark, "token-files")
    write_token_files(read_corpus(spark, folder, "documents"), path, tokenizer_json or tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
