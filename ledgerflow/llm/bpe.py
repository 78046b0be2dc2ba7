"""Byte-level BPE as a finite-state transducer.

A token sequence is the BPE encoding of its bytes exactly if every two
neighbours would also come out when encoded alone, because no merge crosses
their border before each of them is complete. That makes encoding a walk
through a transducer: a state holds, for every open position, the token that
ended there and the bytes read since. States are built when they are first
reached and remembered. A token is emitted once all open readings agree on it,
so the lookahead is bounded by the longest token.

Decoding joins the tokens' bytes and turns them into text with an incremental
UTF-8 state machine, so a character may be spread over several tokens or feeds.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.chunks import ChunkEncoder, as_ids
from ledgerflow.llm.tables import read_corpus

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered states and words; both start afresh when full.
MEMORY = 300_000
#: Texts encoded at once.
SLICE = 500

#: An open reading: the token that ended last, the bytes since, and tokens not emitted yet.
Reading = tuple[int, bytes, tuple[int, ...]]
State = tuple[Reading, ...]
START: State = ((-1, b"", ()),)


class Node(dict):
    """A state with its known transitions: byte -> (next node, tokens settled)."""

    __slots__ = ("state",)

    def __init__(self, state: State) -> None:
        super().__init__()
        self.state = state


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a ``.tiktoken`` file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """A BPE encoder and decoder compiled from merge ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:i] for token in ranks for i in range(1, len(token))}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.start = Node(START)
        self.nodes: dict[State, Node] = {}
        self.words: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN).findall

    def parts(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for single bytes and tokens that no merge reaches."""
        if token not in self.halves:
            pieces = [token[i : i + 1] for i in range(len(token))]
            while len(pieces) > 2:
                rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False)))
                if rank >= self.ranks[token]:
                    break
                pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
            self.halves[token] = (pieces[0], pieces[1]) if len(pieces) == 2 else None
        return self.halves[token]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The pieces that lie at one end of ``token`` while it is built, each with the rank of the merge that ends it."""
        found, ends = [(token, float("inf"))], self.ranks[token]
        while (halves := self.parts(token)) is not None:
            token = halves[side]
            found.append((token, ends))
            ends = self.ranks[token]
        return found[::-1]

    def neighbours(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens."""
        known = self.fits.get((left, right))
        if known is None:
            a, b = self._edge(self.tokens[left], 1), self._edge(self.tokens[right], 0)
            i = j = 0
            known = True
            while True:
                (x, x_ends), (y, y_ends) = a[i], b[j]
                across = self.ranks.get(x + y)
                if across is not None and across < x_ends and across <= y_ends:
                    known = False
                    break
                if i == len(a) - 1 and j == len(b) - 1:
                    break
                if x_ends <= y_ends:
                    i += 1
                else:
                    j += 1
            self.fits[left, right] = known
        return known

    def _step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        """The state after one more byte, and the tokens settled by it."""
        readings: list[Reading] = []
        ended: Reading | None = None
        for last, since, waiting in state:
            since += bytes((byte,))
            token = self.ranks.get(since)
            if ended is None and token is not None and (len(since) == 1 or self.parts(since)) and (last < 0 or self.neighbours(last, token)):
                ended = (token, b"", (*waiting, token))
            if since in self.prefixes:
                readings.append((last, since, waiting))
        if ended is not None:
            readings.append(ended)
        settled = os.path.commonprefix([r[2] for r in readings])
        n = len(settled)
        return tuple((last, since, waiting[n:]) for last, since, waiting in readings), tuple(settled)

    def _link(self, node: Node, byte: int) -> tuple[Node, tuple[int, ...]]:
        """Build the transition of ``node`` for ``byte``."""
        if len(self.nodes) > MEMORY:
            self.nodes, self.fits, self.start = {}, {}, Node(START)
            gc.collect()
        state, settled = self._step(node.state, byte)
        found = node[byte] = (self.nodes.setdefault(state, Node(state)), settled)
        return found

    def word(self, word: str) -> bytes:
        """The ids of one match of the split pattern."""
        data = word.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return whole.to_bytes(4, "little")
        node, ids = self.start, []
        for byte in data:
            node, settled = node.get(byte) or self._link(node, byte)
            if settled:
                ids += settled
        ids += next(waiting for _, since, waiting in node.state if not since)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        ids = []
        for word in self.split(text):
            found = self.words.get(word)
            if found is None:
                if len(self.words) > MEMORY:
                    self.words = {}
                found = self.words[word] = self.word(word)
            ids.append(found)
        return b"".join(ids)

    def decode(self, feeds: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of a stream of ids, one string per feed; bytes that end no character wait for the next feed."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in feeds:
            yield machine.decode(b"".join(map(self.tokens.__getitem__, ids)))
        if rest := machine.decode(b"", final=True):
            yield rest


def encoded(docs: DataFrame, ranks_file: str, decode: bool = True) -> DataFrame:
    """Encode every text of ``docs`` and, with ``decode``, decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit integers)
    and ``decoded``. Null texts count as empty. ``ranks_file`` must be readable
    on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(read_ranks(ranks_file))
        coder = ChunkEncoder(transducer.encode)
        gc.disable()  # only the states form cycles, and they are collected when they are dropped
        try:
            for batch in batches:
                for i in range(0, len(batch), SLICE):
                    part = batch.slice(i, SLICE)
                    ids = [coder.ids(text or "") for text in part.column("text").to_pylist()]
                    texts = ["".join(transducer.decode([as_ids(x).tolist()])) if decode else None for x in ids]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                        names=["doc_id", "n_tokens", "ids", "decoded"],
                    )
        finally:
            # Spark goes on using this Python process for other jobs. The states refer to each other, so they go only when collected.
            del transducer, coder
            gc.enable()
            gc.collect()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary, decoded string")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_documents(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Token counts of all ``documents``, with digests of their ids and of the bytes they decode to."""
    found = encoded(read_corpus(spark, folder, "documents"), ranks_file or tokenizer_file("byte_bpe_50k.tiktoken"))
    return found.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
