"""Vectorised word splitting and rolling hashes over blocks of texts.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
UTF-8 never uses those bytes inside a longer character, so splitting the bytes
equals splitting the text. Hashes are polynomials modulo 2**64 with an odd
base: a prefix sum gives the hash of every word, or of every window of words,
in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 2_000_000

#: Texts that are copied at once.
SLICE = 4096
#: Bytes or words hashed at once.
PIECE = 1 << 15

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD95
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``base`` and of its inverse modulo 2**64, as far as a piece needs them."""
    if base not in _powers:
        both = []
        for b in (base, pow(base, -1, 2**64)):
            p = np.full(PIECE + 1, b, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers[base] = (both[0], both[1])
    return _powers[base]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BYTE_BASE, table: np.ndarray | None = None) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each pair of bounds, both in ascending order.

    With ``table`` each value first stands for an entry of it. The values are
    summed piece by piece, so a long text needs no more memory than a short
    one besides the result.
    """
    power, inverse = _powers_of(base)
    found = np.zeros(len(starts), dtype=np.uint64)
    for low in range(0, len(values), PIECE):
        part = values[low : low + PIECE]
        a, b = np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + len(part))
        if a >= b:
            continue
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part if table is None else table[part]) * power[: len(part)], out=sums[1:])
        begin = np.maximum(starts[a:b] - low, 0)
        here = (sums[np.minimum(ends[a:b] - low, len(part))] - sums[begin]) * inverse[begin]
        begun = int(np.searchsorted(starts[a:b], low))  # ranges that began in an earlier piece
        if begun:
            here[:begun] *= np.array([pow(base, low - int(s), 2**64) for s in starts[a : a + begun]], dtype=np.uint64)
        found[a:b] += here
    return found


@dataclass
class WordBlock:
    """The words of some consecutive texts.

    ``first`` is the number of the first text; text ``i`` of the block has the
    words ``bounds[i]`` up to ``bounds[i + 1]``. ``starts`` and ``ends`` are
    byte positions in ``data``; text ``i`` begins at byte ``offsets[i]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and rolling hash of every window of ``width`` words inside one text."""
        n = len(self.hashes)
        if n < width:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        inside = np.ones(n - width + 1, dtype=bool)
        for end in self.bounds[1:-1]:
            inside[max(end - width + 1, 0) : end] = False
        at = np.flatnonzero(inside)
        return at, mixed(range_hashes(self.hashes, at, at + width, _WORD_BASE))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text (nulls count as empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def _word_edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some texts begin and end; a word ends with its text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    inside, starts, ends = inside[1:], turns[::2], turns[1::2]
    inner = np.unique(offsets[1:-1])
    inner = inner[(inner > 0) & (inner < len(data))]
    joined = inner[inside[inner] & inside[inner - 1]]  # a word directly followed by one of the next text
    if len(joined):
        starts, ends = np.sort(np.r_[starts, joined]), np.sort(np.r_[ends, joined])
    return starts, ends


def word_blocks(column: pa.Array, fold_case: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Split every text of ``column`` into hashed words, some texts at a time.

    ``fold_case`` makes A-Z equal to a-z in the hashes.
    """
    for begin in range(0, len(column), SLICE):
        yield from _blocks(column.slice(begin, SLICE), begin, fold_case, block_bytes)


def _blocks(column: pa.Array, begin: int, fold_case: bool, block_bytes: int) -> Iterator[WordBlock]:
    data, offsets = text_bytes(column)
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends = _word_edges(part, at)
        hashes = mixed(range_hashes(part, starts, ends, table=values) + (ends - starts).astype(np.uint64))
        yield WordBlock(begin + first, part, at, starts, ends, np.searchsorted(starts, at), hashes)
        first = last
