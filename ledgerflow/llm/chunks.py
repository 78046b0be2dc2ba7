"""Encoding texts word by word with a memory of the words seen.

Byte-level BPE splits a text by a pattern and encodes each match on its own. In
that pattern a space goes with the word after it, so there is always a match
boundary before a space that a non-space character follows. Cut there, a text
falls into chunks that can be encoded separately, and frequent chunks are
encoded once per Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

_BOUNDARY = re.compile(r" (?=\S)")
#: Chunks remembered at once, and as many again of those seen before.
MEMORY = 300_000


class _NoBoundary(Exception):
    """A space that white space or the end of the text follows."""


class ChunkEncoder(dict):
    """Token ids of texts, as little-endian 32-bit integers.

    ``encode`` gives the ids of a piece of text as such bytes. Keys of the
    dictionary are chunks without their leading space. When it is full it
    starts afresh, but chunks that come again are taken over from the last one,
    so frequent chunks are never encoded twice.
    """

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            if not chunk or chunk[0].isspace():
                raise _NoBoundary
            ids = self.encode(" " + chunk)
        self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > MEMORY:
            self.older = dict(self)
            self.clear()
        first, *rest = text.split(" ")
        try:
            found = b"".join(map(self.__getitem__, rest))
        except _NoBoundary:
            first, *rest = _BOUNDARY.split(text)
            found = b"".join(map(self.__getitem__, rest))
        return (self.encode(first) if first else b"") + found


def as_ids(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="<u4")
