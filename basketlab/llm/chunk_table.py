"""Token ids of text chunks, with each distinct chunk encoded once."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np

#: Chunks that a table holds before it starts anew, which bounds its memory.
MAX_CHUNKS = 1 << 17
#: Texts to pass to ``encode`` at a time, so that new chunks are encoded in large batches.
TEXTS_AT_ONCE = 256


class ChunkTable:
    """Encodes texts that are cut into chunks by looking up each distinct chunk.

    ``encode_all`` gives the ids of several chunks. It is right to use a table where no
    token can span two chunks, so that a chunk has the same ids in any text.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode_all = encode_all
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Ids of each text, given as its list of chunks."""
        if len(self._ids) > MAX_CHUNKS:
            self._ids.clear()
        if new := list(set().union(*texts).difference(self._ids)):
            self._ids.update(zip(new, (array("i", ids).tobytes() for ids in self._encode_all(new))))
        return [np.frombuffer(b"".join(map(self._ids.__getitem__, chunks)), np.int32) for chunks in texts]
