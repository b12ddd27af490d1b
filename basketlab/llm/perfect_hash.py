"""Minimal perfect hash of distinct integer keys, in about four bits a key.

Each key sets a bit that no other key of its level wants; keys that collide go on to the next
level. A key's index is the number of set bits before its own, so n keys have the indices 0 to
n - 1. Other integers may get an index too, so whoever looks up keys compares them with those
stored at their index.
"""

from __future__ import annotations

import numpy as np


class PerfectHash:
    """Looks up the index of each key; ``sizes`` are the bits of each level, ``words`` all bits."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self._before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @staticmethod
    def of(keys: np.ndarray) -> PerfectHash:
        """The hash of ``keys``, which must be distinct."""
        sizes, levels = [], [np.zeros(0, np.uint64)]
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            bit = _bits_of(keys, len(sizes), size)
            alone = np.bincount(bit, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[bit]]
        return PerfectHash(np.array(sizes, np.int64), np.concatenate(levels))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key; -1 for some of those that aren't in the hash, any index for others."""
        found, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            bit = start + _bits_of(keys[left], level, size)
            word, place = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> place & np.uint64(1)).astype(bool)
            below = word[hit] & ((np.uint64(1) << place[hit]) - np.uint64(1))
            found[left[hit]] = self._before[bit[hit] >> 6] + np.bitwise_count(below)
            left, start = left[~hit], start + size
        return found


def _bits_of(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
