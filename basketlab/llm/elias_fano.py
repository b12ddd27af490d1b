"""One level of an n-gram trie, Elias-Fano coded and read from a memory-mapped file.

An entry is a word after a context, which is an entry of the level above. Its key, the
context's position times the number of words plus the word, grows along the level. The
lower bits of the keys are packed; their upper parts, which grow too, are written in unary
and point to the run of entries that share them. A context's successor is found by binary
search in one such run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs


class TrieLevel:
    """Entries with a quantised gain, and a quantised back-off for the context they form."""

    def __init__(self, table: pa.Table) -> None:
        part = {name: np.frombuffer(table[name][0].as_buffer(), kind) for name, kind in COLUMNS.items()}
        self.words, self.size, self._low_bits = (int(x) for x in part["header"])
        packed = part["low"]
        self._low = np.ndarray(len(packed) - 7, "<u8", packed, strides=(1,))
        zeros = np.flatnonzero(np.unpackbits(part["upper"], bitorder="little")[: self.size + int(part["runs"][0])] == 0)
        self._run_ends = zeros - np.arange(len(zeros))
        self._gains, self._gain_codes = part["gains"], part["gain_codes"]
        self._backoffs, self._backoff_codes = part["backoffs"], part["backoff_codes"]

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Position of each word after its context; -1 if there is none or either is -1."""
        asked = np.flatnonzero((contexts >= 0) & (words >= 0))
        key = contexts[asked] * self.words + words[asked]
        run, wanted = key >> self._low_bits, key & ((1 << self._low_bits) - 1)
        inside = run < len(self._run_ends)
        asked, run, wanted = asked[inside], run[inside], wanted[inside]
        end = self._run_ends[run]
        low, high = np.where(run > 0, self._run_ends[run - 1], 0), end.copy()
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            before = (low < high) & (self._low_part(np.minimum(middle, self.size - 1)) < wanted)
            low, high = np.where(before, middle + 1, low), np.where(before, high, middle)
        found = np.full(len(contexts), -1, np.int64)
        hit = low < end
        hit[hit] = self._low_part(low[hit]) == wanted[hit]
        found[asked[hit]] = low[hit]
        return found

    def _low_part(self, at: np.ndarray) -> np.ndarray:
        bit = at * self._low_bits
        return (self._low[bit >> 3] >> (bit & 7).astype(np.uint64)).astype(np.int64) & ((1 << self._low_bits) - 1)

    def gain(self, at: np.ndarray) -> np.ndarray:
        return self._gains[self._gain_codes[at]]

    def backoff(self, at: np.ndarray) -> np.ndarray:
        return self._backoffs[self._backoff_codes[at]]


COLUMNS = {
    "header": "<i8", "runs": "<i8", "low": "u1", "upper": "u1",
    "gains": "<f8", "gain_codes": "u1", "backoffs": "<f8", "backoff_codes": "u1",
}


def encode_level(keys: np.ndarray, words: int, contexts: int, gains: np.ndarray, backoffs: np.ndarray) -> pa.Table:
    """Table of one row for ``TrieLevel``; ``keys`` are sorted, distinct and below words * contexts."""
    size = len(keys)
    low_bits = max(0, int(words * contexts // max(size, 1)).bit_length() - 1)
    bits = ((keys[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8)
    runs = (words * contexts >> low_bits) + 1
    upper = np.zeros(size + runs, np.uint8)
    upper[(keys >> low_bits) + np.arange(size)] = 1
    gain_book, gain_codes = quantise(gains)
    backoff_book, backoff_codes = quantise(backoffs)
    parts = {
        "header": np.array([words, size, low_bits]), "runs": np.array([runs]),
        "low": np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)), "upper": np.packbits(upper, bitorder="little"),
        "gains": gain_book, "gain_codes": gain_codes, "backoffs": backoff_book, "backoff_codes": backoff_codes,
    }
    return pa.table({name: pa.array([parts[name].astype(kind).tobytes()], pa.large_binary()) for name, kind in COLUMNS.items()})


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """256 levels, each the mean of about as many values, and the level of each value."""
    if not len(values):
        return np.zeros(1), np.zeros(0, np.uint8)
    edges = np.unique(np.quantile(values, np.arange(1, 256) / 256))
    codes = np.searchsorted(edges, values, side="right")
    totals = np.bincount(codes, values, len(edges) + 1), np.bincount(codes, minlength=len(edges) + 1)
    return totals[0] / np.maximum(totals[1], 1), codes.astype(np.uint8)


def write_table(table: pa.Table, folder: str, name: str) -> None:
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    with store.open_output_stream(f"{base}/{name}", compression=None) as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)


def open_table(folder: str, name: str) -> pa.Table:
    """The table, memory-mapped where the folder is mounted, else read into memory."""
    store, base = fs.FileSystem.from_uri(folder)
    source = pa.memory_map(f"{base}/{name}") if isinstance(store, fs.LocalFileSystem) else store.open_input_file(f"{base}/{name}")
    return pa.ipc.open_file(source).read_all()
