"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. Texts whose fingerprints differ in at most ``max_bits`` bits
are linked, and linked texts form groups. Candidates come from an index: the bits are cut
into segments so that two linked fingerprints differ by at most one bit in some segment.
Every fingerprint looks up the small Hamming ball around each of its segments, and the
matches are kept if the complete distance is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.graph import connected_components
from basketlab.workspace import cut_lineage

HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
SHINGLE_BLOCK = 1 << 16
#: Fingerprints of one index entry that one task compares with each other.
CELL_ROWS = 4096


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of a UTF-8 text; 0 if it has no words.

    A bit is set if it is set in over half the hashes of the text's word shingles,
    repeats included. A-Z count as a-z. A text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLE_BLOCK):
        stop = min(start + SHINGLE_BLOCK, total)
        shifted = (words[start + i : stop + i] for i in range(shingle_words))
        shingles = map(b" ".join, zip(*shifted)) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Column of ``simhash`` values as signed longs; null texts count as empty."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = (simhash(x, shingle_words) for x in texts.cast(pa.binary()).to_pylist())
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return of_texts(text)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is a signed long; ``component_id`` is the smallest id among all texts
    that can be reached over links, the row's own included. Null texts count as empty, and
    all empty texts share fingerprint 0. Rows with equal ids stay separate rows. A row with
    a null id takes part; ``component_id`` is null only if its whole group has null ids.
    Other columns of ``docs`` are not read.
    """
    marked = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    components = connected_components(links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(components, distinct.fingerprint == components.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(smallest, "component"), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits of each other.

    Takes one column of distinct longs. Each index entry yields a spanning forest of its
    close pairs rather than all of them, so a dense group gives no more links than rows.
    """
    entries = _index_entries(fingerprints, max_bits)
    crowded = (
        entries.groupBy("segment", "key").count().where(F.col("count") > CELL_ROWS)
        .withColumn("blocks", F.ceil(F.col("count") / CELL_ROWS).cast("int")).drop("count")
    )
    # An entry of many fingerprints is cut into blocks, and each pair of blocks is one cell.
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")),
    )
    single = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    placed = entries.join(crowded, ["segment", "key"], "left").select(
        "segment", "key", F.explode(F.when(F.col("blocks").isNull(), single).otherwise(cells)).alias("cell"),
        "in_table", "fingerprint",
    ).select("segment", "key", "cell.low", "cell.high", "in_table", "fingerprint")
    cell = ["segment", "key", "low", "high"]

    def close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_change, in_table, values in _whole_cells(batches, cell):
            pairs = _forests(key_change, in_table, values, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    # Sorting by fingerprint too makes a task that runs again yield the same links.
    return placed.repartition(*cell).sortWithinPartitions(*cell, "fingerprint", "in_table").mapInArrow(close_pairs, "a long, b long")


def _index_entries(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Rows ``(segment, key, in_table, fingerprint)``: table entries and look-ups in them.

    With ``max_bits // 2 + 1`` segments, two linked fingerprints differ by at most one bit
    in some segment. Of such two, the one that has the bit finds the other by clearing it,
    so only the set bits of a segment are tried.
    """
    segments = max_bits // 2 + 1
    width = 64 // segments
    fp = F.col(fingerprints.columns[0])
    entries = []
    for i in range(segments):
        bits = width if i < segments - 1 else 64 - width * (segments - 1)
        entries += _segment_entries(i, F.shiftrightunsigned(fp, i * width), bits, look_up=max_bits > 0)
    return fingerprints.select(F.explode(F.array(*entries)).alias("entry"), fp.alias("fingerprint")).where(
        "entry.key is not null"
    ).select("entry.*", "fingerprint")


def _segment_entries(segment: int, shifted: Column, bits: int, look_up: bool) -> list[Column]:
    """One table entry and a look-up per bit; the key is null where the bit isn't set."""
    signed = [1 << b if b < 63 else -(1 << 63) for b in range(bits)]
    value = shifted.bitwiseAND(F.lit(sum(signed)).cast("long"))
    keys = [(value, True)]
    if look_up:
        keys += [(F.when(value.bitwiseAND(F.lit(bit)) != 0, value.bitwiseXOR(F.lit(bit))), False) for bit in signed]
    return [
        F.struct(F.lit(segment).alias("segment"), key.cast("long").alias("key"), F.lit(in_table).alias("in_table"))
        for key, in_table in keys
    ]


def _whole_cells(batches: Iterator[pa.RecordBatch], cell: list[str]) -> Iterator[tuple]:
    """Regroup sorted batches so that no cell is cut; yields (starts, in_table, fingerprints)."""
    kept: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]) if kept is not None else table
        starts = _starts(table, cell)
        if len(starts) > 1:
            yield _columns(table.slice(0, starts[-1]), starts[:-1])
        kept = table.slice(starts[-1]) if len(starts) else None
    if kept is not None:
        yield _columns(kept, np.zeros(1, np.int64))


def _starts(table: pa.Table, cell: list[str]) -> np.ndarray:
    change = np.zeros(table.num_rows, bool)
    change[:1] = True
    for name in cell:
        column = table[name].to_numpy()
        change[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(change)


def _columns(table: pa.Table, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return starts, table["in_table"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)


def _forests(starts: np.ndarray, in_table: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Close pairs that connect, in each cell, what its table entries and look-ups connect."""
    ends = np.append(starts[1:], len(values))
    tables = np.add.reduceat(in_table.astype(np.int64), starts)
    pairs = []
    for start, end in zip(*(x[(ends - starts > 1) & (tables > 0)] for x in (starts, ends))):
        own, group = values[start:end], np.arange(end - start)
        for i in np.flatnonzero(in_table[start:end]):
            near = np.flatnonzero(np.bitwise_count(own ^ own[i]) <= max_bits)
            joined, first = np.unique(group[near], return_index=True)
            if len(joined) > 1:
                pairs += [(own[i], own[j]) for j in near[first] if group[j] != group[i]]
                group[np.isin(group, joined)] = group[i]
    return np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
