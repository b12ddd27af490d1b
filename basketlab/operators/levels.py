"""Frequent itemsets found size by size, with every candidate counted by bits.

A set can only be frequent if all its subsets are, so the frequent sets of one size give the
candidates of the next. Tasks pack baskets into blocks once. For each size they turn a block
into one row of bits per item; the baskets with all items of a candidate are then the bits that
its items' rows share. Only counts are shuffled, and the sets on Spark's driver number at most
the sets in an average basket over ``min_support``, however many baskets there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, LongType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from basketlab.workspace import cut_lineage

#: Order lines in a block on average, and those that a task deals to blocks at a time.
BLOCK_LINES = 1 << 18
PACKED_LINES = 1 << 21
#: Most bytes that items and baskets, or the bits of some candidates, fill at a time.
BLOCK_BYTES = 1 << 24
CANDIDATE_BYTES = 1 << 20


def frequent_sets(blocks: DataFrame, min_support: float, n_baskets: int | None = None) -> tuple[DataFrame, int]:
    """``items`` ascending and ``freq`` of every set in at least ``min_support`` of the baskets, and their number.

    ``n_baskets`` is given if the blocks leave out baskets.
    """
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = (blocks.agg(F.sum("baskets")).first()[0] or 0) if n_baskets is None else n_baskets
        enough = F.col("freq") >= F.lit(float(min_support * n))
        singles = _item_counts(blocks).where(enough).orderBy("item").toArrow()
        items = singles["item"].combine_chunks()
        levels = [(np.arange(len(items)).reshape(-1, 1), singles["freq"].to_numpy())]
        while len(candidates := _candidates(levels[-1][0])):
            counts = _counts(blocks, candidates, items).where(enough).toArrow()
            levels.append((candidates[counts["candidate"].to_numpy()], counts["freq"].to_numpy()))
    finally:
        blocks.unpersist()
    sizes = np.concatenate([np.full(len(sets), sets.shape[1]) for sets, _ in levels])
    places = np.concatenate([sets.ravel() for sets, _ in levels])
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    found = {"items": pa.ListArray.from_arrays(offsets, items.take(pa.array(places))), "freq": np.concatenate([freq for _, freq in levels])}
    return blocks.sparkSession.createDataFrame(pa.table(found)), n


def _candidates(frequent: np.ndarray) -> np.ndarray:
    """Sets of one more item, as ascending places, whose subsets are all in ``frequent``."""
    size = frequent.shape[1] + 1
    if size == 2:
        return np.stack(np.triu_indices(len(frequent), 1), axis=1)
    known = set(map(tuple, frequent.tolist()))
    found = []
    for _, alike in groupby(sorted(known), key=lambda places: places[:-1]):
        for one, other in combinations(alike, 2):
            longer = one + other[-1:]
            if all(longer[:at] + longer[at + 1:] in known for at in range(size - 2)):
                found.append(longer)
    return np.array(found, dtype=np.int64).reshape(-1, size)


def basket_blocks(baskets: DataFrame, items_col: str) -> DataFrame:
    """Blocks of baskets that are arrays of items, one for each row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            yield _block(pc.list_parent_indices(lists).to_numpy(), lists.flatten(), len(lists))

    return baskets.select(items_col).mapInArrow(pack, _block_schema(baskets.schema[items_col].dataType.elementType))


def line_blocks(lines: DataFrame, least: float, num_partitions: int | None = None) -> DataFrame:
    """Blocks of one basket per order, with those products of its lines that ``least`` lines or more name.

    Others can't be in as many baskets. Each task packs its lines by the block that their order
    falls into, so that Spark deals packs and not single lines. No order id is an order too.
    """
    counts = lines.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count("*").alias("lines"))
    common = cut_lineage(counts.where(F.col("lines") >= F.lit(float(least))))
    blocks = -(-(common.agg(F.sum("lines")).first()[0] or 1) // BLOCK_LINES)
    # No more products than an average order's lines over the support.
    lines = lines.join(F.broadcast(common.select("product_id")), "product_id", "left_semi")
    columns = ("order_id", "product_id")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= PACKED_LINES:
                yield _packs(pa.Table.from_batches(held), columns)
                held, size = [], 0
        if size:
            yield _packs(pa.Table.from_batches(held), columns)

    def pack(packs: pa.Table) -> pa.Table:
        orders, products = (
            pa.array(np.frombuffer(b"".join(packs[c].to_pylist()), np.int64), mask=np.frombuffer(b"".join(packs[f"no_{c}"].to_pylist()), bool))
            for c in columns
        )
        orders = orders.dictionary_encode(null_encoding="encode")
        return pa.Table.from_batches([_block(orders.indices.to_numpy(), products, len(orders.dictionary))])

    block = F.pmod(F.xxhash64("order_id"), F.lit(blocks)).alias("block")
    packed = lines.select(block, *[F.col(c).cast("bigint").alias(c) for c in columns]).mapInArrow(
        split, "block long, " + ", ".join(f"{c} binary, no_{c} binary" for c in columns)
    )
    if num_partitions:
        packed = packed.repartition(num_partitions, "block")
    return packed.groupBy("block").applyInArrow(pack, _block_schema(LongType()))


def _packs(lines: pa.Table, columns: tuple[str, ...]) -> pa.RecordBatch:
    """One row for each ``block`` among the lines: the columns' values and where they lack one, as bytes."""
    block = lines["block"].to_numpy()
    by_block = np.argsort(block)
    block = block[by_block]
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    packs = {"block": block[starts]}
    for c in columns:
        for name, values in ((c, lines[c].fill_null(0).to_numpy()), (f"no_{c}", lines[c].is_null().to_numpy())):
            offsets = pa.array(np.append(starts, len(block)) * values.itemsize, pa.int32())
            packs[name] = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(values[by_block])])
    return pa.RecordBatch.from_pydict(packs)


def _block_schema(item: DataType) -> StructType:
    return StructType([
        StructField("items", ArrayType(item)), StructField("place", BinaryType()),
        StructField("sizes", BinaryType()), StructField("baskets", LongType()),
    ])


def _block(basket: np.ndarray, items: pa.Array, baskets: int) -> pa.RecordBatch:
    """A block's distinct items, the places among them of each basket's items, and the baskets' sizes."""
    known = items.is_valid().to_numpy(zero_copy_only=False)
    coded = items.drop_null().dictionary_encode()
    held = np.sort(basket[known].astype(np.int64) * max(1, len(coded.dictionary)) + coded.indices.to_numpy())
    basket, place = np.divmod(held[np.diff(held, prepend=-1) > 0], max(1, len(coded.dictionary)))
    sizes = np.bincount(basket, minlength=baskets).astype(np.int32)
    distinct = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
    row = [distinct, pa.array([place.astype(np.int32).tobytes()]), pa.array([sizes.tobytes()]), pa.array([baskets])]
    return pa.RecordBatch.from_arrays(row, ["items", "place", "sizes", "baskets"])


def _item_counts(blocks: DataFrame) -> DataFrame:
    """``item, freq``: in how many baskets each item is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, place in zip(batch["items"], batch["place"]):
                freq = np.bincount(np.frombuffer(place.as_py(), np.int32), minlength=len(items.values))
                yield pa.RecordBatch.from_arrays([items.values, pa.array(freq)], ["item", "freq"])

    item = StructField("item", blocks.schema["items"].dataType.elementType)
    counts = blocks.select("items", "place").mapInArrow(count, StructType([item, StructField("freq", LongType())]))
    return counts.groupBy("item").agg(F.sum("freq").alias("freq"))


def _counts(blocks: DataFrame, candidates: np.ndarray, items: pa.Array) -> DataFrame:
    """``candidate, freq``: in how many baskets each candidate is, for those in any."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freq = np.zeros(len(candidates), np.int64)
        for batch in batches:
            for block in zip(batch["items"], batch["place"], batch["sizes"]):
                for bits in _bits(*block, items):
                    step = max(1, CANDIDATE_BYTES // max(8, bits.shape[1] * 8))
                    for start in range(0, len(candidates), step):
                        first, *others = candidates[start:start + step].T
                        shared = bits[first]
                        for other in others:
                            shared &= bits[other]
                        freq[start:start + step] += np.bitwise_count(shared).sum(axis=1, dtype=np.int64)
        held = np.flatnonzero(freq)
        yield pa.RecordBatch.from_pydict({"candidate": held, "freq": freq[held]})

    counts = blocks.select("items", "place", "sizes").mapInArrow(count, "candidate long, freq long")
    return counts.groupBy("candidate").agg(F.sum("freq").alias("freq"))


def _bits(own: pa.ListScalar, place: pa.Scalar, sizes: pa.Scalar, items: pa.Array) -> Iterator[np.ndarray]:
    """One row per item with a bit for each basket that holds it and another one, in words of 64."""
    sizes = np.frombuffer(sizes.as_py(), np.int32)
    place = pc.index_in(own.values, value_set=items).fill_null(-1).to_numpy()[np.frombuffer(place.as_py(), np.int32)]
    basket = np.repeat(np.arange(len(sizes)), sizes)[place >= 0]
    several = np.bincount(basket, minlength=len(sizes)) > 1
    place, basket = place[place >= 0][several[basket]], (np.cumsum(several) - 1)[basket[several[basket]]]
    most = max(64, BLOCK_BYTES // max(1, len(items)) // 64 * 64)
    for start in range(0, int(several.sum()), most):
        some = slice(*np.searchsorted(basket, [start, start + most]))
        words = -(-(int(basket[some][-1]) - start + 1) // 64)
        held = np.zeros((len(items), words * 64), bool)
        held[place[some], basket[some] - start] = True
        yield np.packbits(held, axis=1).view(np.uint64)
