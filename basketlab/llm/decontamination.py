"""Finds benchmark passages in documents by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. A window can only occur in a
document that holds all its shingles, so it is enough to look for its rarest one: shingles
are ordered by how often the documents use them, and the first of each window in that
order is its anchor. Where an anchor occurs, its place in the window fixes where the window
would start and end; what fits into the document is compared in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.workspace import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words are runs of digits, letters a-z and characters beyond ASCII; A-Z count as a-z.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KEPT_BYTES = bytes(b if b >= 0x80 or chr(b) in "0123456789" + LOWER else 0x20 for b in range(256))
#: Benchmark windows that are held in memory at a time; documents are read once more per block.
BLOCK_WINDOWS = 250_000
SHINGLE_WORDS = 3


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(KEPT_BYTES).split()


def shingles_of(words: list[bytes], length: int) -> Iterator[bytes]:
    return map(b" ".join, zip(*(words[i:] for i in range(length))))


def benchmark_windows(benchmark: DataFrame, window_words: int, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows ``(window, item_ids)``; an item of fewer words is one window."""
    spaced = F.trim(F.regexp_replace(F.translate(text_col, UPPER, LOWER), NOT_WORD, " "))
    words = benchmark.where(spaced != "").select(F.col(id_col).cast("string").alias("item_id"), F.split(spaced, " ").alias("words"))
    last = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        words.select("item_id", "words", F.explode(F.sequence(F.lit(1), last)).alias("at"))
        .select("item_id", F.array_join(F.slice("words", F.col("at"), window_words), " ").alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
    )


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with the columns n_words, n_hit, item_ids and contaminated.

    A document word is hit if it lies inside an occurrence of a benchmark window.
    ``item_ids`` lists the items with occurring windows, as sorted strings. A document is
    contaminated if at least one in ``words_per_hit`` of its words, and at least one, are hit.

    Null texts have no words. Items without words are left out; the windows of items with a
    null id count as hits, but such items aren't listed. Repeated items count once. Columns
    of ``docs`` that have the names of new ones are replaced.
    """
    windows = cut_lineage(benchmark_windows(benchmark, window_words, item_id_col, item_text_col))
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    found = docs.withColumn("benchmark_hits", F.array().cast(f"array<{HITS}>"))
    for i in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == i).collect()
        hits = _hits(text_col, {row.window.encode(): row.item_ids for row in rows}, docs.select(text_col))
        found = found.withColumn("benchmark_hits", F.concat("benchmark_hits", F.array(hits)))
        if i < blocks - 1:  # so that only one block is in memory at a time
            found = cut_lineage(found)
    spans = F.array_sort(F.flatten("benchmark_hits.spans"))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["hit"] + F.greatest(span["end"] - F.greatest(seen["end"], span["start"]), F.lit(0))).alias("hit"),
        ),
    )
    return (
        found.withColumn("n_words", F.col("benchmark_hits")[0]["n_words"])
        .withColumn("n_hit", covered["hit"])
        .withColumn("item_ids", F.array_sort(F.array_distinct(F.flatten("benchmark_hits.item_ids"))))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words")))
        .drop("benchmark_hits")
    )


HITS = "struct<n_words:long,spans:array<struct<start:long,end:long>>,item_ids:array<string>>"
HITS_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("item_ids", pa.list_(pa.string())),
])


def _hits(text_col: str, windows: dict[bytes, list[str]], texts: DataFrame) -> Column:
    """Column of the words that ``windows`` cover in a text and the items they belong to."""
    anchors = _anchors(windows, _shingle_counts(texts, windows))
    lengths = sorted({shingle.count(b" ") + 1 for shingle in anchors})
    possible = {window: windows[window] for places in anchors.values() for window in places.pop("windows")}

    @F.arrow_udf(HITS)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([_occurrences(words_of(text), anchors, lengths, possible) for text in texts.cast(pa.binary()).to_pylist()], HITS_TYPE)

    return search(F.col(text_col))


def _shingle_counts(texts: DataFrame, windows: dict[bytes, list[str]]) -> dict[bytes, int]:
    """How often all texts use each shingle of the windows; unused ones are left out."""
    lengths = {min(SHINGLE_WORDS, window.count(b" ") + 1) for window in windows}
    wanted = {shingle for window in windows for shingle in _window_shingles(window)}

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                words = words_of(text)
                for length in lengths:
                    seen.update(filter(wanted.__contains__, shingles_of(words, length)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["shingle", "n"])

    if not wanted:
        return {}
    totals = texts.mapInArrow(tally, "shingle binary, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {bytes(row.shingle): row.n for row in totals.collect()}


def _window_shingles(window: bytes) -> list[bytes]:
    words = window.split(b" ")
    return list(shingles_of(words, min(SHINGLE_WORDS, len(words))))


def _anchors(windows: dict[bytes, list[str]], counts: dict[bytes, int]) -> dict[bytes, dict]:
    """The rarest shingle of each window, with its places ``(words before it, window length)``.

    Windows with a shingle that no document uses can't occur and get no anchor.
    """
    anchors: dict[bytes, dict] = {}
    for window in windows:
        shingles = _window_shingles(window)
        if all(shingle in counts for shingle in shingles):
            rarest = min(shingles, key=lambda shingle: (counts[shingle], shingle))
            known = anchors.setdefault(rarest, {"places": set(), "windows": []})
            known["places"].add((shingles.index(rarest), window.count(b" ") + 1))
            known["windows"].append(window)
    return anchors


def _occurrences(words: list[bytes], anchors: dict[bytes, dict], lengths: list[int], windows: dict[bytes, list[str]]) -> dict:
    spans, items = set(), set()
    for length in lengths:
        for at in compress(count(), map(anchors.__contains__, shingles_of(words, length))):
            for before, size in anchors[b" ".join(words[at : at + length])]["places"]:
                start = at - before
                if 0 <= start <= len(words) - size and (start, start + size) not in spans:
                    ids = windows.get(b" ".join(words[start : start + size]))
                    if ids is not None:
                        spans.add((start, start + size))
                        items.update(ids)
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return {"n_words": len(words), "spans": [{"start": start, "end": end} for start, end in merged], "item_ids": list(items)}
