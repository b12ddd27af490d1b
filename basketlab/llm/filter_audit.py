"""Counts what text filters remove, alone and in every order in which they can be applied.

A document that fails some filters survives exactly those sets of filters that hold none of
them. It becomes a word with one bit for each set, and the positional popcounts of all words
say how many documents survive each set. Every figure of every order follows from those
counts, so the texts are read once, however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.workspace import cut_lineage

#: The sets of this many filters fill a 32-bit word.
MAX_FILTERS = 5
SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails each filter that looks at the text alone.

    A: under 200 words; B: fewer than half of the words are distinct; C: more than 3 % of the
    characters are capitals A to Z; D: it holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit`` of ``text_failures`` and of E, the repeats, over ``docs`` in parts by language.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id, quality and toxic; other columns
    play no part. E fails documents whose text is that of any smaller doc_id, so rows that
    share the smallest id all pass, as does a null id. Null texts count as empty and a null
    lang as the empty string. Labels lost are those of 1; several labels of an id are one.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    facts = cut_lineage(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"),
        *[failed.alias(name) for name, failed in failures.items()],
    ))
    # Joining on text and id together, a text with very many copies makes no task large.
    firsts = facts.groupBy("same").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    known = facts.join(firsts, ["same", "doc_id"], "left").join(marked, "doc_id", "left")
    repeated = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return audit(known, {**{name: F.col(name) for name in failures}, "E": repeated}, "part", ["good", "toxic"])


def audit(docs: DataFrame, failures: dict[str, Column], part: str, labels: list[str]) -> DataFrame:
    """One row for each part of ``docs``, order of the filters and step in it.

    ``failures`` gives each filter's letter and the condition under which a row fails it; a null
    condition or label counts as false. ``part`` is a string column that is never null,
    ``labels`` are boolean columns. Each order is applied from left to right. A row counts

    - ``kept``, ``removed``: rows left after this step, and rows that it removes;
    - ``redundant``: rows that fail the step's filter, but were removed before;
    - ``unique_fails``: rows that fail this filter only;
    - ``<label>_lost``: rows with the label that this step removes;
    - ``shapley``: what the filter removes, summed over all orders.

    Repeated rows count each time. Without rows there are no parts and no result.
    """
    if len(failures) > MAX_FILTERS:
        raise ValueError(f"at most {MAX_FILTERS} filters can be audited together")
    letters = list(failures)
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures.values())), F.lit(0))
    marks = [F.coalesce(F.col(label), F.lit(False)).alias(f"label{i}") for i, label in enumerate(labels)]
    rows = docs.select(F.col(part).alias("part"), failed.cast("int").alias("failed"), *marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            places = coded.indices.to_numpy()
            words = survival_words(len(letters))[batch.column(1).to_numpy()]
            chosen = [np.ones(len(batch), bool), *(mark.to_numpy(zero_copy_only=False) for mark in batch.columns[2:])]
            for place, name in enumerate(coded.dictionary.to_pylist()):
                counts = [positional_popcounts(words[(places == place) & rows]) for rows in chosen]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name] * 32 * len(counts)), pa.array(np.repeat(np.arange(len(counts)), 32)),
                        pa.array(np.tile(np.arange(32), len(counts))), pa.array(np.concatenate(counts)),
                    ],
                    ["part", "label", "filters", "n"],
                )

    survivors = rows.mapInArrow(count, "part string, label long, filters long, n long")
    survivors = survivors.groupBy("part", "label", "filters").agg(F.sum("n").alias("n"))
    lost = [f"{label}_lost" for label in labels]
    counts = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def report(table: pa.Table) -> pa.Table:
        n = np.zeros((1 + len(labels), 32), np.int64)
        n[table["label"].to_numpy(), table["filters"].to_numpy()] = table["n"].to_numpy()
        steps = list(order_steps(n, letters))
        columns = {"part": [table["part"][0].as_py()] * len(steps)}
        for name, values in zip(["filter_order", "step", *counts], zip(*steps)):
            columns[name] = values
        return pa.table(columns).cast(schema)

    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((name, pa.int64()) for name in counts)])
    return survivors.groupBy("part").applyInArrow(
        report, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in counts)
    )


def survival_words(filters: int) -> np.ndarray:
    """The word for each set of failed filters: bit s is set if set s holds none of them."""
    sets = np.arange(1 << filters)
    return (((sets[:, None] & sets) == 0) @ (1 << sets)).astype(np.uint32)


def positional_popcounts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into a sum of that weight and a carry of
    twice the weight, for all bits at once, until no more than two words of a weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def order_steps(survivors: np.ndarray, letters: list[str]) -> Iterator[tuple]:
    """Figures of each step of each order, from the survivors of each set by label (0: all rows)."""
    everything = (1 << len(letters)) - 1
    orders = list(permutations(range(len(letters))))
    removed_by = dict.fromkeys(range(len(letters)), 0)
    steps = []
    for order in orders:
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = survivors[:, before] - survivors[:, after]
            removed_by[i] += removed[0]
            fails = survivors[0, 0] - survivors[0, 1 << i]
            alone = survivors[0, everything & ~(1 << i)] - survivors[0, everything]
            name = "".join(letters[j] for j in order)
            steps.append((i, (name, step, survivors[0, after], removed[0], fails - removed[0], alone, *removed[1:])))
            before = after
    for i, figures in steps:
        yield *figures, removed_by[i]
