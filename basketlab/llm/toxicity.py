"""Toxicity scores by a linear classifier over character n-grams.

A text's features are the distinct character n-grams of its words, hashed into buckets.
Each is scaled by its naive Bayes log-count ratio: how much more often toxic than other
texts hold it. A logistic regression over the scaled features gives the score. Features
count once per text however long it is, and only those that tell the classes apart are
used, so harmless words around an insult don't thin it out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.workspace import cut_lineage

NGRAM_SIZES = (4, 5, 6)
BUCKETS = 1 << 20
#: Labelled rows that a classifier learns from at most.
MAX_ROWS = 20_000
#: A feature is used if so many labelled texts hold it and its ratio is this far from 0.
MIN_TEXTS, MIN_RATIO = 5, 1.0
PENALTY, STEPS = 1e-3, 300
NOT_WORD = re.compile(r"\W+")


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # one per bucket, 0 where a feature isn't used
    bias: float


def features(text: str | None) -> np.ndarray:
    """Buckets of a text's character n-grams, repeats included; words have a space at either end."""
    spaced = f" {NOT_WORD.sub(' ', (text or '').lower()).strip()} "
    codes = np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    inner_space = codes == ord(" ")
    found = []
    for size in NGRAM_SIZES:
        count = max(0, len(codes) - size + 1)
        value, spans_words = np.zeros(count, np.uint64), np.zeros(count, bool)
        for i in range(size):
            value = (value ^ codes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
            if 0 < i < size - 1:
                spans_words |= inner_space[i : i + count]
        found.append((value[~spans_words] % np.uint64(BUCKETS)).astype(np.int32))
    return np.concatenate(found)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = MAX_ROWS,
) -> ToxicityModel:
    """Classifier learnt from the texts of ``docs`` that ``labels`` marks 1 or 0.

    Up to ``max_rows`` labelled rows, picked by a hash of their id, are used. Null labels
    and labels without a text are left out. Without rows of both classes every text gets
    the share of toxic rows (0 without rows) as its score.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col, "label").limit(max_rows)
    texts = cut_lineage(docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(*(column.to_pylist() for column in batch.columns)):
                totals[label, np.unique(features(text))] += 1
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0, used]), pa.array(totals[1, used])], ["bucket", "others", "toxic"])

    counts = texts.mapInArrow(count, "bucket long, others long, toxic long").groupBy("bucket").agg(
        F.sum("others").alias("others"), F.sum("toxic").alias("toxic")
    ).where(F.col("others") + F.col("toxic") >= MIN_TEXTS).toArrow()
    sizes = dict(texts.groupBy("label").count().collect())
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 30.0 if sizes.get(1) else -30.0)
    buckets, others, toxic = (counts[name].to_numpy() for name in ("bucket", "others", "toxic"))
    ratio = np.log((toxic + 1) / (sizes[1] + 2)) - np.log((others + 1) / (sizes[0] + 2))
    ratios = np.zeros(BUCKETS)
    ratios[buckets] = np.where(np.abs(ratio) >= MIN_RATIO, ratio, 0)

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_used(text, ratios) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.list_(pa.int32())), batch.column(1)], ["buckets", "label"])

    return _fit(texts.mapInArrow(telling, "buckets array<int>, label int").toArrow(), ratios)


def _used(text: str | None, weights: np.ndarray) -> np.ndarray:
    found = features(text)
    return np.unique(found[weights[found] != 0])


def _fit(rows: pa.Table, ratios: np.ndarray) -> ToxicityModel:
    """Logistic regression by gradient descent with momentum; every row has few features."""
    held, label = rows["buckets"].combine_chunks(), rows["label"].to_numpy()
    used, column = np.unique(held.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(label)), held.value_lengths().to_numpy())
    scale = ratios[used]
    value = scale[column]
    weights, bias, speed, bias_speed = np.zeros(len(used)), 0.0, np.zeros(len(used)), 0.0
    rate = 4.0 / max(1.0, (np.bincount(row, value**2, len(label))).mean() + 1)
    for _ in range(STEPS):
        margin = np.bincount(row, weights[column] * value, len(label)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) / len(label)
        speed = 0.9 * speed - rate * (np.bincount(column, error[row] * value, len(used)) + PENALTY * weights / len(label))
        bias_speed = 0.9 * bias_speed - rate * error.sum()
        weights, bias = weights + speed, bias + bias_speed
    found = np.zeros(BUCKETS)
    found[used] = weights * scale
    return ToxicityModel(found, float(bias))


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1, higher for toxic texts; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = np.array([model.weights[_used(text, model.weights)].sum() for text in texts.to_pylist()]) + model.bias
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return score(text)
