"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters) of a language in
order. A text is compared with each profile by out-of-place distance: how far each of the
text's own most frequent n-grams stands from its place in the profile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
UNDETERMINED = "und"
#: Profiles of so many languages are held in memory; more distinct labels are an error.
MAX_LANGUAGES = 2000
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: n-gram counts that a task gathers before it adds up equal ones.
PENDING_COUNTS = 1 << 20


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text's words, packed into longs and sorted, and their counts.

    Words are lower-cased runs of letters with a space at either end; no n-gram spans two
    words. Both arrays are empty if the text is null or has no letter.
    """
    spaced = f" {NOT_LETTERS.sub(' ', (text or '').lower())} "
    if not any(map(str.isalpha, spaced)):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one = np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = one != ord(" ")
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    return np.unique(
        np.concatenate([one[letter], two[letter[:-1] | letter[1:]], three[letter[1:-1]]]), return_counts=True
    )


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; equally frequent ones by their code."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, lang_col: str, text_col: str, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Profile of each language from all rows whose label isn't null.

    Counts are added up inside each task, then over the cluster; only the profiles, at
    most ``MAX_LANGUAGES`` times ``size`` n-grams, reach the driver. Languages without a
    letter in any text get no profile.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list] = {}
        waiting = 0
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = ngram_counts(text)
                pending.setdefault(lang, []).append(found)
                waiting += len(found[0])
                if waiting > PENDING_COUNTS:
                    pending = {lang: [_added_up(parts)] for lang, parts in pending.items()}
                    waiting = 0
        for lang, parts in pending.items():
            grams, counts = _added_up(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    texts = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counts = texts.where("lang is not null").mapInArrow(count, "lang string, gram long, n long")
    by_frequency = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(by_frequency)).where(F.col("rank") <= size)
    )
    rows = ranked.select("lang", "rank", "gram").limit(MAX_LANGUAGES * size + 1).collect()
    if len(rows) > MAX_LANGUAGES * size:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} distinct labels")
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([p[1] for p in parts]), len(grams))
    return grams, counts.astype(np.int64)


def identify(text: str | Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """Struct ``(lang, score)`` of a text column.

    The score falls from 1 (every n-gram in its place) to 0 (none in the profile). Equally
    near profiles give the first label in order. Texts that are null or have no letter, and
    all texts if there are no profiles, give ``und`` with score 0.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[lang] for lang in langs])) if langs else np.zeros(0, np.int64)
    # Place of each known n-gram in each profile; the last row stands for unknown ones.
    places = np.full((len(known) + 1, len(langs)), -size, np.int64)
    for i, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            own = most_frequent(*ngram_counts(text), size)
            if not len(own) or not langs:
                found.append((UNDETERMINED, 0.0))
                continue
            at = np.searchsorted(known, own)
            at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
            away = np.minimum(np.abs(places[at] - np.arange(len(own))[:, None]), size).sum(axis=0)
            best = int(away.argmin())
            found.append((langs[best], 1.0 - float(away[best]) / (size * len(own))))
        names, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Spark would otherwise predict again for a filter on the result.
    return nearest.asNondeterministic()(text)
