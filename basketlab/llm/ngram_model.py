"""N-gram language model in a sharded compact trie, learnt from and applied to whole corpora.

Single words are counted exactly, and every longer n-gram that occurs twice is kept,
however large the corpus is. N-grams are dealt to shards by a hash of their context (all
words but the last), so that a context and all its successors are together; the number of
shards grows with the corpus. Spark tasks write one Elias-Fano coded trie level per shard.

Probabilities are interpolated with absolute discounting down to single words. The trie
stores them relative to the n-gram without its first word, as log10 gains, so a text's
score is the sum of what the shards answer for its n-grams, in any order.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from basketlab.llm.elias_fano import TrieLevel, encode_level, open_table, write_table

MIN_COUNT = 2
DISCOUNT = 0.9
HASH_SEED = 42
#: Training tokens for each shard of the trie.
SHARD_TOKENS = 1 << 21
#: Parts in which texts are scored.
ROUNDS = 4
#: Bits of a filter for each n-gram that is kept.
FILTER_BITS = 12
#: Texts handled at a time, and distinct n-grams that a task gathers before adding them up.
TEXTS_AT_ONCE, PENDING = 2_000, 1 << 20


class NgramModel(NamedTuple):
    """Where the trie is, and what was counted: tokens, distinct ones and texts."""

    folder: str
    order: int
    shards: int
    tokens: int
    distinct: int
    texts: int


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, and where each text's tokens begin, plus the end.

    Tokens are words in lower case (A-Z only), then one end token; null texts are empty.
    """
    # Arrow's lower-casing and trimming misread slices that begin inside an array, so rows are copied.
    texts = texts.take(pa.array(np.arange(len(texts))))
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "").cast(pa.large_string())))
    # The empty word after a last space serves as the end token.
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    ended = pc.if_else(pc.equal(trimmed, empty), empty, pc.binary_join_element_wise(trimmed, empty, space))
    words = pc.ascii_split_whitespace(ended)
    coded = words.flatten().dictionary_encode()
    known = map(xxhash.xxh64_intdigest, coded.dictionary.cast(pa.large_binary()).to_pylist(), repeat(HASH_SEED))
    hashes = np.fromiter(known, np.uint64, len(coded.dictionary)).view(np.int64)
    starts = words.offsets.to_numpy()
    return hashes[coded.indices.to_numpy()], (starts - starts[0]).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def joined_key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash of an n-gram from those of its parts without the last and without the first word."""
    mixed = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def ngrams_of(hashes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, Parts, Parts]:
    """Text, context and suffix of each n-gram, which are the n-gram without its last and first word."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    keys, homes = hashes, hashes
    for _ in range(length - 2):
        keys, homes = joined_key(keys[:-1], keys[1:]), keys[: len(keys) - 1]
    inside = text[length - 1 :] == text[: max(len(text) - length + 1, 0)]
    context, suffix = (Parts(keys[part][inside], homes[part][inside]) for part in (slice(None, -1), slice(1, None)))
    return text[length - 1 :][inside], context, suffix


class Parts(NamedTuple):
    """Hashes of n-grams, and those by which they are dealt to shards: of their contexts, or of words."""

    keys: np.ndarray
    homes: np.ndarray


@lru_cache(maxsize=1 << 14)
def _filter_bits(folder: str, name: str) -> np.ndarray | None:
    table = _open_if_written(folder, name)
    return table and np.frombuffer(table["bits"][0].as_buffer(), np.uint8)


def _filter_places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = joined_key(keys, ~keys).view(np.uint64)
    return tuple((half % np.uint64(size)).astype(np.int64) for half in (mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF)))


def write_filter(keys: np.ndarray, folder: str, name: str) -> None:
    """Write a Bloom filter of n-grams that occur often enough; about one in 50 others passes it."""
    bits = np.zeros(8 * (FILTER_BITS * len(keys) // 8 + 1), np.uint8)
    for places in _filter_places(keys, len(bits)):
        bits[places] = 1
    write_table(pa.table({"bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.large_binary())}), folder, name)


def may_be_kept(parts: Parts, folder: str, length: int, shards: int) -> np.ndarray:
    """Whether each n-gram of this length may be in the model; False is certain."""
    shard_of, found = parts.homes % shards, np.zeros(len(parts.keys), bool)
    order = np.argsort(shard_of, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(shard_of[order])) + 1) if len(order) else ():
        bits = _filter_bits(folder, f"filter{length}-{shard_of[own[0]]}")
        if bits is not None:
            one, two = (bits[places >> 3] >> (places & 7) & 1 for places in _filter_places(parts.keys[own], 8 * len(bits)))
            found[own] = (one & two).astype(bool)
    return found


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let each job remove its shuffle files when it ends, not when their last reader is forgotten."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def learn_ngrams(texts: DataFrame, folder: str, order: int = 3) -> NgramModel:
    """Learn from the first column of ``texts`` and write the trie into ``folder``.

    ``folder`` is a new path in storage that all executors share. Null texts count as empty
    texts, which hold an end token; without any rows, there are no tokens. Repeated texts count
    each time.
    """
    with _dropping_shuffles(texts.sparkSession):
        return _learn(texts, folder, order)


def _learn(texts: DataFrame, folder: str, order: int) -> NgramModel:
    spark = texts.sparkSession

    def words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes = tokens_of(text)[0]
        return hashes, hashes

    _added_up(texts, words).select(F.col("context").alias("key"), "n").write.parquet(f"{folder}/counts1")
    shorter = spark.read.parquet(f"{folder}/counts1")
    end = int(tokens_of(pa.array([""]))[0][0])
    tokens, distinct, ends = shorter.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("key") == end, F.col("n"))), F.lit(0))
    ).first()
    model = NgramModel(folder, order, -(-tokens // SHARD_TOKENS) or 1, tokens, distinct, ends)

    def write_words(group: tuple, table: pa.Table) -> pa.Table:
        write_table(table.select(["key", "n"]).sort_by("key").combine_chunks(), folder, f"level1-{group[0].as_py()}")
        often = table["n"].to_numpy() >= MIN_COUNT
        write_filter(table["key"].to_numpy()[often], folder, f"filter1-{group[0].as_py()}")
        return table.select(["n"]).slice(0, 1)

    shard = F.pmod("key", F.lit(model.shards)).alias("shard")
    shorter.select("key", "n", shard).groupBy("shard").applyInArrow(write_words, "n long").agg(F.count("*")).first()
    shorter = shorter.withColumn("log_p", F.log10((F.col("n") + 0.5) / _total(model)))
    for length in range(2, order + 1):

        def grams(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            # An n-gram with a part that is too rare is too rare itself.
            _, context, suffix = ngrams_of(*tokens_of(text), length)
            kept = may_be_kept(context, folder, length - 1, model.shards) & may_be_kept(suffix, folder, length - 1, model.shards)
            return context.keys[kept], suffix.keys[kept]

        def write_shard(group: tuple, table: pa.Table) -> pa.Table:
            write_filter(joined_key(table["context"].to_numpy(), table["suffix"].to_numpy()), folder, f"filter{length}-{group[0].as_py()}")
            return _write_shard(folder, f"level{length}-{group[0].as_py()}", table)

        # Parts of an n-gram occur at least as often as it does, so both are in the level above.
        _added_up(texts, grams).where(F.col("n") >= MIN_COUNT).write.parquet(f"{folder}/found{length}")
        found = spark.read.parquet(f"{folder}/found{length}")
        found = found.join(shorter.select(F.col("key").alias("context"), F.col("n").alias("context_n")), "context")
        found = found.join(shorter.select(F.col("key").alias("suffix"), F.col("log_p").alias("suffix_log_p")), "suffix")
        dealt = found.withColumn("shard", F.pmod("context", F.lit(model.shards))).groupBy("shard")
        written = dealt.applyInArrow(write_shard, "key long, n long, log_p double")
        if length == order:  # nothing builds on the last level's counts
            written.agg(F.count("*")).first()
        else:
            written.write.parquet(f"{folder}/counts{length}")
            shorter = spark.read.parquet(f"{folder}/counts{length}")
    return model


def _total(model: NgramModel) -> float:
    return model.tokens + 0.5 * (model.distinct + 1)


def _write_shard(folder: str, name: str, table: pa.Table) -> pa.Table:
    """Write the n-grams of one shard; returns their keys, counts and log10 probabilities."""
    context, suffix, n, context_n, below = (table[x].to_numpy() for x in ("context", "suffix", "n", "context_n", "suffix_log_p"))
    contexts, context_at = np.unique(context, return_inverse=True)
    suffixes, suffix_at = np.unique(suffix, return_inverse=True)
    seen = (n - DISCOUNT) / context_n
    rest = np.maximum(1 - np.bincount(context_at, seen, len(contexts)), 1e-6)
    log_p = np.log10(seen + rest[context_at] * 10.0**below)
    keys = context_at * len(suffixes) + suffix_at
    order = np.argsort(keys)
    level = encode_level(keys[order], len(suffixes), len(contexts), (log_p - below)[order], np.log10(rest))
    for part, values in (("contexts", contexts), ("suffixes", suffixes)):
        level = level.append_column(part, pa.array([values.tobytes()], pa.large_binary()))
    write_table(level, folder, name)
    return pa.table({"key": joined_key(context, suffix), "n": n, "log_p": log_p})


def _added_up(texts: DataFrame, parts_of) -> DataFrame:
    """``(context, suffix, n)``: how often all texts have each pair, added up in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, waiting = [], 0
        for part in _slices(batches):
            context, suffix = parts_of(part.column(0))
            pending.append(_merged([(context, suffix, np.ones(len(context), np.int64))]))
            waiting += len(pending[-1][0])
            if waiting > PENDING:
                yield _counted(pending)
                pending, waiting = [], 0
        if pending:
            yield _counted(pending)

    found = texts.select(texts.columns[0]).mapInArrow(count, "context long, suffix long, n long")
    return found.groupBy("context", "suffix").agg(F.sum("n").alias("n"))


def _counted(parts: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(parts)], ["context", "suffix", "n"])


def _merged(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    context, suffix, n = (np.concatenate(x) for x in zip(*parts))
    keys = joined_key(context, suffix)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    first = order[starts]
    return context[first], suffix[first], np.add.reduceat(n[order], starts) if len(starts) else n


class Shard:
    """One shard of a level, and the counts of the words that are contexts in it."""

    def __init__(self, folder: str, length: int, shard: int) -> None:
        self._words = _open_if_written(folder, f"level1-{shard}") if length == 2 else None
        table = _open_if_written(folder, f"level{length}-{shard}")
        self._level = table and TrieLevel(table)
        if table:
            self._contexts, self._suffixes = (np.frombuffer(table[x][0].as_buffer(), np.int64) for x in ("contexts", "suffixes"))

    def counts(self, words: np.ndarray) -> np.ndarray:
        if not self._words:
            return np.zeros(len(words), np.int64)
        at = _places(self._words["key"].to_numpy(), words)
        return np.where(at >= 0, self._words["n"].to_numpy()[at], 0)

    def gains(self, contexts: np.ndarray, context_at: np.ndarray, suffixes: np.ndarray, suffix_at: np.ndarray) -> np.ndarray:
        """Gain of each n-gram, given by places in its distinct parts; else its context's back-off, if known."""
        gains = np.zeros(len(context_at))
        if self._level:
            context = _places(self._contexts, contexts)[context_at]
            at = self._level.find(context, _places(self._suffixes, suffixes)[suffix_at])
            gains[context >= 0] = self._level.backoff(context[context >= 0])
            gains[at >= 0] = self._level.gain(at[at >= 0])
        return gains


def _places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each value in a sorted array that isn't empty; -1 for others."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


def _open_if_written(folder: str, name: str) -> pa.Table | None:
    store, base = fs.FileSystem.from_uri(folder)
    return open_table(folder, name) if store.get_file_info(f"{base}/{name}").type == fs.FileType.File else None


def score_texts(docs: DataFrame, model: NgramModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its texts, with n_tokens, n_known, base_score and score.

    ``base_score`` is the log10 probability of a text's tokens by their own counts,
    ``score`` that of the model; ``n_known`` is the number of tokens that occur in the
    training texts. Columns of ``docs`` with these names are replaced.

    Slices of texts send their n-grams to the shards, whose answers are added up by slice. That
    takes several times the texts' size, so it is done in ``ROUNDS``, each with its share of the
    rows, whose results are written beside the model.
    """
    folder = f"{model.folder}/scores/{uuid.uuid4().hex}"
    numbered = docs.select("*", (F.monotonically_increasing_id() % ROUNDS).alias("scoring_round"))
    with _dropping_shuffles(docs.sparkSession):
        for i in range(ROUNDS):
            part = numbered.where(F.col("scoring_round") == i).select(*[F.col(name) for name in docs.columns])
            _score(part, model, text_col).write.mode("append").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _score(docs: DataFrame, model: NgramModel, text_col: str) -> DataFrame:
    result = {"n_tokens": LongType(), "n_known": LongType(), "base_score": DoubleType(), "score": DoubleType()}
    others = [name for name in docs.columns if name not in (text_col, *result)]
    schema = StructType([docs.schema[name] for name in others])
    for name, kind in result.items():
        schema = schema.add(name, kind)
    total = _total(model)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again gives its slices the same names.
        for number, part in enumerate(_slices(batches)):
            name = f"{TaskContext.get().partitionId()} {number}"
            hashes, starts = tokens_of(part.column(0))
            # The texts' other columns take part in no look-up and go to any shard.
            # Taking the rows leaves the rest of their batch behind.
            own = part.select(list(range(1, part.num_columns))).take(pa.array(np.arange(len(part))))
            kept = pickle.dumps((pa.Table.from_batches([own]), np.diff(starts)))
            rows = [(name, 0, number % model.shards, kept)]
            for length in range(2, model.order + 1):
                text, context, suffix = ngrams_of(hashes, starts, length)
                if length > 2:  # without its context, the model has nothing to say about an n-gram
                    kept = may_be_kept(context, model.folder, length - 1, model.shards)
                    text, context, suffix = text[kept], Parts(context.keys[kept], context.homes), Parts(suffix.keys[kept], suffix.homes)
                context, suffix = context.keys, suffix.keys
                shard = context % model.shards
                order = np.argsort(shard, kind="stable")
                ends = np.flatnonzero(np.diff(shard[order], append=-1)) + 1
                for at in np.split(order, ends[:-1]) if len(order) else ():
                    asked = pickle.dumps((_smallest(text[at]), *_coded(context[at]), *_coded(suffix[at])))
                    rows.append((name, length, int(shard[at[0]]), asked))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["slice", "length", "shard", "content"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, shard = None, None
        for batch in batches:
            for name, length, number, content in zip(*batch.columns):
                answered = content.as_py()
                if length.as_py():
                    if opened != (length.as_py(), number.as_py()):
                        opened = length.as_py(), number.as_py()
                        shard = Shard(model.folder, *opened)
                    answered = pickle.dumps(_answer(shard, opened[0], total, *pickle.loads(answered)))
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()]), pa.array([length.as_py()]), pa.array([answered])], ["slice", "length", "content"])

    def add_up(answers: pa.Table) -> pa.Table:
        parts = [(length, pickle.loads(content)) for length, content in zip(answers["length"].to_pylist(), answers["content"].to_pylist())]
        table, n_tokens = next(content for length, content in parts if not length)
        # Each text has one end token, which is nothing's context.
        known = np.full(len(n_tokens), float(model.texts > 0))
        base = np.full(len(n_tokens), np.log10((model.texts + 0.5) / total))
        gain = np.zeros(len(n_tokens))
        for length, content in sorted((part for part in parts if part[0]), key=lambda part: part[0]):
            texts, *sums = content
            for whole, own in zip((known, base, gain), sums):
                whole[texts] += own
        for name, values in zip(result, (n_tokens.astype(np.int64), known.astype(np.int64), base, base + gain)):
            table = table.append_column(name, pa.array(values))
        return table

    asked = docs.select(text_col, *others).mapInArrow(ask, "slice string, length long, shard long, content binary")
    # A task answers for one or two shards of a level, so that each is opened once in a round.
    dealt = asked.repartition(model.order * model.shards, "length", "shard")
    answers = dealt.sortWithinPartitions("length", "shard").mapInArrow(answer, "slice string, length long, content binary")
    return answers.groupBy("slice").applyInArrow(add_up, schema)


def _smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, and the place of each value among them."""
    distinct, places = np.unique(values, return_inverse=True)
    return distinct, _smallest(places)


def _answer(
    shard: Shard, length: int, total: float, text: np.ndarray, contexts: np.ndarray, context_at: np.ndarray, suffixes: np.ndarray, suffix_at: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Texts, and each one's sums: known words, their log10 probabilities and gains."""
    texts, place = np.unique(text, return_inverse=True)
    known, base = np.zeros(len(texts)), np.zeros(len(texts))
    if length == 2:  # each word but the end token is the context of one pair
        n = shard.counts(contexts)
        known = np.bincount(place, (n > 0)[context_at], len(texts))
        base = np.bincount(place, np.log10((n + 0.5) / total)[context_at], len(texts))
    return texts, known, base, np.bincount(place, shard.gains(contexts, context_at, suffixes, suffix_at), len(texts))
