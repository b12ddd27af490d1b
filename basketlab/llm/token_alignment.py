"""Aligns the tokens of two tokenizers on each text and counts which ids meet how often.

Tokens of the two are linked where their bytes overlap. All ends of tokens, taken together,
cut a text into pieces that each lie in one token of either tokenizer, and each piece is one
link. Counts of linked id pairs are dense vectors, indexed by a minimal perfect hash of the
distinct pairs: tasks add up the pairs of their own texts, groups of tasks add their vectors,
then groups of groups. Texts are encoded once; their ids are aligned again to look up counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.chunk_table import TEXTS_AT_ONCE, ChunkTable
from basketlab.llm.elias_fano import open_table, write_table
from basketlab.llm.perfect_hash import PerfectHash
from basketlab.llm.sentencepiece_codec import MARKER, load, words_are_separate

#: How GPT-2's byte-level tokenizers cut texts before they merge bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Neither tokenizer has tokens that reach over a place where a single space and a word begin.
WORD_START = re.compile(r"(?<! )(?= \S)")
#: Distinct pairs in each shard of the hash, and vectors that are added up at a time.
SHARD_PAIRS, FAN_IN = 1 << 20, 32
#: Links that a task gathers before adding them up.
PENDING = 1 << 22
#: The added figures, and the name of the struct that holds them for a moment.
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
ALIGNED = "aligned_tokens_of_text"


class Vocabularies:
    """Bytes of each id of both tokenizers, and how to encode texts."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        self._ranks = byte_level_ranks(byte_level_json)
        self._pieces = load(piece_model)
        if not words_are_separate(self._pieces):
            raise ValueError("the piece model must keep words apart and leave texts as they are")
        self.a = [b""] * (max(self._ranks.values()) + 1)
        for token, i in self._ranks.items():
            self.a[i] = token
        self.b = [self._piece_bytes(i) for i in range(self._pieces.get_piece_size())]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace(MARKER, " ").encode()

    def encoders(self) -> tuple[Callable, Callable]:
        """Functions from lists of words to ids; each word begins with the space before it."""
        one = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=self._ranks, special_tokens={})
        a = ChunkTable(lambda words: [one.encode_ordinary(word) for word in words])
        # The model puts a space before each word by itself.
        b = ChunkTable(lambda words: self._pieces.encode([word[1:] for word in words], num_threads=1))
        return a.encode, b.encode


def byte_level_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Ids of a byte-level BPE tokenizer by the bytes that they stand for.

    The file writes printable bytes of Latin-1 as themselves and others as characters from 256
    on. Ids serve as ranks, so they must have the order of the merges, as GPT-2's have.
    """
    model = json.loads(tokenizer_json)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    added = {token["content"] for token in model["added_tokens"]}
    vocabulary = model["model"]["vocab"]
    merged = [vocabulary["".join(pair)] for pair in model["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids don't have the order of the merges")
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in added}


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, folder: str, text_col: str = "text") -> DataFrame:
    """``docs`` without its texts, with how the two tokenizers' tokens of each text meet.

    Texts are encoded with a space before them, by a byte-level BPE file (A) and a SentencePiece
    model (B), both given by content; special tokens' strings are plain text. Added columns:

    - ``n_a``, ``n_b``: tokens; ``n_links``: pairs of tokens whose bytes overlap;
    - ``groups``: ids between places where tokens of both end, like ``1,2|7;3|8,9``;
      ``n_groups``: how many there are;
    - ``count_sum``: sum over the links of how many links of all texts join the same two ids;
      ``n_best``: links whose ids are joined as often as any pair with the same B id.

    Null and empty texts, and those that the ids don't stand for exactly, have zeros and empty
    groups. Repeated rows count each time. Columns of ``docs`` with these names are replaced.

    ``folder`` is a new path in storage that all executors share. Each task maps the files of
    counts there, 16 bytes for each distinct pair; the product of the vocabularies bounds them.
    """
    spark = docs.sparkSession
    others = [name for name in docs.columns if name not in (text_col, "groups", *COUNTS)]

    @F.arrow_udf("a binary, b binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabularies = Vocabularies(byte_level_json, piece_model)
        encoders = vocabularies.encoders()
        for texts in _slices(batches):
            ids = _encode_both([f" {text}" if text else "" for text in texts.to_pylist()], encoders, vocabularies)
            yield pa.StructArray.from_arrays([pa.array(part, pa.binary()) for part in ids], ["a", "b"])

    # The other columns wait under names that can't clash with those of the ids.
    waiting = [F.col(name).alias(f"column{i}") for i, name in enumerate(others)]
    docs.select(encode(text_col).alias("ids"), *waiting).write.parquet(f"{folder}/ids")
    encoded = spark.read.parquet(f"{folder}/ids")
    vocabularies = Vocabularies(byte_level_json, piece_model)
    sizes = [np.array([len(token) for token in tokens]) for tokens in (vocabularies.a, vocabularies.b)]
    shards, best = _count_pairs(encoded, sizes, folder)

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS) + ", groups string")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts, names = PairCounts(folder, shards), _written_ids(sizes)
        for ids in _slices(batches):
            links = Links(ids, sizes)
            count = counts.of(links.pairs)
            figures = [
                links.n_a, links.n_b, links.per_text(links.is_shared), links.per_text(np.ones(len(count), np.int64)),
                links.per_text(count == best[links.pairs % len(best)]), links.per_text(count),
            ]
            groups = [b"".join(map(names.__getitem__, tokens.tolist()))[:-1].decode() for tokens in links.grouped_tokens()]
            yield pa.StructArray.from_arrays([*map(pa.array, figures), pa.array(groups, pa.string())], [*COUNTS, "groups"])

    found = encoded.select(*[F.col(f"column{i}").alias(name) for i, name in enumerate(others)], look_up("ids").alias(ALIGNED))
    return found.select(*others, f"{ALIGNED}.*")


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (batch[at : at + TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE))


def _id_type(size: int) -> np.dtype:
    return np.min_scalar_type(size - 1)


def _encode_both(texts: list[str], encoders: tuple, vocabularies: Vocabularies) -> tuple[list[bytes], list[bytes]]:
    """Ids of each text by both tokenizers; none where either's tokens don't spell the text."""
    words = [WORD_START.split(text) if text else [] for text in texts]
    words = [[word for word in found if word] for found in words]
    result = [], []
    for text, a, b in zip(texts, encoders[0](words), encoders[1](words)):
        spelt = text.encode()
        exact = all(
            b"".join(map(tokens.__getitem__, ids.tolist())) == spelt for tokens, ids in ((vocabularies.a, a), (vocabularies.b, b))
        )
        for part, ids, tokens in zip(result, (a, b), (vocabularies.a, vocabularies.b)):
            part.append(ids.astype(_id_type(len(tokens))).tobytes() if exact else b"")
    return result


def _written_ids(sizes: list[np.ndarray]) -> list[bytes]:
    """Each id with what follows it: a comma (even places) or the end of its part of a group (odd)."""
    ends = (b",", b"|"), (b",", b";")
    return [b"%d%b" % (i, end) for own, size in zip(ends, sizes) for i in range(len(size)) for end in own]


class Links:
    """Links between the two tokenizers' tokens of several texts.

    ``pairs`` holds the two ids of each link as one number; ``is_shared`` tells whether tokens
    of both end where the link does.
    """

    def __init__(self, ids: pa.Array, sizes: list[np.ndarray]) -> None:
        contents = [ids.field(part).to_pylist() for part in ("a", "b")]
        kinds = [_id_type(len(size)) for size in sizes]
        self.n_a, self.n_b = (np.array([len(x) // kind.itemsize for x in content], np.int64) for content, kind in zip(contents, kinds))
        self._a, self._b = (np.frombuffer(b"".join(content), kind).astype(np.int64) for content, kind in zip(contents, kinds))
        # Both tokenizers' tokens of a text are equally long in total, so the ends of texts agree.
        self._ends_a, self._ends_b = np.cumsum(sizes[0][self._a]), np.cumsum(sizes[1][self._b])
        cuts = np.sort(np.concatenate([self._ends_a, self._ends_b]), kind="stable")
        self._is_double = np.append(cuts[1:] == cuts[:-1], False)[: len(cuts)]
        first = np.append(True, ~self._is_double[:-1])[: len(cuts)]
        self.is_shared, cuts = self._is_double[first], cuts[first]
        at_a, at_b = np.searchsorted(self._ends_a, cuts), np.searchsorted(self._ends_b, cuts)
        self.pairs = self._a[at_a] * len(sizes[1]) + self._b[at_b]
        self._shared, self._names_a = cuts[self.is_shared], 2 * len(sizes[0])
        text_ends = np.append(0, self._ends_a)[np.cumsum(self.n_a)]
        self._text_ends = np.searchsorted(cuts, text_ends, side="right")

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of the values, given for each link, over each text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self._text_ends], prepend=0)

    def grouped_tokens(self) -> list[np.ndarray]:
        """Places in ``_written_ids`` of each text's tokens, group by group, A's before B's."""
        group_a, group_b = np.searchsorted(self._shared, self._ends_a), np.searchsorted(self._shared, self._ends_b)
        written = np.empty(len(self._a) + len(self._b), np.int64)
        written[np.arange(len(self._a)) + np.searchsorted(group_b, group_a)] = 2 * self._a + (self._shared[group_a] == self._ends_a)
        last = self._shared[group_b] == self._ends_b
        written[np.arange(len(self._b)) + np.searchsorted(group_a, group_b, side="right")] = self._names_a + 2 * self._b + last
        return np.split(written, np.cumsum(self.n_a + self.n_b)[:-1])


def _count_pairs(encoded: DataFrame, sizes: list[np.ndarray], folder: str) -> tuple[int, np.ndarray]:
    """Write how many links join each pair; returns the number of shards and each B id's highest count."""
    spark, vocabulary = encoded.sparkSession, len(sizes[1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, pending = TaskContext.get().partitionId(), []
        for ids in _slices(batch.column(0) for batch in batches):
            pending.append(Links(ids, sizes).pairs)
            if sum(map(len, pending)) > PENDING:
                yield _counted(task, pending)
                pending = []
        if pending:
            yield _counted(task, pending)

    encoded.select("ids").mapInArrow(count, "task long, pair long, n long").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    distinct, tasks = pairs.agg(F.count_distinct("pair"), F.coalesce(F.max("task"), F.lit(0)) + 1).first()
    shards = -(-distinct // SHARD_PAIRS) or 1
    pairs = pairs.withColumn("shard", F.col("pair") % shards)

    def write_hash(group: tuple, table: pa.Table) -> pa.Table:
        keys = table["pair"].to_numpy()
        found = PerfectHash.of(keys)
        parts = {"sizes": found.sizes, "words": found.words, "pairs": keys[np.argsort(found.find(keys))]}
        write_table(_one_row(parts), folder, f"hash-{group[0].as_py()}")
        return table.select(["pair"]).slice(0, 1)

    pairs.select("shard", "pair").distinct().groupBy("shard").applyInArrow(write_hash, "pair long").agg(F.count("*")).first()

    def to_vector(group: tuple, table: pa.Table) -> pa.Table:
        index, stored = open_hash(folder, group[0].as_py())
        # Doubles hold whole numbers exactly up to 2^53.
        vector = np.bincount(index.find(table["pair"].to_numpy()), table["n"].to_numpy(), len(stored)).astype(np.int64)
        return pa.table({"shard": [group[0].as_py()], "branch": [group[1].as_py()], "vector": pa.array([vector.tobytes()], pa.binary())})

    def add_vectors(group: tuple, table: pa.Table) -> pa.Table:
        vector = sum(np.frombuffer(part.as_py(), np.int64) for part in table["vector"])
        return pa.table({"shard": [group[0].as_py()], "branch": [group[1].as_py()], "vector": pa.array([vector.tobytes()], pa.binary())})

    def write_vector(group: tuple, table: pa.Table) -> pa.Table:
        shard, vector = group[0].as_py(), np.frombuffer(table["vector"][0].as_py(), np.int64)
        write_table(_one_row({"counts": vector}), folder, f"counts-{shard}")
        b = open_hash(folder, shard)[1] % vocabulary
        highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(highest, b, vector)
        return pa.table({"b": np.flatnonzero(highest), "n": highest[highest > 0]})

    branch, schema = F.expr(f"task div {FAN_IN}").alias("branch"), "shard long, branch long, vector binary"
    vectors = pairs.select("shard", branch, "pair", "n").groupBy("shard", "branch").applyInArrow(to_vector, schema)
    branches = -(-tasks // FAN_IN)
    while branches > 1:
        branch = F.expr(f"branch div {FAN_IN}").alias("branch")
        vectors = vectors.select("shard", branch, "vector").groupBy("shard", "branch").applyInArrow(add_vectors, schema)
        branches = -(-branches // FAN_IN)
    best = np.zeros(vocabulary, np.int64)
    highest = vectors.groupBy("shard").applyInArrow(write_vector, "b long, n long").groupBy("b").agg(F.max("n"))
    for b, n in highest.collect():  # at most one row for each id of the vocabulary
        best[b] = n
    return shards, best


def _counted(task: int, pairs: list[np.ndarray]) -> pa.RecordBatch:
    distinct, n = np.unique(np.concatenate(pairs), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), task)), pa.array(distinct), pa.array(n)], ["task", "pair", "n"])


def _one_row(parts: dict[str, np.ndarray]) -> pa.Table:
    return pa.table({name: pa.array([values.tobytes()], pa.large_binary()) for name, values in parts.items()})


def open_hash(folder: str, shard: int) -> tuple[PerfectHash, np.ndarray]:
    """The hash of a shard's pairs, and the pair at each index."""
    table = open_table(folder, f"hash-{shard}")
    sizes, words, pairs = (np.frombuffer(table[name][0].as_buffer(), kind) for name, kind in (("sizes", "<i8"), ("words", "<u8"), ("pairs", "<i8")))
    return PerfectHash(sizes, words), pairs


class PairCounts:
    """Counts of linked pairs, read from the shards' files as they are needed."""

    def __init__(self, folder: str, shards: int) -> None:
        self._folder, self._shards, self._opened = folder, shards, {}

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """Count of each pair; 0 for pairs that no text has."""
        counts, shard_of = np.zeros(len(pairs), np.int64), pairs % self._shards
        for shard in np.unique(shard_of).tolist():
            if shard not in self._opened:
                vector = open_table(self._folder, f"counts-{shard}")["counts"][0].as_buffer()
                self._opened[shard] = *open_hash(self._folder, shard), np.frombuffer(vector, np.int64)
            index, stored, vector = self._opened[shard]
            own = np.flatnonzero(shard_of == shard)
            at = index.find(pairs[own])
            counts[own] = np.where((at >= 0) & (stored[at] == pairs[own]), vector[at], 0)
        return counts
