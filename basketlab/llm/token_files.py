"""Token-id files: one zstandard frame per document, readable one document at a time.

Each file is a sequence of independent zstandard frames followed by a seek table in the
seekable format: a skippable frame that lists every frame's compressed size, its size
unpacked and a checksum (the low 32 bits of the content's XXH64). The content of a
document's frame is its token ids as little-endian unsigned 32-bit integers. The last frame
before the seek table holds the documents' ids as an Arrow stream.

A folder holds token files and a Parquet table ``manifest`` (file, start, documents,
tokens). Only files in the manifest belong to it: tasks that are lost or run twice leave
files that nothing names.
"""

from __future__ import annotations

import re
import struct
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlab.llm.chunk_table import TEXTS_AT_ONCE, ChunkTable
from basketlab.workspace import cut_lineage

SKIPPABLE_MAGIC, SEEKABLE_MAGIC, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY, FOOTER = "<III", "<IBI"
ENTRY_SIZE, FOOTER_SIZE = struct.calcsize(ENTRY), struct.calcsize(FOOTER)
#: Byte-level BPE never merges over a place where a space and then other text begin.
WORD_START = re.compile(r"(?= \S)")
READ_ROWS = 1000


class SeekableWriter:
    """Writes frames to a stream, then the seek table."""

    def __init__(self, out: BinaryIO) -> None:
        self._out, self._entries = out, bytearray()
        self._compressor = zstandard.ZstdCompressor()

    def add(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._out.write(frame)
        self._entries += struct.pack(ENTRY, len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF)

    def finish(self) -> None:
        count = len(self._entries) // ENTRY_SIZE
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(self._entries) + FOOTER_SIZE))
        self._out.write(self._entries + struct.pack(FOOTER, count, HAS_CHECKSUMS, SEEKABLE_MAGIC))


class SeekableReader:
    """Reads single frames of a seekable stream and checks them."""

    def __init__(self, source: BinaryIO, size: int) -> None:
        self._source, self._decompressor = source, zstandard.ZstdDecompressor()
        source.seek(size - FOOTER_SIZE)
        count, _, magic = struct.unpack(FOOTER, source.read(FOOTER_SIZE))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        source.seek(size - FOOTER_SIZE - count * ENTRY_SIZE)
        self._entries = np.frombuffer(source.read(count * ENTRY_SIZE), "<u4").reshape(-1, 3)
        self._starts = np.cumsum(np.append(0, self._entries[:, 0].astype(np.int64)))

    def __len__(self) -> int:
        return len(self._entries)

    @property
    def sizes(self) -> np.ndarray:
        """Size of each frame's content."""
        return self._entries[:, 1].astype(np.int64)

    def frame(self, i: int) -> bytes:
        packed, size, checksum = self._entries[i].tolist()
        self._source.seek(int(self._starts[i]))
        content = self._decompressor.decompress(self._source.read(packed), max_output_size=size)
        if len(content) != size or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return content


@lru_cache(maxsize=1)
def byte_level_encoder(tokenizer_json: str) -> Callable[[list[str]], list[np.ndarray]]:
    """Function from texts to their ids by a byte-level BPE tokenizer, without added tokens.

    Ids equal those of the library for whole texts, but each distinct word, with the space
    before it, is encoded once. New words are encoded side by side, as one text, and the ids
    are dealt back by the bytes that they stand for. The tokenizer's own special strings hold no
    spaces, so they are found inside a word as they are in a text. A worker keeps its encoder
    from one task to the next.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        # Each character of a token stands for one byte, except in special strings.
        sizes[i] = len(token.encode()) if token in special else len(token)

    def encode(words: list[str]) -> list[list[int]]:
        # Only words that a space begins can stand after others.
        joined = [word for word in words if word[:1] == " " and not word[1:2].isspace()]
        apart = set(words).difference(joined)
        ids = tokenizer.encode("".join(joined), add_special_tokens=False).ids
        word_ends = np.cumsum([len(word) if word.isascii() else len(word.encode()) for word in joined])
        ends = np.searchsorted(np.cumsum(sizes[ids]), word_ends, side="right").tolist()
        found = dict(zip(joined, (ids[start:end] for start, end in zip([0, *ends], ends))))
        found.update((word, tokenizer.encode(word, add_special_tokens=False).ids) for word in apart)
        return [found[word] for word in words]

    table = ChunkTable(encode)
    return lambda texts: table.encode([WORD_START.split(text) for text in texts])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and write ``folder``, documents in ascending order of their ids.

    ``folder`` is a path that Spark and pyarrow can write, shared by all executors. Null
    texts count as empty and hold only ``end_id``. Rows with a null id come first; rows with
    equal ids stay side by side. ``tokenizer_json`` is the content of a byte-level BPE file.
    """
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")

    id_type = docs.schema[id_col].dataType.simpleString()

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ids, tokens = byte_level_encoder(tokenizer_json), [], 0
        store, base = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            writer = SeekableWriter(out)
            for batch in batches:
                # A copy, as the column itself would keep the texts of its batch in memory.
                ids.append(batch.column(0).take(pa.array(np.arange(len(batch)))))
                for at in range(0, len(batch), TEXTS_AT_ONCE):
                    for found in encode([text or "" for text in batch.column(1)[at : at + TEXTS_AT_ONCE].to_pylist()]):
                        writer.add(np.append(found, end_id).astype("<u4").tobytes())
                        tokens += len(found) + 1
            if ids:
                writer.add(_to_stream(pa.table({"id": pa.chunked_array(ids)})))
            writer.finish()
        if ids:
            parts = {"file": [name], "documents": [sum(map(len, ids))], "tokens": [tokens]}
            yield pa.RecordBatch.from_arrays([*map(pa.array, parts.values()), ids[0][:1]], [*parts, "first_id"])

    _make_folder(folder)
    parts = cut_lineage(
        ordered.mapInArrow(write_part, f"file string, documents long, tokens long, first_id {id_type}")
        .withColumn("part", F.spark_partition_id())
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    start = F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")
    parts.select("file", start, "documents", "tokens", "first_id").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """``(id, start, tokens)`` of all documents in ``folder``, or of those whose ids are wanted.

    ``start`` is the number of token ids in all documents before, ``tokens`` the document's
    own ids as little-endian unsigned 32-bit integers. ``wanted`` has the ids as its first
    column; repeated ones count once, and null or unknown ones find nothing. Only the files that
    may hold them are opened, and only their frames unpacked.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    id_type = manifest.schema["first_id"].dataType.simpleString()
    schema = f"id {id_type}, start long, tokens binary"

    def read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                yield from _open_documents(folder, name, start, None)

    if wanted is None:
        files = manifest.select("file", "start")
        # As many tasks as files: left to itself, Spark would give all of these few rows to one.
        return files.repartition(max(1, manifest.count()), "file").mapInArrow(read_part, schema)

    # One row for each file. Ids are in order over all files, null first.
    rows = manifest.orderBy("start").collect()
    known = [row for row in rows if row.first_id is not None]
    # Ids after nulls may be in the file that begins with a null.
    places = [row for row in rows if row.first_id is None][-1:] + known

    def find_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, bisect_right(known, i, key=lambda row: row.first_id) - 1 + len(places) - len(known)) for i in batch.column(0).to_pylist()]
            found = [(i, places[at]) for i, at in found if at >= 0]
            columns = [i for i, _ in found], [row.file for _, row in found], [row.start for _, row in found]
            kinds = batch.schema.types[0], pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(columns, kinds)], ["id", "file", "start"])

    def read_wanted(group: tuple, table: pa.Table) -> pa.Table:
        found = [*_open_documents(folder, group[0].as_py(), group[1].as_py(), table["id"].combine_chunks())]
        return pa.Table.from_batches(found)

    ids = wanted.select(F.col(wanted.columns[0]).cast(id_type).alias("id")).where("id is not null").distinct()
    return ids.mapInArrow(find_files, f"id {id_type}, file string, start long").groupBy("file", "start").applyInArrow(read_wanted, schema)


def _open_documents(folder: str, name: str, start: int, wanted: pa.Array | None) -> Iterator[pa.RecordBatch]:
    store, base = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{base}/{name}") as source:
        yield from read_documents(SeekableReader(source, source.size()), start, wanted)


def read_documents(reader: SeekableReader, start: int, wanted: pa.Array | None) -> Iterator[pa.RecordBatch]:
    """Documents of one file, of which ``start`` tokens precede the first; all, or those wanted."""
    ids = pa.ipc.open_stream(reader.frame(len(reader) - 1)).read_all()["id"].combine_chunks()
    starts = start + np.cumsum(np.append(0, reader.sizes // 4))
    places = np.arange(len(ids)) if wanted is None else np.flatnonzero(pc.is_in(ids, wanted).to_numpy(zero_copy_only=False))
    for at in range(0, max(len(places), 1), READ_ROWS):
        part = places[at : at + READ_ROWS]
        tokens = pa.array([reader.frame(i) for i in part.tolist()], pa.binary())
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(part)), pa.array(starts[part]), tokens], ["id", "start", "tokens"])


def _to_stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _make_folder(folder: str) -> None:
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
