"""Encodes and decodes texts with a SentencePiece model by a table of distinct words.

SentencePiece turns spaces into a marker character. If no piece has a marker after another
character, pieces can't reach from one marked word into the next, so each distinct marked
word is segmented once per task and the ids are joined back in the order of the words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlab.llm.chunk_table import TEXTS_AT_ONCE, ChunkTable

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def words_are_separate(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether marked words can be encoded one by one.

    That takes pieces that hold markers only at their start, one of them the marker alone,
    a marker before the first word, and texts that are otherwise left as they are, runs of
    spaces included.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    plain = "  ﬁ é \tＡ "
    return model.normalize(plain) == MARKER + plain.replace(" ", MARKER) and MARKER in pieces and not any(
        re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces
    )


def codec(text: str | Column, model: bytes) -> Column:
    """Struct ``(ids, decoded)``: a text's ids with the end id last, and the text they decode to.

    Ids equal those of the library for the whole text. ``model`` is the content of a model
    file, so executors need no copy of it. Null texts count as empty and have only the end
    id. Models whose pieces can span words encode whole texts.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = load(model)
        encode, end = _encoder(processor), processor.eos_id()
        slices = (batch[at : at + TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE))
        for texts in slices:
            ids = [np.append(found, np.int32(end)) for found in encode([text or "" for text in texts.to_pylist()])]
            decoded = pa.array([processor.decode(found.tolist()) for found in ids], pa.string())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), decoded], ["ids", "decoded"])

    return encode_and_decode(text)


def _encoder(processor: sentencepiece.SentencePieceProcessor) -> Callable[[list[str]], list[np.ndarray]]:
    if not words_are_separate(processor):
        return lambda texts: [np.array(processor.encode(text), np.int32) for text in texts]
    last_space = [processor.piece_to_id(MARKER)]

    def encode_words(words: list[str]) -> list[list[int]]:
        # The model puts a marker before each word, so the word's own first one is left out.
        # It puts none before an empty text, which is what a single last space leaves.
        found = processor.encode([word[1:] for word in words], num_threads=1)
        return [last_space if word == MARKER else ids for word, ids in zip(words, found)]

    table = ChunkTable(encode_words)
    return lambda texts: table.encode([MARKED_WORD.findall(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts])
