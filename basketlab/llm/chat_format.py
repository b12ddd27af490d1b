"""Formats conversations as token ids with a loss mask, and reads them back.

Every turn is encoded by itself and framed by reserved ids, which no text can produce:
``TURN role ROLE_END text TURN_END``. Written out, the ids read ``### role: text</turn>``.
Strings in a text that could be taken for such marks, or for a special token of the
tokenizer, are escaped with a backslash, so the written form can be told apart too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Rows whose tokens are held as Python lists at a time.
ROWS_AT_ONCE = 200
MARKS = ("### ", ": ", "</turn>\n")
CONTROL_STRINGS = re.compile(r"(#)(?=## )|(<)(?=/?turn>)|(<)(?=\|[a-z_]+\|>)")
CONTROL_IN_ROLE = re.compile(r"(:)(?= )")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def _slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[tuple[pa.Array, ...]]:
    for columns in batches:
        for at in range(0, len(columns[0]), ROWS_AT_ONCE):
            yield tuple(column[at : at + ROWS_AT_ONCE] for column in columns)


def escape(text: str, is_role: bool = False) -> str:
    """Double each backslash, and put one after the first character of a control string."""
    text = CONTROL_STRINGS.sub(lambda found: found[0] + "\\", text.replace("\\", "\\\\"))
    return CONTROL_IN_ROLE.sub(r"\1\\", text) if is_role else text


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _reserved(tokenizer: Tokenizer) -> tuple[int, int, int]:
    """The three ids after the vocabulary: TURN, ROLE_END and TURN_END."""
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    return size, size + 1, size + 2


def format_conversations(
    turns: DataFrame, tokenizer_json: str, loss_role: str = "assistant", id_col: str = "conv_id",
    turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """``(id_col, tokens, loss_mask)`` per conversation.

    ``loss_mask`` has a 1 for each token of the texts of ``loss_role`` and 0 elsewhere.
    Turns stand in the order of ``turn_col``; null turns come first, and turns with equal
    numbers are ordered by role and text. Repeated rows are repeated turns. Null roles and
    texts count as empty. Rows with a null conversation id form one conversation.
    """

    @F.arrow_udf("tokens array<int>, text_start int")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        turn, role_end, turn_end = _reserved(tokenizer)
        for roles, texts in _slices(batches):
            segments = [escape(role, is_role=True) for role in roles.to_pylist()] + [escape(text) for text in texts.to_pylist()]
            ids = [found.ids for found in tokenizer.encode_batch_fast(segments, add_special_tokens=False)]
            framed = [[turn, *role, role_end, *text, turn_end] for role, text in zip(ids, ids[len(roles) :])]
            starts = [len(role) + 2 for role in ids[: len(roles)]]
            yield pa.StructArray.from_arrays([pa.array(framed, pa.list_(pa.int32())), pa.array(starts, pa.int32())], ["tokens", "text_start"])

    @F.arrow_udf("array<tinyint>")
    def mask(lengths: pa.Array, text_starts: pa.Array) -> pa.Array:
        return pa.array([_loss_mask(*map(np.array, pair)) for pair in zip(lengths.to_pylist(), text_starts.to_pylist())], pa.list_(pa.int8()))

    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in (role_col, text_col))
    rows = turns.select(F.col(id_col), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    encoded = rows.select(id_col, "turn", "role", "text", encode("role", "text").alias("encoded"))
    # Where the text starts within the turn's tokens; -1 for turns without loss.
    start = F.when(F.col("role") == loss_role, F.col("encoded.text_start")).otherwise(-1)
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "encoded.tokens", start.alias("text_start"))))
    whole = encoded.groupBy(id_col).agg(ordered.alias("turns"))
    lengths = F.transform("turns.tokens", lambda tokens: F.size(tokens))
    return whole.select(id_col, F.flatten("turns.tokens").alias("tokens"), mask(lengths, F.col("turns.text_start")).alias("loss_mask"))


def _loss_mask(lengths: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Mask by prefix sums: +1 where a text under the loss starts, -1 where it ends."""
    ends = np.cumsum(lengths)
    counted = text_starts >= 0
    steps = np.zeros(ends[-1] + 1, np.int8)
    np.add.at(steps, (ends - lengths + text_starts)[counted], 1)
    np.add.at(steps, ends[counted] - 1, -1)  # the last token of a turn is its end mark
    return np.cumsum(steps[:-1], dtype=np.int8)


def read_conversations(tokens: str | Column, loss_mask: str | Column, tokenizer_json: str) -> Column:
    """Struct ``(turns, loss_text, written)`` read back from formatted conversations.

    ``turns`` lists role and text, ``loss_text`` is all text under the mask, and ``written``
    the conversation with its marks, texts still escaped.
    """

    @F.arrow_udf("turns array<struct<role:string,text:string>>, loss_text string, written string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        for columns in _slices(batches):
            found = [_read(tokenizer, *(np.array(x, np.int64) for x in pair)) for pair in zip(*(column.to_pylist() for column in columns))]
            yield pa.array(found, READ_TYPE)

    return read(tokens, loss_mask)


READ_TYPE = pa.struct([
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss_text", pa.string()), ("written", pa.string())
])


def _read(tokenizer: Tokenizer, tokens: np.ndarray, loss_mask: np.ndarray) -> dict:
    turn, role_end, turn_end = _reserved(tokenizer)
    starts, middles, ends = (np.flatnonzero(tokens == mark) for mark in (turn, role_end, turn_end))
    segments = [tokens[a + 1 : b].tolist() for pair in zip(starts, middles, ends) for a, b in zip(pair, pair[1:])]
    texts = tokenizer.decode_batch(segments, skip_special_tokens=False)
    steps = np.diff(loss_mask, prepend=0, append=0)
    masked = [tokens[a:b].tolist() for a, b in zip(np.flatnonzero(steps == 1), np.flatnonzero(steps == -1))]
    before_role, after_role, after_text = MARKS
    pairs = list(zip(texts[::2], texts[1::2]))
    return {
        "turns": [{"role": unescape(role), "text": unescape(text)} for role, text in pairs],
        "loss_text": "".join(map(unescape, tokenizer.decode_batch(masked, skip_special_tokens=False))),
        "written": "".join(f"{before_role}{role}{after_role}{text}{after_text}" for role, text in pairs),
    }
