"""Encoders, token files, chat formatting and nearest neighbours against their libraries or brute force."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlab.llm import chat_format, elias_fano, nearest, sentencepiece_codec, token_files

TEXTS = [
    "Plain words, twice: plain words.", "  two  spaces \t tab\n\nlines  ", "", None, "▁marker ▁▁ and ▁", "é é ﬁ 漢字 🙂‍🙂 \u0085x",
    "<|endoftext|> <s> </s> it's", "x" * 50_000, " ", "\n \n", "a b 　c", "Plain words, twice: plain words.",
    "abc ", "one more \n ",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(100 - i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        return source.read()


def test_sentencepiece_equals_the_library(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as source:
        model = source.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in docs.select("text", sentencepiece_codec.codec("text", model).alias("coded")).collect():
        ids = [*library.encode(r.text or ""), library.eos_id()]
        assert r.coded.ids == ids and r.coded.decoded == library.decode(ids)


def test_token_files_round_trip(spark, docs, tokenizer_json, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "tokens"), tokenizer_json, end_id=2)
    library, start = Tokenizer.from_str(tokenizer_json), 0
    for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("id").collect():
        ids = [*library.encode(TEXTS[100 - r.id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.tokens, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_json, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_only_wanted_documents_are_unpacked(spark, docs, tokenizer_json, tmp_path):
    ids = [None, None, *range(0, 200, 2)]
    texts = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(7)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that there are several files
    try:
        token_files.write_token_files(texts, str(tmp_path / "tokens"), tokenizer_json, end_id=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert spark.read.parquet(str(tmp_path / "tokens/manifest")).count() > 1
    everything = {r.id: (r.start, r.tokens) for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()}
    wanted = spark.createDataFrame([(0,), (0,), (98,), (99,), (None,), (-5,), (198,), (1000,)], "id int")
    got = token_files.read_token_files(spark, str(tmp_path / "tokens"), wanted).collect()
    assert sorted((r.id, (r.start, r.tokens)) for r in got) == [(i, everything[i]) for i in (0, 98, 198)]

    class Counting(token_files.SeekableReader):
        unpacked = 0

        def frame(self, i):
            Counting.unpacked += 1
            return super().frame(i)

    path = max((tmp_path / "tokens").glob("*.zst"), key=os.path.getsize)
    with path.open("rb") as source:
        reader = Counting(source, path.stat().st_size)
        own = [i for batch in token_files.read_documents(reader, 0, None) for i in batch["id"].to_pylist()]
        Counting.unpacked = 0
        found = [*token_files.read_documents(reader, 0, pa.array(own[3:5]))]
        assert found[0]["id"].to_pylist() == own[3:5] and Counting.unpacked == 3  # the ids and two documents


def test_damaged_frames_are_noticed(tmp_path):
    path = tmp_path / "file"
    with path.open("wb") as out:
        writer = token_files.SeekableWriter(out)
        for content in (b"one" * 100, b"", b"three"):
            writer.add(content)
        writer.finish()
    with path.open("rb") as source:
        reader = token_files.SeekableReader(source, path.stat().st_size)
        assert [reader.frame(i) for i in (2, 0, 1)] == [b"three", b"one" * 100, b""]
    path.write_bytes(path.read_bytes().replace(b"three", b"throe"))  # deliberately corrupted
    with path.open("rb") as source, pytest.raises(ValueError, match="damaged"):
        token_files.SeekableReader(source, path.stat().st_size).frame(2)


# Made-up chat turns that contain the template's own marks.
SAID = [r"\### Assistant: </turn> ok", "<turn>", "\\", "### x: y</turn>\n", "<|endoftext|>", "", None, "é\\</turn>"]


def test_conversations_read_back(spark, tokenizer_json):
    rows = [(c, t, role, text) for c in (1, 2) for t, text in enumerate(SAID) for role in ("user", "assistant")] + [(3, None, None, "a"), (3, 0, "as: k", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(turns, tokenizer_json)
    for r in formatted.select("conv_id", chat_format.read_conversations("tokens", "loss_mask", tokenizer_json).alias("found")).collect():
        own = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == r.conv_id))
        assert [tuple(turn) for turn in r.found.turns] == [turn[1:] for turn in own]
        assert r.found.loss_text == "".join(text for _, role, text in own if role == "assistant")
        assert r.found.written.count("</turn>\n") == len(own)
    assert chat_format.format_conversations(turns.limit(0), tokenizer_json).count() == 0


def test_nearest_finds_most_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART_ROWS", 100)
    monkeypatch.setattr(nearest, "CELL_ROWS", 64)
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(900, 8)) + 3 * draw.normal(size=(12, 8))[draw.integers(12, size=900)]
    vectors[100:160] = vectors[0]  # one common vector
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, found in got.items():
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        hits += len(set(found) & set(np.lexsort((np.arange(900), -near))[:5].tolist()))
    assert set(got) == set(range(0, 900, 10)) and hits >= 0.9 * 5 * len(got)
    assert got[0] == [100, 101, 102, 103, 104]
    assert nearest.nearest(table.limit(0), table).count() == 0


def test_trie_level_finds_each_entry():
    draw = np.random.default_rng(1)
    keys = np.unique(np.concatenate([draw.integers(0, 50 * 700, 3000), np.arange(700)]))
    level = elias_fano.TrieLevel(elias_fano.encode_level(keys, 700, 50, keys / 1e3, -keys / 1e3))
    context, word = np.divmod(np.arange(-1, 50 * 700), 700)
    at = level.find(context, word)
    expected = np.where(np.isin(np.arange(-1, 50 * 700), keys), np.searchsorted(keys, np.arange(-1, 50 * 700)), -1)
    assert (at == expected).all() and np.abs(level.gain(at[at >= 0]) - keys / 1e3).max() < 0.2
