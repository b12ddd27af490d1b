"""What each stage of the corpus pipeline keeps, drops and changes, on small made-up documents."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline

DRAW = random.Random(6)
WORDS = ["".join(DRAW.choices("abcdefghijklmnop", k=6)) for _ in range(400)]


def prose(n):
    return " ".join(DRAW.choices(WORDS, k=n))


LONG, OTHER, PASSAGE = prose(400), prose(60), prose(30)
ROWS = [
    (1, OTHER), (2, LONG), (2, LONG), (3, LONG), (None, LONG + " end"), (None, PASSAGE + " and"), (5, "mail x@example.com now " + prose(30)),
    (6, prose(50)), (6, prose(50)), (7, None), (8, ""), (9, "12 + 3"),
]
#: Names that the operators use for columns of their own.
CLASHING = ["n_words", "n_hit", "item_ids", "contaminated", "benchmark_hits", "found_lang", "personal_data", "masked_spans", "key", "column0"]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in ROWS], "doc_id long, text string, lang string, source string, n_chars long")
    return frame.select("*", *[F.lit(name).alias(name) for name in CLASHING]).cache()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, docs):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def texts(result, docs):
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r[name] == name for r in rows for name in CLASHING)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_stages_that_filter(spark, docs, folder):
    rows = sorted(ROWS, key=str)
    known = [row for row in rows if row[1] and any(c.isalpha() for c in row[1])]
    assert texts(corpus_pipeline.keep_known_languages(spark, docs, folder), docs) == known
    # One row of each group: of equal ids too, and a null id only where no copy has an id.
    dropped = [(2, LONG), (3, LONG), (None, LONG + " end"), (8, "")]
    expected = [row for row in rows if row not in dropped] + [(2, LONG)]
    assert texts(corpus_pipeline.keep_one_of_each_group(spark, docs, folder), docs) == sorted(expected, key=str)
    clean = [row for row in rows if row[1] != PASSAGE + " and"]
    assert texts(corpus_pipeline.drop_contaminated(spark, docs, folder), docs) == clean


def test_masking_keeps_all_else(spark, docs, folder):
    expected = [(i, text and text.replace("x@example.com", "[EMAIL]")) for i, text in ROWS]
    masked = corpus_pipeline.mask_personal_data(spark, docs, folder)
    assert texts(masked, docs) == sorted(expected, key=str)
    assert masked.where("n_chars <> length(text)").count() == 0


def test_run_applies_all_stages(spark, docs, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as source:
        library = sentencepiece.SentencePieceProcessor(model_proto=source.read())
    got = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 5, 6, 6]
    for r in got:
        assert r.token_ids == [*library.encode(r.text), library.eos_id()] and "example.com" not in r.text
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
