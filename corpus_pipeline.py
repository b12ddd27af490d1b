"""Prepares the ``documents`` table for training: five stages from raw texts to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes every
stage's result as Parquet below the shared folder and reads it back for the next one, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import decontamination, language_id, pii, sentencepiece_codec, simhash
from basketlab.llm.queries import read, tokenizer_file
from basketlab.workspace import work_path


def _apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with plain names for all columns but the text, and what gives them back.

    An operator can then add its own columns, whatever the names of those of ``docs``.
    """
    names = {name: name if name == "text" else f"column{i}" for i, name in enumerate(docs.columns)}
    return docs.select(*[F.col(name).alias(plain) for name, plain in names.items()]), [F.col(plain).alias(name) for name, plain in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter; label documents that have no label.

    If no document has a label, there is nothing to compare with, and labels stay null.
    """
    profiles = language_id.learn_profiles(docs, "lang", "text")
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    plain, own = _apart(docs)
    found = plain.withColumn("found_lang", language_id.identify("text", profiles)["lang"])
    own[docs.columns.index("lang")] = F.coalesce(own[docs.columns.index("lang")], "found_lang").alias("lang")
    return found.where(F.col("found_lang") != language_id.UNDETERMINED).select(*own)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id, null being the greatest.

    Of rows that share that id, one stays, so repeated rows become one row.
    """
    plain, own = _apart(docs)
    doc_id = F.col(f"column{docs.columns.index('doc_id')}")
    key = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    keyed = plain.withColumn("key", key)
    groups = simhash.near_duplicates(keyed.select("key", "text"), "key")
    kept = groups.where("key = component_id").select("key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*own)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    plain, own = _apart(docs)
    found = decontamination.find_benchmark_text(plain, read(spark, data_dir, "benchmark"))
    return found.where("not contaminated").select(*own)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    coded = sentencepiece_codec.codec("text", tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", coded.alias("coded")).select(
        "doc_id", "lang", "source", F.col("coded.ids").alias("token_ids"), F.col("coded.decoded").alias("text")
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``; returns the last one's result."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
