"""One function of ``(spark, data_dir)`` per corpus operator, over whole tables.

Each applies its operator with production parameters to the Parquet tables
``documents``, ``benchmark``, ``embeddings``, ``labels`` or ``conversations`` below
``data_dir`` and returns compact results: ids, counts, scores and digests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import chat_format, decontamination, filter_audit, language_id, nearest, ngram_model, pii, sentencepiece_codec, simhash, token_alignment, token_files, toxicity
from basketlab.workspace import work_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as source:
        return source.read()


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text; some folds are held out from learning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint (hex) and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 3) == 1)
    profiles = language_id.learn_profiles(docs.where("not held_out"), "lang", "text")
    return docs.select("doc_id", "held_out", language_id.identify("text", profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie inside benchmark passages, and whether it is contaminated."""
    found = decontamination.find_benchmark_text(
        read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of e-mail addresses, IP addresses, cards, phones and other personal data."""
    docs = read(spark, data_dir, "documents").select("doc_id", pii.personal_data("text").alias("found"))
    base = F.filter("found", lambda span: span["kind"].isin(*pii.ALWAYS_KEPT))

    def count_of(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select(
        "doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in pii.ALWAYS_KEPT],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def sentencepiece_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    coded = sentencepiece_codec.codec("text", tokenizer_file("piece_bpe_32k.model"))
    return read(spark, data_dir, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents to token files and reports what the files hold for each."""
    folder = work_path(spark, "token_files", uuid.uuid4().hex)
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    token_files.write_token_files(read(spark, data_dir, "documents"), folder, tokenizer, end_id=2)
    return token_files.read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    model = toxicity.learn_toxicity(docs, labels)
    return docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), toxicity.toxicity("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations and reports what can be read back from the token ids."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    found = chat_format.read_conversations("tokens", "loss_mask", tokenizer)
    read_back = chat_format.format_conversations(turns, tokenizer).select("conv_id", found.alias("found"))
    listed = F.array_join(F.transform("found.turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id",
        F.size("found.turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("found.loss_text").cast("long").alias("loss_chars"),
        F.sha2("found.loss_text", 256).alias("loss_sha256"),
        F.length("found.written").cast("long").alias("formatted_chars"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of each document, learnt from four fifths of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 5) == 1).alias("held_out"))
    folder = work_path(spark, "ngram_models", uuid.uuid4().hex)
    model = ngram_model.learn_ngrams(docs.where("not held_out").select("text"), folder)
    return ngram_model.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove of each language, in all orders in which they can be applied."""
    return filter_audit.audit_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer meet in each document."""
    aligned = token_alignment.align_tokens(
        read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json").decode(),
        tokenizer_file("piece_bpe_32k.model"), work_path(spark, "token_pairs", uuid.uuid4().hex),
    )
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", *token_alignment.COUNTS, digest.alias("groups_sha256"))
