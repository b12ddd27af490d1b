"""Streaming jobs as reports: each runs its stream over the delivered table(s)
until everything present has been processed, then returns the maintained table.

A job's checkpoint and tables live below the shared folder under a name derived
from the job and the input location, so running it again resumes from its
checkpoint instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from basketlab.sources.schemas import ORDER_LINES_SCHEMA
from basketlab.sources.tables import ORDERS_TABLE, PRIOR_LINES_TABLE, table_path
from basketlab.streaming import jobs
from basketlab.streaming.keyed_table import KeyedTable
from basketlab.workspace import work_path


# Bumped whenever a job's state or table layout changes, so that a checkpoint
# written by an older layout is never resumed by newer code.
STREAM_LAYOUT = "v6"


def stream_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "streams", STREAM_LAYOUT, name, digest)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.line_stream(spark, table_path(data_dir, PRIOR_LINES_TABLE))


def stream_ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, de-duplicated prior lines appended exactly once by a stream."""
    base = stream_folder(spark, "ingest_order_lines", data_dir)
    for q in jobs.ingest_lines(
        _lines(spark, data_dir), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
    ):
        q.awaitTermination()
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(f"{base}/table")


def _keyed(spark: SparkSession, data_dir: str, name: str, keys: list[str], start) -> DataFrame:
    base = stream_folder(spark, name, data_dir)
    table = KeyedTable(f"{base}/table", keys)
    start(_lines(spark, data_dir), table, f"{base}/checkpoint").awaitTermination()
    return table.read(spark)


def stream_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets kept current as lines stream in, late lines included."""
    return _keyed(spark, data_dir, "baskets", ["order_id"], jobs.maintain_baskets).select(
        "order_id", "items"
    )


def stream_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order line and reorder counts kept current as lines stream in."""
    return _keyed(
        spark, data_dir, "order_summary", ["order_id"], jobs.maintain_order_summary
    ).select("order_id", "item_count", "reordered_sum")


def stream_product_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of baskets per product as lines stream in."""
    return _keyed(
        spark, data_dir, "product_support", ["product_id"], jobs.maintain_product_support
    ).select("product_id", "baskets")


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features kept current as orders and lines stream in, in any order."""
    base = stream_folder(spark, "user_features", data_dir)
    table = KeyedTable(f"{base}/table", ["user_id"])
    jobs.maintain_user_features(
        jobs.order_stream(spark, table_path(data_dir, ORDERS_TABLE)),
        _lines(spark, data_dir),
        f"{base}/orders",
        table,
        f"{base}/checkpoint",
    ).awaitTermination()
    return table.read(spark).select(
        "user_id", "total_orders", "avg_basket_size", "reorder_rate", "avg_days_since_prior_order"
    )
