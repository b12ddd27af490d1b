"""Streaming jobs over order lines (and orders) arriving as files.

Each job keeps its progress in a checkpoint folder, so stopping and starting
it again resumes where it left off with nothing lost or doubled:

- ``ingest_lines``: validates lines, quarantines the unusable ones and appends
  each distinct valid line once to a typed table. A micro-batch adds only what the
  table lacks, so neither a late copy nor a replay after a failure doubles a line.
- ``maintain_baskets``, ``maintain_order_summary``, ``maintain_product_support``:
  stateful streaming aggregations whose changed keys are upserted into a
  ``KeyedTable`` after every micro-batch, so late lines update their order.
- ``maintain_user_features``: keeps customer features current while orders and
  lines arrive in any relative order; each micro-batch recomputes exactly the
  customers it touches from one row per order, upserts the complete ones and
  removes those whose features became undefined.

The aggregations keep one row of state per order, with its distinct lines or products. It lies
in RocksDB on the executors' disks, unless the session names another state store, so that all
orders together may outgrow the heap.

``ingest_lines`` keeps no state: no event time bounds how late a copy may arrive, so the table
itself says which lines are known. Later micro-batches read its part with their order ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketlab.operators.features import customer_features, drop_incomplete, filter_eval_set
from basketlab.sources.ingest import line_rules, split_valid
from basketlab.sources.schemas import ORDER_LINES_SCHEMA, ORDERS_SCHEMA
from basketlab.streaming.keyed_table import KeyedTable, stored_table

#: All states on an executor share one bounded memory, and a micro-batch saves only what it changed.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files appearing under ``path``, read with the declared schema.

    ``path`` may be a folder of part files or a single file; folder names are
    not read as partition values.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, ORDER_LINES_SCHEMA, max_files_per_trigger)


def order_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, ORDERS_SCHEMA, max_files_per_trigger)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_lines(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Two queries: distinct valid lines to ``table_path``, invalid ones to the quarantine."""
    valid, invalid = split_valid(lines, line_rules(), dedupe=False)

    def append_new(batch: DataFrame, epoch_id: int) -> None:
        new = batch.repartition("order_id").distinct()
        known = stored_table(batch.sparkSession, table_path)
        if known is not None:
            low, high = batch.agg(F.min("order_id"), F.max("order_id")).first()
            new = new.subtract(known.select(*batch.columns).where(F.col("order_id").between(low, high)))
        new.write.mode("append").parquet(table_path)

    q_valid = _start(
        valid.writeStream.option("checkpointLocation", f"{checkpoint}/valid").foreachBatch(append_new), available_now
    )
    q_invalid = _start(
        invalid.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", quarantine_path),
        available_now,
    )
    return [q_valid, q_invalid]


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state on disk; settings of the session itself stay."""
    missing = [name for name in STATE_ON_DISK if name not in spark.conf.getAll]
    for name in missing:
        spark.conf.set(name, STATE_ON_DISK[name])
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def _update_query(
    updates: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Hands the changed rows of each micro-batch to ``write``."""
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    with _state_on_disk(updates.sparkSession):
        return _start(writer, available_now)


def _upsert_query(
    updates: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool
) -> StreamingQuery:
    def write(batch: DataFrame, epoch_id: int) -> None:
        table.write_batch(batch, epoch_id)

    return _update_query(updates, write, checkpoint, available_now)


def maintain_baskets(
    lines: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Each order's basket, the distinct non-null products ascending, kept up to date."""
    updates = lines.groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("items")
    )
    return _upsert_query(updates, table, checkpoint, available_now)


def _distinct_lines(where: Column | None = None) -> Column:
    """An order's distinct lines as one set, so that one row of state serves the whole order."""
    line = F.struct("product_id", "add_to_cart_order", "reordered")
    return F.collect_set(line if where is None else F.when(where, line)).alias("lines")


def _line_counts() -> list[Column]:
    """``item_count`` and ``reordered_sum`` of the set ``lines``."""
    flags = F.filter(F.col("lines.reordered"), lambda flag: flag.isNotNull())
    total = F.aggregate(flags, F.lit(0).cast("bigint"), lambda so_far, flag: so_far + flag)
    products = F.filter(F.col("lines.product_id"), lambda product: product.isNotNull())
    return [F.size(products).cast("bigint").alias("item_count"), F.when(F.size(flags) > 0, total).alias("reordered_sum")]


def maintain_order_summary(
    lines: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-order ``item_count`` and ``reordered_sum`` over distinct lines."""
    updates = lines.groupBy("order_id").agg(_distinct_lines()).select("order_id", *_line_counts())
    return _upsert_query(updates, table, checkpoint, available_now)


def maintain_product_support(
    lines: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-product count of distinct orders naming it.

    Each order's state says in which micro-batch a product came, by the batch's timestamp,
    which a replay repeats. Products that are new to their order are added to the counts.
    """
    bought = lines.where(F.col("product_id").isNotNull()).withColumn("came", F.current_timestamp())
    seen = bought.groupBy("order_id").agg(F.collect_set(F.struct("product_id", "came")).alias("seen"))
    dated = seen.withColumn("now", F.current_timestamp())
    now = F.filter("seen", lambda one: one["came"] == F.col("now"))
    before = F.filter("seen", lambda one: one["came"] != F.col("now"))
    new = dated.select(F.explode(F.array_except(now["product_id"], before["product_id"])).alias("product_id"))

    def update(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if table.is_compacted(spark, epoch_id):  # a replay of what has been written
            return
        counts = batch.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
        if table.exists(spark):
            known = table.read(spark, before=epoch_id).withColumnRenamed("baskets", "known")
            total = F.col("baskets") + F.coalesce("known", F.lit(0))
            counts = counts.join(known, "product_id", "left").select("product_id", total.alias("baskets"))
        table.write_batch(counts, epoch_id)

    return _update_query(new, update, checkpoint, available_now)


def maintain_user_features(
    orders: DataFrame,
    lines: DataFrame,
    orders_path: str,
    features: KeyedTable,
    checkpoint: str,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Customer features kept equal to the batch features of everything seen so far.

    A stateful aggregation joins each order with the counts of its lines, whichever
    arrive first. Orders that changed are upserted into a table of one row per order
    at ``orders_path``, in buckets by customer. Their customers' features are then
    recomputed from the rows in those buckets; no line is ever read again.
    """
    known = ("user_id", "eval_set", "days_since_prior_order")
    summaries = (
        orders.unionByName(lines.withColumn("is_line", F.lit(True)), allowMissingColumns=True)
        .where("order_id is not null")
        .groupBy("order_id")
        .agg(*[F.first(c, ignorenulls=True).alias(c) for c in known], _distinct_lines(F.col("is_line")))
        .select("order_id", *known, F.size("lines").alias("line_count"), *_line_counts())
    )
    usable = filter_eval_set(summaries).where("user_id is not null and line_count > 0")
    bucketed = usable.withColumn("user_bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int"))
    order_rows = KeyedTable(orders_path, ["order_id"], partition_by=["user_bucket"])

    def update(batch: DataFrame, epoch_id: int) -> None:
        order_rows.write_batch(batch.repartition("user_bucket"), epoch_id)  # one file for each bucket
        # Read back, so that the stream's state is worked out only once.
        changed = order_rows.changes(batch.sparkSession, epoch_id)
        if changed is None:
            known = changed = batch.limit(0)
        else:
            touched = [row[0] for row in changed.select("user_bucket").distinct().collect()]
            known = order_rows.read(batch.sparkSession, F.col("user_bucket").isin(touched))
        users = changed.select("user_id").distinct()
        current = customer_features(known.join(users, "user_id", "left_semi")).persist()
        complete = drop_incomplete(current)
        features.write_batch(complete, epoch_id, deletes=current.join(complete, "user_id", "left_anti"))
        current.unpersist()

    return _update_query(bucketed, update, checkpoint, available_now)
