"""A table keyed by one or more columns, updated by streaming micro-batches.

Without a transactional table format, upserts are stored merge-on-read: every
micro-batch writes its changed rows (and deletions, as tombstones) into its
own ``changes/epoch=<id>`` folder, and a read keeps the latest version of each
key. Rows of a single micro-batch or snapshot are read as they are, without
grouping them by key. A micro-batch that is replayed after a failure overwrites its own folder
with the same rows, so replays never double anything.

Every so many micro-batches the current rows are written as a snapshot, and
reads start from the last complete one instead of the first change. What a
snapshot covers is never read again, so a storage rule may expire it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DELETED = "_deleted"
_EPOCH = "epoch"


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class KeyedTable:
    """``partition_by`` names columns whose value never changes for a key."""

    def __init__(self, path: str, keys: list[str], partition_by: list[str] | None = None, compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_by = list(partition_by or [])
        self.compact_every = compact_every

    def write_batch(
        self, upserts: DataFrame, epoch_id: int, deletes: DataFrame | None = None
    ) -> None:
        """Writes the upserted rows and deleted keys of one micro-batch, each key once."""
        batch = upserts.withColumn(_DELETED, F.lit(False))
        if deletes is not None:
            gone = deletes.select(*self.keys, *self.partition_by).withColumn(_DELETED, F.lit(True))
            batch = batch.unionByName(gone, allowMissingColumns=True)
        self._write(batch, f"{self.path}/changes/{_EPOCH}={int(epoch_id)}")
        if (epoch_id + 1) % self.compact_every == 0:
            self.compact(upserts.sparkSession, epoch_id)

    def compact(self, spark: SparkSession, epoch_id: int) -> None:
        """Writes the current rows as a snapshot of everything up to micro-batch ``epoch_id``.

        The snapshot counts only once it is listed as complete, so a failure
        part-way leaves reads as they were.
        """
        if self._snapshot_epoch(spark) >= epoch_id or not self.exists(spark):
            return
        self._write(self.read(spark).withColumn(_DELETED, F.lit(False)), self._snapshot_path(epoch_id))
        done = spark.range(1).select(F.lit(int(epoch_id)).cast("long").alias(_EPOCH))
        done.write.mode("append").parquet(f"{self.path}/complete")

    def read(self, spark: SparkSession, where: Column | None = None, before: int | None = None) -> DataFrame:
        """The current rows: the latest version of each key, deletions removed.

        ``where`` is a condition on ``partition_by`` columns; other partitions aren't read.
        ``before`` leaves out what that micro-batch, not yet compacted, and later ones wrote.
        """
        since = self._snapshot_epoch(spark)
        changes = spark.read.parquet(f"{self.path}/changes")
        batches = {int(file.rsplit(f"/{_EPOCH}=", 1)[1].split("/")[0]) for file in changes.inputFiles()}
        versions = changes.where(F.col(_EPOCH) > since)
        sources = sum(since < batch and (before is None or batch < before) for batch in batches)
        if before is not None:
            versions = versions.where(F.col(_EPOCH) < before)
        snapshot = stored_table(spark, self._snapshot_path(since)) if since >= 0 else None
        if snapshot is not None:
            versions = versions.unionByName(snapshot.withColumn(_EPOCH, F.lit(since)))
            sources += 1
        if where is not None:
            versions = versions.where(where)
        values = [c for c in versions.columns if c not in self.keys and c != _EPOCH]
        if sources > 1:
            latest = F.max_by(F.struct(*values), F.col(_EPOCH)).alias("_v")
            versions = versions.groupBy(*self.keys).agg(latest).select(*self.keys, "_v.*")
        return versions.where(~F.col(_DELETED)).select(*self.keys, *[c for c in values if c != _DELETED])

    def changes(self, spark: SparkSession, epoch_id: int) -> DataFrame | None:
        """The rows that micro-batch ``epoch_id`` wrote, deletions included; None if there are none."""
        return stored_table(spark, f"{self.path}/changes/{_EPOCH}={int(epoch_id)}")

    def exists(self, spark: SparkSession) -> bool:
        return stored_table(spark, f"{self.path}/changes") is not None

    def is_compacted(self, spark: SparkSession, epoch_id: int) -> bool:
        """Whether a complete snapshot covers micro-batch ``epoch_id``."""
        return self._snapshot_epoch(spark) >= epoch_id

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(path)

    def _snapshot_path(self, epoch_id: int) -> str:
        return f"{self.path}/snapshots/{int(epoch_id)}"

    def _snapshot_epoch(self, spark: SparkSession) -> int:
        """Last micro-batch that a complete snapshot covers; -1 if there is none."""
        complete = stored_table(spark, f"{self.path}/complete")
        return -1 if complete is None else complete.agg(F.max(_EPOCH)).first()[0]
