"""Where jobs put what they write: outputs, quarantines, models and checkpoints.

Jobs that write files need a folder every executor can reach. On a cluster that
is the shared folder named by ``spark.checkpoint.dir``; the library reads it from
the session and never falls back to a machine-local folder there. Only when the
session runs in local mode and names no checkpoint folder does the library make
a fresh temporary one, so that tests and laptop runs work out of the box.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a fresh local one only in local mode.

    The configured folder itself (not the per-application subfolder Spark makes
    for RDD checkpoints) is returned, so job outputs and stream checkpoints keep
    their place across applications and a restarted stream resumes.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all "
            "executors (for example on HDFS or object storage) before running jobs"
        )
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="basketlab-")
    sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "output", "rules")``."""
    return "/".join([checkpoint_root(spark), "basketlab", *parts])


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where a job over ``data_dir`` writes: a later run replaces it, one over other data doesn't."""
    return work_path(spark, *parts, folder_key(data_dir))


def folder_key(data_dir: str) -> str:
    """Short name for a data folder, to keep what was learnt from it apart from others'."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder; survives the loss of executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
