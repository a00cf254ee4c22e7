"""Session settings and shared storage used by the jobs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Days are cut at UTC midnight: every job runs with a UTC session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Folder chosen for a local-mode application that names no shared folder.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode application without
    it gets a fresh folder of its own (kept for the life of the application);
    a cluster session without one is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state and checkpoints")
    app = sc.applicationId
    if app not in _LOCAL_FOLDERS:
        _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="daywatch-")
    return _LOCAL_FOLDERS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the shared folder and return it."""
    root = shared_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root}/checkpoints")
    return root


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Default home of a job's stored tables under the shared folder.  Stored
    state belongs to one source, so the source location is part of the name."""
    base = f"{shared_dir(spark)}/daywatch/{job}"
    if source is None:
        return base
    return f"{base}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    The input is persisted while it is checkpointed, so it is computed once
    rather than once for the action and again for the checkpoint files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


#: Rows with wide columns that one task holds in memory.
TASK_ROWS = 1_000_000


def brought_together(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` with equal keys in one partition.

    There are as many partitions as the session sets, and more where each would get over
    ``TASK_ROWS`` of the ``rows`` (counted if not given), so that a task's memory does not grow with the table."""
    parts = -(-(df.count() if rows is None else rows) // TASK_ROWS)
    more = parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys) if more else df.repartition(*keys)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the shared one and read back.

    Spark then knows its size in bytes, and broadcasts it in a join only where it is small enough."""
    path = f"{shared_dir(df.sparkSession)}/daywatch/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
