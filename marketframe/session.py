"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest per-group limit for which Spark plans a partial top-k before the shuffle.
# Hot tables keep 5,000 rows per symbol and paging reaches offset + limit rows.
TOP_K_THRESHOLD = 100_000
# Rows that one task sorts, groups or windows at once.
ROWS_PER_TASK = 200_000
# Bytes of rows that Spark hands to a Python worker at once.  Both sides hold several copies of them.
BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and allow partial top-k for the limits used here.

    Every job calls this first: market data is stored as UTC instants and all
    calendar bucketing (hours, days, weeks, month ends) is defined in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(TOP_K_THRESHOLD))
    return spark


def limit_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python workers in small batches, unless the session names a limit of its own.

    Spark's own limits suit narrow rows: 10,000 texts can take 64 MB, several times over in each task.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks share a shuffle of so many rows: the session's number, or more for a large table."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal out ``df`` by ``keys`` before it is grouped by them, so that a task's share stays the same as tables grow.

    ``rows`` is the number of rows or a little more.  A table that one task can hold is left to Spark.
    """
    return df if rows <= ROWS_PER_TASK else df.repartition(tasks_for(df.sparkSession, rows), *keys)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A session on one machine may name none; it gets a fresh local folder.  On a
    cluster, executors could not see that, so a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="marketframe-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared directory for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/marketframe/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
