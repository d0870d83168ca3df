"""Session settings and shared storage locations.

Jobs that write tables or cut lineage put their files under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  The folder is read
from the session; only a local session without one gets a private scratch
folder, so a job never writes to a machine-local path on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for skewed joins and
# partition coalescing, UTC for timestamp arithmetic, and exact SQL semantics.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files a job stores are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "switchboard", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a scratch one locally.

    On a cluster the folder must be configured (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); a missing setting is an error rather
    than a silent fall-back to a disk that other executors cannot see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    scratch = tempfile.mkdtemp(prefix="switchboard-ckpt-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir() or scratch


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/switchboard-work/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor never forces the steps before this one to run again.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held_by(rows: DataFrame, key: str, rows_per_task: int = 1_000_000) -> Iterator[DataFrame]:
    """Hold ``rows`` on the executors, partitioned by ``key``, while a loop joins them on it.

    Only the other side of these joins then moves.  What does not fit in memory
    goes to the executors' disks.  Spark would move both sides again if the held
    one had fewer parts than its shuffles; few rows may as well move.
    """
    spark, count = rows.sparkSession, rows.count()
    tasks = spark.sparkContext.defaultParallelism
    if count > rows_per_task:
        tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + count // rows_per_task)
    held = rows.repartition(tasks, key).persist()
    try:
        held.count()  # Spark knows how the held rows are partitioned only once they are there.
        yield held
    finally:
        held.unpersist()


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
