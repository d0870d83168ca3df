"""Tables published as immutable versions.

A writer puts each new version in its own folder and, once the write has
committed, adds a small marker file to the table's ``_published`` log; the
marker names are ordered by publication time.  Readers follow the newest
marker, so they see the old version or the new one, never a mix, and every
earlier version stays readable as a backup.  Nothing is ever overwritten or
deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

LOG = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _add_marker(spark: SparkSession, root: str, version: str) -> None:
    log_dir = f"{root.rstrip('/')}/{LOG}"
    marker = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}={version}"
    fs, _, jvm = _fs(spark, log_dir)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{log_dir}/.{marker}.tmp")
    fs.create(tmp, False).close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{log_dir}/{marker}")):
        raise IOError(f"could not publish {version} under {root}")


def versions(spark: SparkSession, root: str) -> list[str]:
    """Published version folders under ``root``, oldest first."""
    log_dir = f"{root.rstrip('/')}/{LOG}"
    fs, path, _ = _fs(spark, log_dir)
    if not fs.exists(path):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(path))
    return [f"{root.rstrip('/')}/{n.split('=', 1)[1]}" for n in names if not n.startswith(".")]


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version under ``root``, or None."""
    found = versions(spark, root)
    return found[-1] if found else None


def publish(spark: SparkSession, df: DataFrame, root: str, label: str = "v",
            partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and make it current."""
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _add_marker(spark, root, name)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(path)
