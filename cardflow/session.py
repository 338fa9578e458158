"""Spark session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and coalesces small
# shuffle partitions at run time, splits skewed join partitions, and timestamps carry no
# time zone. Writes that replace single partitions ask for dynamic overwrite themselves.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cardflow",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the cluster names none in
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def work_dir(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A folder under the shared checkpoint folder for tables a job writes.

    A cluster must name that folder in ``spark.checkpoint.dir``; a local session without one
    gets a temporary folder. ``unique`` appends a fresh id so that one run never sees another's
    files.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cardflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_root(spark)
    path = os.path.join(root.rstrip("/"), "cardflow", *parts)
    if unique:
        path = os.path.join(path, uuid.uuid4().hex)
    return path


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
