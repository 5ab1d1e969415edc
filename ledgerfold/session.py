"""Session settings shared by jobs, tests and tools."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerfold") -> SparkSession:
    """A session with the settings every job assumes: UTC clock, AQE, no UI.

    On a cluster, pass the cluster's master and a shuffle partition count sized
    so one partition holds a few hundred MB; AQE coalesces small ones and
    splits skewed join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("LEDGERFOLD_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when none is configured.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always honoured. Only a bare local session (tests, a laptop) gets a fresh
    temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local_dir = tempfile.mkdtemp(prefix="ledgerfold-ckpt-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names (local, HDFS, object store)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def join_path(base: str, *parts: str) -> str:
    """Join path segments without touching a URI scheme (``file:``, ``hdfs://``, ``s3a://``)."""
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])
