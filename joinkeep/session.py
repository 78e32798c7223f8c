"""Session settings and the shared storage root jobs write under."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app_name: str = "joinkeep",
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session or build one with settings the jobs rely on.

    Adaptive query execution stays on so that shuffle partitions coalesce and
    skewed join partitions split at run time; timestamps are kept in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder that jobs store tables, stages and checkpoints under.

    It is the cluster's ``spark.checkpoint.dir``.  Only when the session names
    none (a local test session) is a fresh local folder taken and set as the
    checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="joinkeep-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/joinkeep/{label}-{uuid.uuid4().hex[:12]}"
