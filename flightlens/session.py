"""Session helpers: a sensible local session and the shared work folder.

Library operators never create a session; these helpers exist for the
command line, notebooks and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(app_name: str = "flightlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session with UTC time, adaptive execution and no web UI.

    On a cluster leave ``master`` and ``shuffle_partitions`` unset so the
    cluster's own settings apply; adaptive execution then sizes the shuffle
    partitions at run time and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        # In local mode the driver JVM runs every task; this only takes effect
        # when the session starts the JVM.
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their outputs, snapshots and streaming progress below it so
    that every executor sees them and a lost executor loses nothing.  Only a
    local session with no setting gets a fresh private folder, which is then
    registered as the checkpoint folder for the rest of the session.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    setting = spark.conf.get("spark.checkpoint.dir", None)
    if setting:
        spark.sparkContext.setCheckpointDir(setting)
        return setting.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="flightlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, below the shared folder, for one run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/runs/{name}-{stamp}-{uuid.uuid4().hex[:10]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be checked with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
