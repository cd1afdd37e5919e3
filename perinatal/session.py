"""Session helpers: a local session for development, and the shared work folder.

Jobs that write intermediate tables (streaming state, checkpoints, stored tables)
use the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
name shared storage; only a local-mode session without the setting gets a fresh
private folder, so that notebooks and tests work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def local_session(app_name: str = "perinatal", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in local
    mode, a private folder is created once per session and registered as the
    checkpoint folder. On a cluster without the setting this raises, because a
    machine-local folder is not visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_WORK_DIRS:
        path = tempfile.mkdtemp(prefix="perinatal-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_WORK_DIRS[app_id] = path
    return _LOCAL_WORK_DIRS[app_id]


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
