"""Session helpers: a local session for tests and tools, and shared output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.cirrus.workspace"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "cirrus") -> SparkSession:
    """A local-mode session with the settings the jobs assume: UTC, AQE, Arrow, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since every executor has to reach the
    folder. In local mode an unset value is replaced by a fresh temporary folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cirrus-checkpoint-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def workspace_root(spark: SparkSession) -> str:
    """The folder that holds all output tables: the setting, or a ``cirrus`` folder below the checkpoint folder."""
    return (spark.conf.get(WORKSPACE_CONF, None) or f"{checkpoint_root(spark)}/cirrus").rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one job's output tables.

    Each call returns a distinct subfolder of the workspace, so repeated runs never collide.
    """
    return f"{workspace_root(spark)}/{name}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir.rstrip('/')}/{name}.parquet"
