"""Spark session settings and the shared output folder.

Jobs that persist results (tables, models, logs, stream checkpoints) write
under one root.  On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; only when the setting is absent (local runs and
tests) does :func:`output_root` create a private folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "meridian") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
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


def output_root(spark: SparkSession) -> str:
    """Shared folder for persisted results and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on the context).  When neither is set, a local session gets
    a fresh private folder, registered as the checkpoint folder; any other
    master is refused, since its executors would not share that folder.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            # Executors on other machines could not see a folder on this one.
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder every executor shares")
        # The setting is fixed once a session runs; the context's folder is not.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meridian-"))
        configured = spark.sparkContext.getCheckpointDir()
    # Keep the context's checkpoint folder in step so DataFrame.checkpoint() works.
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path under :func:`output_root` for a named output."""
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under :func:`output_root` (one per run)."""
    return output_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def task_count(spark: SparkSession, rows: int, per_task: int) -> int:
    """Tasks for ``rows`` rows: as many for every core, and at most ``per_task`` rows in each."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, -(-rows // (cores * per_task)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the file system Spark reads from."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(jpath)]
