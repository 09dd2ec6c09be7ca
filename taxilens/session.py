"""Session and workspace helpers.

Jobs that write tables (reports, quarantines, streaming state) write under a
workspace folder.  On a cluster it must be shared storage, so it is taken
from the session's ``spark.checkpoint.dir`` setting.  Only a local session
may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "taxilens",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session tuned for these reports: adaptive execution on, UI off, UTC."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:  # no SparkContext: treat as remote
        return False


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session gets a new temporary folder, which is
    then registered as its checkpoint folder; a cluster session raises,
    since a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect)
            configured = None
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="taxilens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: the context needs the folder set."""
    folder = workspace_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so no run touches another's output."""
    base = workspace_dir(spark)
    return f"{base}/taxilens/{name}/run-{uuid.uuid4().hex[:12]}"


def _file_system(path: str):
    """Hadoop's file system for ``path`` and the path in it, from any thread.

    A path without a scheme lies on the session's default file system, where
    Spark reads and writes it too.
    """
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(path: str) -> bool:
    """Whether ``path`` exists on the file system that it names."""
    system, target = _file_system(path)
    return bool(system.exists(target))


def is_folder(path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    system, target = _file_system(path)
    return bool(system.exists(target) and system.getFileStatus(target).isDirectory())


def folder_names(path: str) -> list[str]:
    """The names in the folder ``path``; none if it does not exist."""
    system, target = _file_system(path)
    return [f.getPath().getName() for f in system.listStatus(target)] if system.exists(target) else []


def is_complete(path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(path.rstrip("/") + "/_SUCCESS")


def rename_path(source: str, target: str) -> bool:
    """Rename a folder (atomic on local disks and HDFS); False if the target exists."""
    system, to = _file_system(target)
    return not system.exists(to) and bool(system.rename(_file_system(source)[1], to))
