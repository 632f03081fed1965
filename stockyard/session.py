"""Session helpers: the shared workspace folder and the run timestamp.

Jobs write their tables under a workspace in the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), one fresh sub-folder per run, so that a
rerun never sees a half-written table of an earlier one and a lost executor
only costs the recomputation of its tasks.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without that setting a private folder is created and
    recorded in the session; a cluster session must name a shared folder.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {WORKSPACE_CONF} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="stockyard-")
        spark.conf.set(WORKSPACE_CONF, root)
    try:
        spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder ``<workspace>/<name>-<unique>``."""
    root = workspace_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in root:
        os.makedirs(root, exist_ok=True)
    return path


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    workspace_root(df.sparkSession)
    return df.checkpoint()


def run_timestamp() -> _dt.datetime:
    """One timestamp for a whole run, used for every ``loaded_at`` it stamps."""
    return _dt.datetime.now().replace(microsecond=0)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder to watch, file-name filter) for a landed table given as a folder or a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return str(hpath.getParent().toString()), hpath.getName()
