"""Where jobs keep the files they write for themselves.

Jobs that must store intermediate or output tables without being told a
location use a fresh folder below the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names shared storage. When no
checkpoint directory is configured the session must be local; a fresh local
folder is then registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def to_local_path(path: str) -> str:
    """Turn a ``file:`` URI into a plain path; leave plain paths alone."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system as objects of Hadoop's file system API."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one for local sessions.

    On a cluster the directory must be configured (shared storage); a missing
    setting is an error rather than a silent fall-back to a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return to_local_path(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage"
            )
        configured = tempfile.mkdtemp(prefix="silverbeam-ckpt-")
    sc.setCheckpointDir(configured)
    return to_local_path(sc.getCheckpointDir() or configured)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below the checkpoint root, unique to this call."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/silverbeam/{purpose}-{uuid.uuid4().hex[:12]}"
    path, store = hadoop_path(spark, folder)
    store.mkdirs(path)
    return folder
