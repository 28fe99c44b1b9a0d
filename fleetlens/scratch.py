"""Shared working folders for written intermediate tables.

Intermediate tables go under the folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint folder), which every
executor can reach and which survives the loss of an executor. Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. In local mode, when none is
    configured, a private temporary folder is created and registered."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="fleetlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def release_unused(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files and checkpoints that nothing refers to
    any more. It does so once the driver has collected its garbage, which a driver
    with memory to spare seldom does, so they would pile up over many steps."""
    spark.sparkContext._jvm.System.gc()


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI (other paths unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def file_system(spark: SparkSession, path: str):
    """The file system that the session reads ``path`` from (local, HDFS, object
    stores), and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    system, found = file_system(spark, path)
    return bool(system.exists(found))


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of all that lies directly in ``folder``; none if it is missing."""
    system, found = file_system(spark, folder)
    return [status.getPath().getName() for status in system.listStatus(found)] if system.exists(found) else []
