"""Shared storage for executors, and file utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders created by this process, which are the only ones it may delete.
_owned_folders: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and intermediate tables, which survives executor loss.

    It is configured by ``spark.checkpoint.dir``. Only a local session may have no checkpoint
    directory; it then gets a temporary folder that is deleted when the process exits.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or checkpoint_dir
        or _create_local_temp_dir(context.master)
    )
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return new_path(shared_folder(spark), prefix)


def new_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder, to be deleted when the application ends."""
    folder = register_owned_folder(spark, new_folder(spark, prefix))
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def register_owned_folder(spark: SparkSession, folder: str) -> str:
    """Register a folder that this process is about to create, allowing it to be deleted later."""
    fs, path = _resolve_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(f"{folder} exists already.")
    _owned_folders.add(path.toString())
    return folder


def delete_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if this process created it, and return whether it was deleted."""
    fs, path = _resolve_path(spark, folder)
    if path.toString() not in _owned_folders:
        return False
    _owned_folders.remove(path.toString())
    fs.cancelDeleteOnExit(path)
    return fs.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    return _resolve_path(spark, location)[1].toString()


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders that match a glob pattern, sorted by name."""
    hadoop_util = getattr(
        spark.sparkContext._jvm, "org.apache.spark.deploy.SparkHadoopUtil"
    ).get()
    # Concatenate in the JVM, since one Py4J call per path would make large listings slow.
    joined_paths = hadoop_util.globPath(*_resolve_path(spark, pattern)).mkString("\0")
    return sorted(filter(None, joined_paths.split("\0")))


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and qualified Path for a location."""
    context = spark.sparkContext
    path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(context._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def _create_local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="filmfold-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
