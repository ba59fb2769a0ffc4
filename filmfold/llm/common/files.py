"""Streaming file I/O between tasks and shared storage, using PyArrow filesystems."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from filmfold.llm.common.workers import configure_text_workers
from filmfold.sources.folders import qualify_path

MANIFEST = "manifest"

Batches = Iterator[pa.RecordBatch]
# Writes a partition's rows to a file and returns statistics for the manifest.
PartWriter = Callable[[Batches, pa.NativeFile], dict[str, int]]


def write_parts(
    df: DataFrame, folder: str, suffix: str, writer: PartWriter, stats_schema: str
) -> DataFrame:
    """Write each non-empty partition to one file in ``folder`` and return the manifest.

    The manifest has ``part``, ``file`` and the ``stats_schema`` columns. Spark commits it once all
    files are complete, and fails if another job has started writing to the folder. Each file is
    renamed into place on completion, so failed or repeated tasks leave no partial or duplicate
    part files.
    """
    spark = df.sparkSession
    configure_text_workers(spark)
    folder = qualify_path(spark, folder)

    def write_partition(batches: Batches) -> Batches:
        first_batch = next((batch for batch in batches if batch.num_rows), None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        filename = f"part-{partition_id:06d}{suffix}"
        with _create_atomically(f"{folder}/{filename}") as sink:
            stats = writer(chain([first_batch], batches), sink)
        yield pa.RecordBatch.from_pylist(
            [{"part": partition_id, "file": filename, **stats}]
        )

    manifest = df.mapInArrow(write_partition, f"part long, file string, {stats_schema}")
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in ``folder``, which has one row per file written by ``write_parts``."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow filesystem and the path within it."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = resolve_filesystem(location)
    return fs.open_input_file(path)


@contextmanager
def _create_atomically(location: str) -> Iterator[pa.NativeFile]:
    fs, path = resolve_filesystem(location)
    folder, filename = posixpath.split(path)
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}.open"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    fs.move(temp_path, path)
