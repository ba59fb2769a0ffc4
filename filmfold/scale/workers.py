"""Packaging of the library so that Python workers on the executors can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import filmfold
from filmfold.sources.folders import qualify_path, scratch_folder, write_file

ARCHIVE = "filmfold-modules.zip"


def distribute_library(spark: SparkSession) -> None:
    """Zip the library's modules and ship them to the executors, once per application."""
    context = spark.sparkContext
    if any(name.endswith(ARCHIVE) for name in context.listFiles):
        return
    package_dir = Path(filmfold.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_path = qualify_path(spark, f"{scratch_folder(spark, 'modules')}/{ARCHIVE}")
    write_file(spark, archive_path, buffer.getvalue())
    context.addPyFile(archive_path)
