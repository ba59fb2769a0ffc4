"""Batch and streaming readers for raw text files and Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.sources import schemas


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless, unquoted text files into a ``raw_line`` column, one row per line."""
    return spark.read.schema(schemas.LINES_SCHEMA).text(path)


def file_format(name: str) -> str:
    """Return an input's file format: text for raw lines, otherwise Parquet."""
    return "text" if schemas.INPUT_SCHEMAS[name] == schemas.LINES_SCHEMA else "parquet"


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read ``folder`` as a file stream, using the declared schema of the input ``name``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(
        folder, format=file_format(name), schema=schemas.INPUT_SCHEMAS[name]
    )
