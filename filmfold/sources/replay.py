"""Replay of archived input tables for jobs that ingest incoming files.

The executors write the rows out unchanged: movie and rating lines as text, the rest as Parquet.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.sources.folders import glob_paths, scratch_folder
from filmfold.sources.inputs import file_format, read_input, stream_input
from filmfold.sources.tables import Table

BATCHES = 3
FILES_PER_BATCH = 4
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# monotonically_increasing_id starts each partition at a multiple of this number.
IDS_PER_PARTITION = 1 << 33


def replay_as_text_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write an archived table of raw lines as text to a scratch folder and return its path."""
    folder = f"{scratch_folder(spark, name)}/lines"
    lines = _preserve_leading_bom(read_input(spark, data_dir, name), IDS_PER_PARTITION)
    lines.write.option("maxRecordsPerFile", IDS_PER_PARTITION).text(folder)
    return folder


def replay_as_stream(
    spark: SparkSession, data_dir: str, name: str, output: str
) -> DataFrame:
    """Replay an archived table as a file stream, split into several micro-batches.

    The files are written once per ``output`` folder, so a restarted stream reads the same files.
    """
    replay_table = Table(spark, f"{output}/replayed_{name}", file_format(name))
    if not replay_table.exists():
        df = read_input(spark, data_dir, name)
        rows_per_file = max(1, math.ceil(df.count() / (BATCHES * FILES_PER_BATCH)))
        if file_format(name) == "text":
            df = _preserve_leading_bom(df, rows_per_file)
        replay_table.replace(df, maxRecordsPerFile=rows_per_file)
    (folder,) = replay_table.current_folders()
    n_files = len(glob_paths(spark, f"{folder}/part-*"))
    return stream_input(spark, folder, name, max(1, math.ceil(n_files / BATCHES)))


def _preserve_leading_bom(lines: DataFrame, lines_per_file: int) -> DataFrame:
    """Duplicate any byte order mark at the start of a file, since readers strip the first one."""
    line = F.col("raw_line")
    is_first_line = (
        F.monotonically_increasing_id() % IDS_PER_PARTITION % lines_per_file == 0
    )
    prefix = F.when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    return lines.select(F.concat(prefix, line).alias("raw_line"))
