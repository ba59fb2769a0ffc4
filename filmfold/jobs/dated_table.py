"""A date-partitioned table that prunes partitions when reading specific days."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.scale.limits import rows_per_task
from filmfold.scale.materialize import SizedFrame, measure
from filmfold.sources.folders import glob_paths
from filmfold.sources.tables import Table

# A larger gap between days starts a new partition, so an outlier date does not widen a date range.
MAX_GAP_DAYS = 31
# Repartition when a write would exceed this multiple of the file count expected for sorted input.
SHUFFLE_FILE_THRESHOLD = 4


class DatedTable(Table):
    """A table with a ``day`` column. Each write is partitioned by date range.

    A day with enough rows to fill a task gets its own partition. Low-volume days share one, which
    keeps a small batch from producing hundreds of small files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._spans: dict[str, list[str]] = {}

    def on_days(self, batch: SizedFrame) -> DataFrame:
        """Read the stored rows for the days ``checkpoint_with_days`` collected from ``batch``."""
        days = sorted(batch.figures["days"])
        write_dirs = self.current_folders()
        for folder in set(write_dirs) - set(self._spans):
            self._spans[folder] = glob_paths(self._spark, f"{folder}/days=*")
        paths = [
            path
            for folder in write_dirs
            for path in self._spans[folder]
            if _covers_any_day(path, days)
        ]
        if not paths:
            return self._load(write_dirs[-1:]).limit(0)
        dates_sql = ", ".join(f"date_from_unix_date({day})" for day in days)
        return self._load(paths).filter(f"day IN ({dates_sql})")

    def _write(self, df: DataFrame, kind: str, label: str, **options: str | int) -> str:
        batch = checkpoint_with_days(df)
        n_ranges = math.ceil(batch.n_rows / rows_per_task(self._spark))
        if not n_ranges:
            return super()._write(batch.frame, kind, label, **options)
        ranges = _spans(sorted(batch.figures["days"]), n_ranges)
        cases = " ".join(
            f"WHEN unix_date(day) <= {end} THEN '{start}_{end}'"
            for start, end in ranges
        )
        output_df = batch.frame.withColumn("days", F.expr(f"CASE {cases} END"))
        if n_ranges > 1 and _needs_repartition(output_df):
            output_df = output_df.hint("rebalance", F.col("days"))
        output_df = output_df.sortWithinPartitions("days", "day")
        folder = super()._write(output_df, kind, label, partitionBy="days", **options)
        self._schema = df.schema
        return folder


def checkpoint_with_days(df: DataFrame) -> SizedFrame:
    """Checkpoint ``df`` and collect its distinct days, which have low cardinality."""
    return measure(df, days=F.collect_set(F.unix_date("day")))


def _spans(days: Sequence[int], n_ranges: int) -> list[tuple[int, int]]:
    """Split sorted days into roughly ``n_ranges`` or more inclusive ``(start, end)`` ranges."""
    groups: list[list[int]] = []
    for day in days:
        if (
            not groups
            or len(groups[-1]) * n_ranges >= len(days)
            or day - groups[-1][-1] > MAX_GAP_DAYS
        ):
            groups.append([])
        groups[-1].append(day)
    return [(group[0], group[-1]) for group in groups]


def _needs_repartition(df: DataFrame) -> bool:
    """Check whether writing with the current partitioning would produce many small files.

    Input that is roughly sorted by time does not, so it needs no shuffle.
    """
    files = df.select(F.spark_partition_id().alias("task"), "days").distinct()
    n_files_if_sorted = F.count_distinct("task") + F.count_distinct("days")
    return files.agg(F.count("*") > SHUFFLE_FILE_THRESHOLD * n_files_if_sorted).first()[
        0
    ]


def _covers_any_day(folder: str, days: Sequence[int]) -> bool:
    start, end = map(int, folder.rpartition("=")[2].split("_"))
    return any(start <= day <= end for day in days)
