"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new numbered folder under the table's path, such as ``00000002.add.batch-1``,
and is committed only once Spark writes its ``_SUCCESS`` marker. An ``all`` commit supersedes every
earlier commit, and a ``merge`` commit compacts those from the number in its label onwards. Nothing
is overwritten in place, so readers see the old rows until the new ones are committed. A table
supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmfold.sources.folders import (
    register_owned_folder,
    delete_owned_folder,
    glob_paths,
)

ALL, ADD, MERGE = "all", "add", "merge"
COMMIT_NUMBER_WIDTH = 8
LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
FOLDERS_PER_MERGE = 16


class Commit(NamedTuple):
    """A single write to a table, stored in a numbered folder."""

    number: int
    kind: str
    label: str
    folder: str


class Table:
    """A table that supports full overwrites and idempotent appends, deduplicated by label."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._format = file_format
        self._schema: StructType | None = None
        self._marked: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._complete())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            commit.label == label for commit in self._complete() if commit.kind != MERGE
        )

    def origin(self) -> str | None:
        """Return the label of the latest full overwrite, or None if there has been none."""
        return next(
            (commit.label for commit in self._current() if commit.kind == ALL), None
        )

    def version(self) -> int:
        """Return the table version, which increases with every append or overwrite."""
        return max(
            (commit.number for commit in self._complete() if commit.kind != MERGE),
            default=0,
        )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._load(self.current_folders())

    def replace(
        self, df: DataFrame, label: str = "snapshot", **options: str | int
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._load([self._write(df, ALL, label, **options)])

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` unless ``label`` was already appended; return that label's stored rows."""
        existing = [
            commit.folder
            for commit in self._complete()
            if (commit.kind, commit.label) == (ADD, label)
        ]
        appended_df = self._load(existing or [self._write(df, ADD, label)])
        self._merge_recent()
        return appended_df

    def retire(self) -> None:
        """Delete replaced folders that this process wrote, invalidating DataFrames over them."""
        last_overwrite = max(
            (commit.number for commit in self._complete() if commit.kind == ALL),
            default=0,
        )
        for commit in self._list():
            if commit.number < last_overwrite:
                delete_owned_folder(self._spark, commit.folder)

    def current_folders(self) -> list[str]:
        """Return the folders that make up the current snapshot."""
        return [commit.folder for commit in self._current()]

    def next_number(self) -> int:
        """Return the next commit number, skipping any used by incomplete writes."""
        return 1 + max((commit.number for commit in self._list()), default=0)

    def _merge_recent(self) -> None:
        """Compact appends in tiers: the last 16 every 16 appends, the last 256 every 256, etc.

        Folders per read and rewrites per row then grow logarithmically with the number of appends.
        """
        appends: list[int] = []
        for commit in self._complete():
            if commit.kind == ALL:
                appends.clear()
            elif commit.kind == ADD:
                appends.append(commit.number)
        tier_size = 1
        while appends and len(appends) % (tier_size * FOLDERS_PER_MERGE) == 0:
            tier_size *= FOLDERS_PER_MERGE
        if tier_size > 1:
            folders = [
                commit.folder
                for commit in self._current()
                if commit.number >= appends[-tier_size]
            ]
            if len(folders) > 1:
                self._write(
                    self._condensed(self._load(folders)),
                    MERGE,
                    str(appends[-tier_size]),
                )

    def _condensed(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _write(self, df: DataFrame, kind: str, label: str, **options: str | int) -> str:
        if not LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits, '-' and '_', not {label!r}."
            )
        name = f"{self.next_number():0{COMMIT_NUMBER_WIDTH}d}.{kind}.{label}"
        folder = register_owned_folder(self._spark, f"{self._path}/{name}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(folder, format=self._format, **options)
        self._schema = df.schema
        return folder

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"No complete table is stored at {self._path}.")
        reader = self._spark.read.option("recursiveFileLookup", "true")
        return reader.load(list(folders), format=self._format, schema=self._schema)

    def _current(self) -> list[Commit]:
        active: list[Commit] = []
        for commit in self._complete():
            if commit.kind != ADD:
                first_superseded = int(commit.label) if commit.kind == MERGE else 0
                active = [
                    previous
                    for previous in active
                    if previous.number < first_superseded
                ]
            active.append(commit)
        return active

    def _complete(self) -> list[Commit]:
        commits = self._list()
        for folder in {commit.folder for commit in commits} - self._marked:
            if glob_paths(self._spark, f"{folder}/_SUCCESS"):
                self._marked.add(folder)
        return [commit for commit in commits if commit.folder in self._marked]

    def _list(self) -> list[Commit]:
        commits = []
        for folder in glob_paths(
            self._spark, f"{self._path}/{'[0-9]' * COMMIT_NUMBER_WIDTH}.*.*"
        ):
            number, kind, label = folder.rsplit("/", 1)[1].split(".", 2)
            commits.append(Commit(int(number), kind, label, folder))
        return commits


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Changes are appended, then merged with existing rows on read or during compaction. ``combine``
    reduces any subset of the table to one row per key and must accept its own output as input.
    By default, the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._key = list(key)
        self._combine = combine or self._last_written

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows, applying ``key_filter`` before shuffling and merging versions."""
        folders = self.current_folders()
        df = key_filter(self._load(folders)) if key_filter else self._load(folders)
        return (self._combine(df) if len(folders) > 1 else df).drop("write_number")

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Upsert ``changes``, which must be unique by key, unless ``label`` was already applied."""
        self.append(changes, label)

    def _condensed(self, df: DataFrame) -> DataFrame:
        return self._combine(df)

    def _write(self, df: DataFrame, kind: str, label: str, **options: str | int) -> str:
        versioned_df = df.withColumn("write_number", F.lit(self.next_number()))
        return super()._write(versioned_df, kind, label, **options)

    def _last_written(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*df.columns), "write_number")
        return df.groupBy(*self._key).agg(latest_row.alias("row")).select("row.*")


def overwrite_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite ``<output>/<name>`` with ``df`` and return the rows read back from storage."""
    return Table(df.sparkSession, f"{output}/{name}").replace(df)
