"""Maintain the SCD Type 2 history of movie listings, including late-arriving edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.operators.edits import validate_edits, edit_versions, baseline_versions
from filmfold.operators.history import PERIOD_KEYS, listing_periods
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import measure
from filmfold.sources.tables import KeyedTable, Table


class ListingHistory:
    """Listing versions and the validity periods derived from them, stored under ``output``.

    Each batch recomputes the periods of the affected movies, so a late-arriving edit corrects
    their history. Merging an already processed batch label is a no-op.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._versions = Table(spark, f"{output}/listing_versions")
        self._periods = KeyedTable(spark, f"{output}/listing_history", PERIOD_KEYS)

    def load(self, movies: DataFrame) -> None:
        """Initialize the history of each uniquely listed movie from the movie file."""
        self._add(baseline_versions(movies), "file")

    def merge(self, edits: DataFrame, label: str) -> None:
        """Merge a batch's valid edits into the history."""
        self._add(edit_versions(validate_edits(edits)), label)

    def read(self) -> DataFrame:
        """Read the stored validity periods, excluding tombstones."""
        return self._periods.read().filter(F.col("title").isNotNull())

    def _add(self, versions: DataFrame, label: str) -> None:
        if self._periods.has(label):
            return
        affected_ids = measure(
            self._versions.append(versions, label).select("movie_id").distinct()
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return skew_join(df, affected_ids, "movie_id", "left_semi")

        periods = listing_periods(filter_affected(self._versions.read()))
        if self._periods.exists():
            # The full join adds a tombstone (a row of nulls) for each period that no longer exists.
            periods = periods.join(
                self._periods.read(filter_affected).select(*PERIOD_KEYS),
                PERIOD_KEYS,
                "full",
            )
        self._periods.upsert(periods, label)
