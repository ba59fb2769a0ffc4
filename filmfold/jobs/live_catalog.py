"""Incrementally update the catalog with votes and edits, without rereading the source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.jobs.dated_table import DatedTable
from filmfold.jobs.ingest import catalog_table, read_active_movies
from filmfold.jobs.redelivery import admit_votes
from filmfold.operators.catalog import (
    add_up_totals,
    join_totals,
    filter_single_listings,
    vote_totals,
)
from filmfold.operators.edits import (
    validate_edits,
    edit_versions,
    baseline_versions,
    newest_versions,
)
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import SizedFrame, measure
from filmfold.sources.tables import KeyedTable, Table

FILE_BATCH_ID = "files"
STATE_PREFIX = "catalog_state_"


class LiveCatalog:
    """Merges batches into the serving catalog under ``output``.

    The underlying listings and vote totals are stored in the ``state`` directory. It defaults to
    the directory that produced the stored catalog, or to a new one after a full rebuild.

    Merges are idempotent: each step is committed under the batch label and skipped if already
    present. Rerunning an interrupted merge completes it, and rerunning a completed one is a no-op.
    Vote and edit batches may arrive in any order.
    """

    def __init__(
        self, spark: SparkSession, output: str, state: str | None = None
    ) -> None:
        self._catalog = catalog_table(spark, output)
        self._state = state or self._default_state()
        state_dir = f"{output}/{self._state}"
        key_cols = ["movie_id"]
        self._listings = KeyedTable(
            spark, f"{state_dir}/listings", key_cols, newest_versions
        )
        self._totals = KeyedTable(
            spark, f"{state_dir}/vote_totals", key_cols, add_up_totals
        )
        self._votes = DatedTable(spark, f"{state_dir}/votes")
        self.quarantine = Table(spark, f"{output}/edits_quarantine")

    def load(self, movies: DataFrame, ratings: DataFrame | None = None) -> None:
        """Initialize listings, vote totals and the catalog from parsed files, if not yet loaded."""
        self._listings.upsert(baseline_versions(movies), FILE_BATCH_ID)
        if ratings is not None:
            self._totals.upsert(
                _with_zero_new_votes(vote_totals(ratings)), FILE_BATCH_ID
            )
        if self._totals.exists():
            self._take_over()

    def merge_totals(self, totals: DataFrame, label: str) -> None:
        """Merge vote totals aggregated from additional rating lines."""
        self._add(_with_zero_new_votes(totals), f"lines_{label}")

    def merge_votes(self, feed: DataFrame, label: str) -> None:
        """Merge a feed batch's valid votes, deduplicated against earlier batches."""
        label = f"votes_{label}"
        if not self._has(label):
            totals = vote_totals(admit_votes(self._votes, feed, label))
            self._add(totals.withColumn("new_votes", F.col("rating_count")), label)

    def merge_edits(self, edits: DataFrame, label: str) -> None:
        """Apply a batch's valid edits and quarantine each invalid edit once."""
        label = f"edits_{label}"
        if self._has(label):
            return
        validated = validate_edits(edits)
        invalid = validated.filter(F.col("reason").isNotNull()).select(
            *edits.columns, "reason"
        )
        invalid = invalid.distinct()
        if self.quarantine.exists():
            invalid = invalid.join(self.quarantine.read(), "edit_id", "left_anti")
        self.quarantine.append(invalid, label)
        versions = measure(newest_versions(edit_versions(validated)))
        self._listings.upsert(versions.frame, label)
        # The left join adds a tombstone (a row of nulls) for each movie removed from the catalog.
        updates = versions.frame.select("movie_id").join(
            self._rows(versions), "movie_id", "left"
        )
        self._publish(updates, label)

    def read(self, *extra_cols: str) -> DataFrame:
        """Read the catalog. ``extra_cols`` may name ``new_votes`` (feed votes) and ``edit_id``."""
        return read_active_movies(self._catalog, *extra_cols)

    def _default_state(self) -> str:
        origin = self._catalog.origin() or ""
        is_live = origin.startswith(STATE_PREFIX)
        return origin if is_live else f"{STATE_PREFIX}{self._catalog.version()}"

    def _has(self, label: str) -> bool:
        return self._catalog.has(f"{self._state}_{label}")

    def _add(self, totals: DataFrame, label: str) -> None:
        batch_totals = measure(totals)
        self._totals.upsert(batch_totals.frame, label)
        self._publish(self._rows(batch_totals), label)

    def _rows(self, affected: SizedFrame | None = None) -> DataFrame:
        """Build catalog rows for the movies in ``affected``, or for all movies if it is None."""

        def filter_affected(df: DataFrame) -> DataFrame:
            return skew_join(df, affected, "movie_id", "left_semi") if affected else df

        listings = filter_single_listings(self._listings.read(filter_affected))
        return join_totals(
            listings, self._totals.read(filter_affected), "new_votes", "edit_id"
        )

    def _publish(self, updates: DataFrame, label: str) -> None:
        if not self._take_over():
            self._catalog.upsert(updates, f"{self._state}_{label}")

    def _take_over(self) -> bool:
        """Rebuild the catalog unless it came from this state. Return whether it was rebuilt."""
        needs_rebuild = self._catalog.origin() != self._state
        if needs_rebuild:
            self._catalog.replace(self._rows(), self._state)
        return needs_rebuild


def _with_zero_new_votes(totals: DataFrame) -> DataFrame:
    return totals.withColumn("new_votes", F.lit(0).cast("long"))
