"""Apply upserts and deletes to listings. The latest valid edit for each movie takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.operators.catalog import filter_single_listings, listings_per_id
from filmfold.operators.parsing import MOVIE_COLUMNS, validate_movie_lines

UPSERT, DELETE = "upsert", "delete"


def validate_edits(edits: DataFrame) -> DataFrame:
    """Parse each edit's line and add a rejection ``reason``, which is null for valid edits."""
    edit_kind = F.col("edit_kind")
    reason = (
        F.when(edit_kind.isNull() | ~edit_kind.isin(UPSERT, DELETE), "unknown_kind")
        .when(F.col("raw_line").isNull(), "no_line")
        .when(edit_kind == UPSERT, F.col("reason"))
    )
    return validate_movie_lines(edits).withColumn("reason", reason)


def baseline_versions(movies: DataFrame) -> DataFrame:
    """Build each id's initial version from the movie file, ordered before any edit."""
    null_edit_cols = {
        "edited_at": F.lit(None).cast("timestamp_ntz"),
        "edit_id": F.lit(None).cast("long"),
    }
    return listings_per_id(movies).withColumns(null_edit_cols)


def edit_versions(validated_edits: DataFrame) -> DataFrame:
    """Convert each valid edit to a version row. Deletes become tombstones (``n_listings`` = 0)."""
    n_listings = (F.col("edit_kind") == UPSERT).cast("long").alias("n_listings")
    valid_edits = validated_edits.filter(F.col("reason").isNull())
    return valid_edits.select(*MOVIE_COLUMNS, n_listings, "edited_at", "edit_id")


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each movie.

    Tombstones are retained so that a late-arriving, older upsert cannot undo a delete.
    """
    latest_version = F.max_by(
        F.struct(*versions.columns), F.struct("edited_at", "edit_id")
    )
    return (
        versions.groupBy("movie_id")
        .agg(latest_version.alias("version"))
        .select("version.*")
    )


def apply_listing_edits(movies: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits and return the unique listings, each with its last applied ``edit_id``, if any."""
    versions = baseline_versions(movies).unionByName(
        edit_versions(validate_edits(edits))
    )
    return filter_single_listings(newest_versions(versions))
