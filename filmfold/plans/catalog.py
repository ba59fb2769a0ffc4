"""Queries for raw file ingestion, catalog builds and incremental catalog updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.jobs import ingest
from filmfold.jobs.listing_history import ListingHistory
from filmfold.jobs.live_catalog import LiveCatalog
from filmfold.operators import catalog, duplicates, edits, history, records, votes
from filmfold.plans import inputs
from filmfold.sources.inputs import read_input
from filmfold.sources.replay import replay_as_text_files
from filmfold.sources.tables import overwrite_table


def catalog_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the catalog: every uniquely listed, rated movie with its mean rating."""
    movie_files = replay_as_text_files(spark, data_dir, "movie_lines")
    rating_files = replay_as_text_files(spark, data_dir, "rating_lines")
    return ingest.store_catalog(
        spark, movie_files, rating_files, inputs.resolve_output_folder(spark, output)
    )


def movies_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write well-formed movie lines to a typed table and quarantine the rest."""
    files = replay_as_text_files(spark, data_dir, "movie_lines")
    return ingest.store_movies(
        spark, files, inputs.resolve_output_folder(spark, output)
    )


def ratings_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write well-formed rating lines to a typed table and quarantine the rest."""
    files = replay_as_text_files(spark, data_dir, "rating_lines")
    return ingest.store_ratings(
        spark, files, inputs.resolve_output_folder(spark, output)
    )


def malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the movie and rating lines that would fail a strict load, with the reason for each."""
    movie_lines = read_input(spark, data_dir, "movie_lines")
    rating_lines = read_input(spark, data_dir, "rating_lines")
    return ingest.validate_lines(
        movie_lines, rating_lines, inputs.resolve_output_folder(spark, output), strict
    )


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating sum, count and mean for each movie id in the rating file."""
    return catalog.rating_stats(inputs.ratings(spark, data_dir))


def known_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics for the ids in the movie file, including duplicated ids."""
    return catalog.known_ratings(
        rating_stats(spark, data_dir), inputs.movies(spark, data_dir)
    )


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing with at least one vote, including listings with duplicated ids."""
    return catalog.rated_movies(
        inputs.movies(spark, data_dir), rating_stats(spark, data_dir)
    )


def unique_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies whose id is listed exactly once, including unrated movies."""
    return catalog.unique_movies(inputs.movies(spark, data_dir))


def catalog_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id excluded from the catalog with its reason: unknown, duplicated or unrated."""
    movies = inputs.movies(spark, data_dir)
    ratings = inputs.ratings(spark, data_dir)
    return catalog.catalog_exclusions(movies, ratings)


def distinct_records(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Deduplicate catalog rows that differ only in id and vote count."""
    return records.distinct_records(inputs.load_catalog(spark, data_dir, stored))


def duplicate_listings(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Group duplicate listings of a movie, including misspelled ones, and combine their votes."""
    return duplicates.duplicate_listings(
        inputs.load_prepared_catalog(spark, data_dir, stored)
    )


def catalog_merge_votes(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Initialize the catalog from the raw files, then merge in the vote feed in batches."""
    live_catalog = LiveCatalog(spark, inputs.resolve_output_folder(spark, output))
    live_catalog.load(inputs.movies(spark, data_dir), inputs.ratings(spark, data_dir))
    for batch, label in inputs.batch_by_id_range(
        inputs.load_vote_feed(spark, data_dir), "vote_id", batches
    ):
        live_catalog.merge_votes(batch, label)
    return live_catalog.read("new_votes")


def catalog_apply_edits(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Ingest the movie file, merge in the edits in batches, and republish the catalog."""
    live_catalog = LiveCatalog(spark, inputs.resolve_output_folder(spark, output))
    live_catalog.load(inputs.movies(spark, data_dir), inputs.ratings(spark, data_dir))
    movie_edits = read_input(spark, data_dir, "movie_edits")
    for batch, label in inputs.batch_by_id_range(movie_edits, "edit_id", batches):
        live_catalog.merge_edits(batch, label)
    return live_catalog.read("edit_id")


def listing_history(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Write each listing's version history from the edits, and count the votes per version."""
    history_table = ListingHistory(spark, inputs.resolve_output_folder(spark, output))
    history_table.load(inputs.movies(spark, data_dir))
    movie_edits = read_input(spark, data_dir, "movie_edits")
    for batch, label in inputs.batch_by_id_range(movie_edits, "edit_id", batches):
        history_table.merge(batch, label)
    valid_votes = votes.valid_votes(
        inputs.load_vote_feed(spark, data_dir), "movie_id", "rating", "rated_at"
    )
    return history.with_vote_stats(history_table.read(), valid_votes.drop("vote_id"))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the catalog changes from applying both the edits and the vote feed."""
    return catalog.catalog_changes(*_old_and_refreshed_catalogs(spark, data_dir))


def catalog_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the catalog with the refreshed version that ``catalog_changes`` previews."""
    _, refreshed = _old_and_refreshed_catalogs(spark, data_dir)
    return overwrite_table(
        refreshed, inputs.resolve_output_folder(spark, output), ingest.CATALOG_TABLE
    )


def _old_and_refreshed_catalogs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    movies = inputs.movies(spark, data_dir)
    file_totals = catalog.vote_totals(inputs.ratings(spark, data_dir))
    new_votes = votes.valid_votes(
        inputs.load_vote_feed(spark, data_dir), "movie_id", "rating"
    )
    all_totals = catalog.add_up_totals(
        file_totals.unionByName(catalog.vote_totals(new_votes))
    )
    edited_movies = edits.apply_listing_edits(
        movies, read_input(spark, data_dir, "movie_edits")
    )
    old_catalog = catalog.join_totals(catalog.unique_movies(movies), file_totals)
    return old_catalog, catalog.join_totals(edited_movies, all_totals)
