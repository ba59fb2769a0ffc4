"""Build the catalog: movies with exactly one listing and at least one vote, with their mean rating.

Listings and votes are each aggregated to one row per movie id before the join to avoid skew: even a
movie with a third of all votes contributes only one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.numbers import truncate_rating
from filmfold.operators.parsing import MOVIE_COLUMNS, RATINGS, validate_rating_lines
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint, measure, ensure_parallelism

CATALOG_COLUMNS = (*MOVIE_COLUMNS, "rating_count", "avg_rating")
LISTING_TEXT_COLUMNS = ("title", "year_raw", "genres")


def vote_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_sum`` and ``rating_count`` per movie id, without deduplicating votes."""
    return ratings.groupBy("movie_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("*").alias("rating_count")
    )


def aggregate_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate raw rating lines into vote totals and malformed line counts in a single pass."""
    is_valid = F.col("reason").isNull()
    group_key = F.when(is_valid, F.col("movie_id")).otherwise(F.col("raw_line"))
    aggregated = checkpoint(
        validate_rating_lines(lines)
        .groupBy(group_key.alias("subject"), "reason")
        .agg(F.sum("rating").alias("rating_sum"), F.count("*").alias("n_lines"))
    )
    totals = aggregated.filter(is_valid).select(
        F.col("subject").alias("movie_id"),
        "rating_sum",
        F.col("n_lines").alias("rating_count"),
    )
    malformed = aggregated.filter(~is_valid).select(
        F.lit(RATINGS).alias("source"),
        F.col("subject").alias("raw_line"),
        "reason",
        "n_lines",
    )
    return totals, malformed


def add_up_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals by summing every non-key column per movie id."""
    metric_cols = [name for name in totals.columns if name != "movie_id"]
    return totals.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute the rating sum, count and mean per movie id, including unlisted ids."""
    return vote_totals(ratings).withColumn("avg_rating", _avg_rating())


def listings_per_id(movies: DataFrame) -> DataFrame:
    """Return one row per movie id with ``n_listings``. Other columns are null for duplicate ids."""
    n_listings = F.count("*")
    detail_cols = (name for name in movies.columns if name != "movie_id")
    return movies.groupBy("movie_id").agg(
        *(F.when(n_listings == 1, F.first(name)).alias(name) for name in detail_cols),
        n_listings.alias("n_listings"),
    )


def filter_single_listings(listing_counts: DataFrame) -> DataFrame:
    """Filter the output of ``listings_per_id`` to ids with exactly one listing."""
    return listing_counts.filter(F.col("n_listings") == 1).drop("n_listings")


def unique_movies(movies: DataFrame) -> DataFrame:
    """Return listings whose id occurs once. A duplicate id is ambiguous even if its lines match."""
    return filter_single_listings(listings_per_id(movies))


def rated_movies(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the listings that have at least one vote."""
    return skew_join(movies, totals.select("movie_id"), "movie_id", "left_semi")


def known_ratings(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the vote totals whose movie id appears in ``movies``."""
    return totals.join(movies.select("movie_id").distinct(), "movie_id", "left_semi")


def join_totals(listings: DataFrame, totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Join unique listings to vote totals, selecting the catalog columns and ``extra_cols``."""
    joined = listings.join(totals, "movie_id")
    return joined.withColumn("avg_rating", _avg_rating()).select(
        *CATALOG_COLUMNS, *extra_cols
    )


def build_catalog(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the catalog from parsed inputs. Ids are joined as strings, so leading zeros matter."""
    return join_totals(unique_movies(movies), vote_totals(ratings))


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Materialize a catalog for operators that read it repeatedly or serve many requests."""
    sized = measure(catalog)
    repartitioned = ensure_parallelism(sized)
    return repartitioned if repartitioned is sized.frame else checkpoint(repartitioned)


def catalog_exclusions(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each input movie id that is excluded from the catalog, with the reason."""
    listing_counts = movies.groupBy("movie_id").agg(
        F.count("*").alias("n_listings"),
        F.count_distinct(*LISTING_TEXT_COLUMNS).alias("n_versions"),
    )
    vote_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n_votes"))
    reason = (
        F.when(F.col("n_listings") == 0, "unknown_movie")
        .when(F.col("n_listings") > 1, "repeated_id")
        .when(F.col("n_votes") == 0, "unrated")
    )
    return (
        listing_counts.join(vote_counts, "movie_id", "full")
        .fillna(0)
        .select(
            "movie_id", reason.alias("reason"), "n_listings", "n_versions", "n_votes"
        )
        .filter(F.col("reason").isNotNull())
    )


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return movies that were added or removed, or whose listing or truncated rating changed."""

    def select_diff_columns(catalog: DataFrame, name: str) -> DataFrame:
        return catalog.select(
            "movie_id",
            F.struct(*LISTING_TEXT_COLUMNS).alias(name),
            F.col("avg_rating").alias(f"{name}_rating"),
        )

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "relisted")
        .when(truncate_rating("old_rating") != truncate_rating("new_rating"), "rerated")
    )
    return (
        select_diff_columns(old, "old")
        .join(select_diff_columns(new, "new"), "movie_id", "full")
        .select(
            "movie_id",
            change_type.alias("change"),
            F.col("old.title").alias("old_title"),
            F.col("new.title").alias("new_title"),
            "old_rating",
            "new_rating",
        )
        .filter(F.col("change").isNotNull())
    )


def _avg_rating() -> Column:
    return F.col("rating_sum") / F.col("rating_count")
