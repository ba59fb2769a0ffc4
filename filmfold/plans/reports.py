"""Catalog and rating reports, and sketch-based approximate queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.operators import catalog_reports, rating_reports, sketches
from filmfold.operators.catalog import unique_movies
from filmfold.plans import inputs
from filmfold.sources.inputs import read_input
from filmfold.sources.tables import overwrite_table


def one_vote_per_user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each mean rating with one vote per user to measure the bias from repeat voting."""
    return rating_reports.one_vote_per_user(inputs.ratings(spark, data_dir))


def rating_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each catalog movie's cumulative vote count and mean rating by month."""
    listings = unique_movies(inputs.movies(spark, data_dir))
    history = rating_reports.monthly_history(listings, inputs.ratings(spark, data_dir))
    return overwrite_table(
        history, inputs.resolve_output_folder(spark, output), "rating_history"
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram, median and spread of each catalog movie's ratings."""
    listings = unique_movies(inputs.movies(spark, data_dir))
    return rating_reports.vote_distribution(listings, inputs.ratings(spark, data_dir))


def genre_decade_summary(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Aggregate the catalog by genre and decade, with subtotals and a grand total."""
    return catalog_reports.genre_decade_summary(
        inputs.load_catalog(spark, data_dir, stored)
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Rank the top 20 movies per genre, using a damped mean to adjust for low vote counts."""
    return catalog_reports.top_movies_per_genre(
        inputs.load_prepared_catalog(spark, data_dir, stored)
    )


def title_word_ratings(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Report which title words are associated with higher ratings and vote counts."""
    return catalog_reports.title_word_ratings(
        inputs.load_prepared_catalog(spark, data_dir, stored)
    )


def approx_catalog_quantiles(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of mean rating and vote count per genre."""
    return sketches.catalog_quantiles(inputs.load_catalog(spark, data_dir, stored))


def approx_voter_reach(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Write monthly voter sketches per genre and estimate distinct voters for any period."""
    catalog = inputs.load_catalog(spark, data_dir, stored)
    feed = inputs.load_vote_feed(spark, data_dir)
    monthly_sketches = sketches.monthly_voter_sketches(catalog, feed)
    stored = overwrite_table(
        monthly_sketches, inputs.resolve_output_folder(spark, output), "voter_sketches"
    )
    return sketches.voter_reach(stored)


def approx_top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts of the most frequent search queries."""
    return sketches.top_searches(read_input(spark, data_dir, "search_log"))
