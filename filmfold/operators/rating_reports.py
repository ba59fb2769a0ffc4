"""Per-movie rating reports: repeat votes, monthly trends and vote distribution.

Votes are pre-aggregated by movie and user, month or rating, so windows run only over aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.functions.times import month_of_unix_time
from filmfold.operators.votes import HIGHEST_RATING, LOWEST_RATING
from filmfold.scale.ranking import median_from_bounds, with_median_bounds


def one_vote_per_user(ratings: DataFrame) -> DataFrame:
    """Compute each movie's vote count and mean, before and after deduplicating by user.

    Deduplication keeps the latest vote: null timestamps sort oldest, and ties go to the higher
    rating. Votes with an empty user id are excluded.
    """
    latest_rating = F.max(F.struct("unix_time", "rating"))["rating"]
    return (
        ratings.filter(F.col("user_id") != "")
        .groupBy("movie_id", "user_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            latest_rating.alias("latest"),
        )
        .groupBy("movie_id")
        .agg(
            F.sum("n").alias("n_votes"),
            (F.sum("total") / F.sum("n")).alias("avg_all"),
            F.count("*").alias("n_voters"),
            F.avg("latest").alias("avg_latest"),
        )
    )


def monthly_history(listings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each listed movie's monthly and cumulative count and mean of timestamped votes."""
    cumulative_window = Window.partitionBy("movie_id").orderBy("month")
    total_votes = F.sum("n_votes").over(cumulative_window)
    return (
        ratings.groupBy(
            "movie_id", month_of_unix_time(F.col("unix_time")).alias("month")
        )
        .agg(F.count("unix_time").alias("n_votes"), F.sum("rating").alias("total"))
        .filter(F.col("n_votes") > 0)
        .join(listings, "movie_id", "left_semi")
        .select(
            "movie_id",
            "month",
            "n_votes",
            (F.col("total") / F.col("n_votes")).alias("month_avg"),
            total_votes.alias("total_votes"),
            (F.sum("total").over(cumulative_window) / total_votes).alias("running_avg"),
        )
    )


def vote_distribution(listings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each listed movie's vote histogram (1 to 10), exact median and standard deviation."""
    rating = F.col("rating")
    n_votes = F.col("n_votes")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, n_votes).otherwise(0))

    movie_window = Window.partitionBy("movie_id")
    counts = (
        ratings.groupBy("movie_id", "rating")
        .agg(F.count("*").alias("n_votes"))
        .join(listings, "movie_id", "left_semi")
        .withColumn(
            "mean",
            F.sum(rating * n_votes).over(movie_window)
            / F.sum(n_votes).over(movie_window),
        )
    )
    bin_counts = (
        count_where(rating == value)
        for value in range(LOWEST_RATING, HIGHEST_RATING + 1)
    )
    variance = F.sum(n_votes * (rating - F.col("mean")) ** 2) / F.sum(n_votes)
    return (
        with_median_bounds(counts, ["movie_id"], "rating", "n_votes")
        .groupBy("movie_id")
        .agg(
            F.array(*bin_counts).alias("histogram"),
            count_where(~rating.between(LOWEST_RATING, HIGHEST_RATING)).alias(
                "n_outside"
            ),
            median_from_bounds().alias("median_rating"),
            F.sqrt(variance).alias("spread"),
        )
    )
