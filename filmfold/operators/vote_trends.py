"""Vote trend detection: weekly trending movies and single-day vote spikes.

Votes are pre-aggregated by movie and week or day, so each window has at most one row per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.functions.times import day_of
from filmfold.operators.votes import is_valid, valid_votes
from filmfold.scale.layout import repartition_to_fit_memory
from filmfold.scale.ranking import top_per_group

DAYS_PER_WEEK = 7
# Votes are salted by user into this many buckets to spread a hot movie across tasks.
SALT_BUCKETS = 256


def trending_movies(feed: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` movies by week-over-week vote increase. Weeks start on Monday."""
    weekly_stats = (
        valid_votes(feed, "movie_id", "rating", "rated_at")
        .groupBy("movie_id", F.trunc(day_of(F.col("rated_at")), "week").alias("week"))
        .agg(F.count("*").alias("n_votes"), F.avg("rating").alias("avg_rating"))
        .withColumn(
            "rise", F.col("n_votes") - _trailing_vote_count("week", DAYS_PER_WEEK)
        )
        .filter(F.col("rise") > 0)
    )
    top_movies = top_per_group(weekly_stats, ["week"], [F.desc("rise"), "movie_id"], k)
    return top_movies.select(
        "week", "rank", "movie_id", "n_votes", "rise", "avg_rating"
    )


def vote_bursts(
    feed: DataFrame, min_votes: int = 10, lookback_days: int = 28
) -> DataFrame:
    """Return the days on which a movie's vote count spiked.

    A spike has at least ``min_votes`` votes and exceeds the total of the prior ``lookback_days``.
    """

    def sum_over_other_days(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("movie_id")) - F.col(col_name)

    n_rows, n_votes = feed.count(), F.col("n_votes")
    day = day_of(F.col("rated_at")).alias("day")
    salt = F.pmod(F.hash("user_id"), F.lit(SALT_BUCKETS)).alias("lane")
    valid_feed = feed.filter(is_valid())
    salted_votes = valid_feed.select(
        "vote_id", "user_id", "movie_id", "rating", "rated_at", salt
    )
    partial_aggs = (
        repartition_to_fit_memory(salted_votes, n_rows, "movie_id", "lane")
        .distinct()
        .groupBy("movie_id", "lane", day)
        .agg(
            F.count("*").alias("n_votes"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum("rating").alias("total"),
        )
    )
    return (
        repartition_to_fit_memory(partial_aggs, n_rows, "movie_id")
        .groupBy("movie_id", "day")
        .agg(*(F.sum(name).alias(name) for name in ("n_votes", "n_users", "total")))
        .select(
            "movie_id",
            "day",
            "n_votes",
            "n_users",
            _trailing_vote_count("day", lookback_days).alias("votes_before"),
            (F.col("total") / n_votes).alias("day_avg"),
            F.try_divide(
                sum_over_other_days("total"), sum_over_other_days("n_votes")
            ).alias("other_avg"),
        )
        .filter((n_votes >= min_votes) & (n_votes > F.col("votes_before")))
    )


def _trailing_vote_count(date_col: str, days: int) -> Column:
    window = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-days, -1)
    )
    return F.coalesce(F.sum("n_votes").over(window), F.lit(0))
