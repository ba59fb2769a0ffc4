"""Vote feed validation, deduplication and selection of the latest vote per user and movie.

The feed has at-least-once delivery, and redelivered votes are identical in every column.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import SizedFrame, checkpoint, ensure_sized

LOWEST_RATING, HIGHEST_RATING = 1, 10
LIKE_THRESHOLD = 8
LATENESS_THRESHOLD = timedelta(hours=48)


def is_valid() -> Column:
    """Return whether a vote has all required fields and a rating from 1 to 10."""
    return _is_complete() & _is_in_range()


def is_late() -> Column:
    """Return whether a vote was received more than 48 hours after it was cast."""
    return F.col("received_at") > F.col("rated_at") + F.lit(LATENESS_THRESHOLD)


def valid_votes(feed: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated valid votes, shuffling only ``vote_id`` and ``columns``."""
    return feed.filter(is_valid()).select("vote_id", *columns).distinct()


def voted_movies(feed: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs that have a valid vote."""
    return feed.filter(is_valid()).select("user_id", "movie_id").distinct()


def latest_votes(votes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest vote per user and movie, along with any ``extra_aggs``.

    Votes are ordered by ``rated_at``, with ties broken by ``vote_id``.
    """
    latest = F.max(F.struct("rated_at", "vote_id", "rating"))
    fields = (latest[name].alias(name) for name in ("vote_id", "rating", "rated_at"))
    return votes.groupBy("user_id", "movie_id").agg(*fields, *extra_aggs)


def current_votes(feed: DataFrame) -> DataFrame:
    """Return each user's latest valid vote on each movie."""
    return latest_votes(feed.filter(is_valid()))


def likes(votes: DataFrame) -> DataFrame:
    """Return the (user, movie) pairs rated 8 or higher. Expects current votes only."""
    return votes.filter(F.col("rating") >= LIKE_THRESHOLD).select("user_id", "movie_id")


def with_status(votes: DataFrame, listed_ids: DataFrame | SizedFrame) -> DataFrame:
    """Add a ``late`` flag and a ``status`` column holding "accepted" or the rejection reason.

    If ``listed_ids`` is too large to broadcast, join against the small set of unlisted ids instead.
    """
    lookup = ensure_sized(listed_ids)
    is_unknown = F.isnull("n_listings")
    if not lookup.broadcastable:
        voted_ids = checkpoint(votes.select("movie_id").distinct())
        unlisted_ids = voted_ids.join(lookup.frame, "movie_id", "left_anti")
        lookup = ensure_sized(unlisted_ids.withColumn("unlisted", F.lit(True)))
        is_unknown = F.col("unlisted")
    status = (
        F.when(~_is_complete(), "missing_field")
        .when(~_is_in_range(), "out_of_range")
        .when(is_unknown, "unknown_movie")
        .otherwise("accepted")
    )
    joined = skew_join(votes, lookup, "movie_id", "left")
    return joined.select(
        *votes.columns, status.alias("status"), is_late().alias("late")
    )


def _is_complete() -> Column:
    has_user, has_movie, has_rating, has_time = map(
        F.isnotnull, ("user_id", "movie_id", "rating", "rated_at")
    )
    return has_user & has_movie & has_rating & has_time


def _is_in_range() -> Column:
    return F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
