"""Sessionization of user votes and attribution of votes to preceding searches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmfold.functions.times import seconds_between, time_bucket
from filmfold.operators.substrings import containing_per_key
from filmfold.scale.joins import skew_join
from filmfold.scale.layout import repartition_to_fit_memory, split_hot_keys
from filmfold.scale.materialize import checkpoint
from filmfold.scale.sieve import apply_bloom_filter

SESSION_GAP = timedelta(minutes=30)


def voting_sessions(votes: DataFrame) -> DataFrame:
    """Sessionize distinct votes by user, splitting on gaps over 30 minutes; one row per session."""
    return summarize_sessions(merge_sessions(single_vote_sessions(votes)))


def single_vote_sessions(votes: DataFrame) -> DataFrame:
    """Convert each vote to its own session, in the input/output schema of ``merge_sessions``."""
    return votes.select(
        "user_id",
        F.col("rated_at").alias("started_at"),
        "movie_id",
        F.col("rated_at").alias("last_at"),
        F.lit(1).alias("n_votes"),
        F.col("rating").alias("rating_sum"),
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``SESSION_GAP`` apart.

    Each session has one row per movie. Merging requires one shuffle by user. ``sessions`` is read
    several times, so it should be materialized.
    """
    regular_rows, hot_rows = split_hot_keys(sessions, "user_id")
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_prior_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("started_at") <= max_prior_end + F.lit(SESSION_GAP)
    sessionized = (
        repartition_to_fit_memory(regular_rows, sessions.count(), "user_id")
        .withColumn(
            "start", F.when(is_same_session, None).otherwise(F.col("started_at"))
        )
        .withColumn("started_at", F.max("start").over(user_window))
    )
    merged = _aggregate_per_movie(sessionized)
    return (
        merged
        if hot_rows is None
        else merged.union(_aggregate_per_movie(_merge_by_time_bucket(hot_rows)))
    )


def summarize_sessions(merged_sessions: DataFrame) -> DataFrame:
    """Return the end time, vote count, movie count and average rating of each merged session."""
    return merged_sessions.groupBy("user_id", "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("n_votes").alias("n_votes"),
        F.count("*").alias("n_movies"),
        (F.sum("rating_sum") / F.sum("n_votes")).alias("avg_rating"),
    )


def prefilter_by_time_bucket(
    searches: DataFrame, votes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated searches and the votes that ``votes_after_searches`` could match.

    Before any shuffle, each side is pruned with a Bloom filter built from the other side's users
    and 30-minute buckets. A few false positives may remain.
    """

    def with_bucket_hash(df: DataFrame, time_col: str, offset: int = 0) -> DataFrame:
        bucket = time_bucket(F.col(time_col), SESSION_GAP) + offset
        return df.withColumn("hashed", F.xxhash64("user_id", bucket))

    hashed_searches = with_bucket_hash(searches, "searched_at").union(
        with_bucket_hash(searches, "searched_at", offset=1)
    )
    filtered_votes = checkpoint(
        apply_bloom_filter(
            with_bucket_hash(votes, "rated_at"), hashed_searches, "hashed"
        )
    )
    return apply_bloom_filter(hashed_searches, filtered_votes, "hashed").drop(
        "hashed"
    ).distinct(), filtered_votes.drop("hashed")


def votes_after_searches(searches: DataFrame, votes: DataFrame) -> DataFrame:
    """Join each search to the same user's votes on matching movies in the next 30 minutes.

    ``searches`` must have a lowercase ``query`` and ``votes`` the movie's ``title``, with
    ``user_id`` as their only shared column. The result has the columns of both inputs plus
    ``seconds_after``, the time from search to vote.
    """
    searched_at = F.col("searched_at")
    rated_at = F.col("rated_at")
    bucket = time_bucket(searched_at, SESSION_GAP)
    bucketed_searches = searches.withColumn(
        "slot", F.explode(F.array(bucket, bucket + 1))
    )
    bucketed_votes = votes.withColumn("slot", time_bucket(rated_at, SESSION_GAP))
    return (
        containing_per_key(
            bucketed_votes, "title", bucketed_searches, "query", ["user_id", "slot"]
        )
        .filter(rated_at.between(searched_at, searched_at + F.lit(SESSION_GAP)))
        .withColumn("seconds_after", seconds_between(searched_at, rated_at))
        .drop("slot")
    )


def _aggregate_per_movie(sessionized: DataFrame) -> DataFrame:
    return sessionized.groupBy("user_id", "started_at", "movie_id").agg(
        F.max("last_at").alias("last_at"),
        F.sum("n_votes").alias("n_votes"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def _merge_by_time_bucket(sessions: DataFrame) -> DataFrame:
    """Assign each row its merged session's start time, for users with too many rows for one task.

    Sessions that start in the same 30-minute bucket always merge, so the per-user window sorts
    only buckets, regardless of the user's vote count.
    """
    bucketed_sessions = sessions.withColumn(
        "slot", time_bucket(F.col("started_at"), SESSION_GAP)
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    max_prior_end = F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("first") <= max_prior_end + F.lit(SESSION_GAP)
    session_starts = (
        bucketed_sessions.groupBy("user_id", "slot")
        .agg(F.min("started_at").alias("first"), F.max("last_at").alias("last"))
        .withColumn("start", F.when(is_same_session, None).otherwise(F.col("first")))
        .select("user_id", "slot", F.max("start").over(user_window).alias("started_at"))
    )
    return skew_join(
        bucketed_sessions.drop("started_at"), session_starts, ["user_id", "slot"]
    )
