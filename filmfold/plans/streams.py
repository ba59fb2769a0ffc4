"""Queries that run the streaming jobs to completion over a replay of the archived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.plans import inputs
from filmfold.sources.inputs import read_input
from filmfold.sources.replay import replay_as_stream
from filmfold.streaming.catalog import CatalogStream
from filmfold.streaming.requests import (
    PredictRequestStream,
    RecommendRequestStream,
    SearchRequestStream,
)
from filmfold.streaming.sessions import SearchToVoteStream, VotingSessionStream
from filmfold.streaming.votes import (
    DailyRatingsStream,
    LatestVotesStream,
    VoteIngestionStream,
)


def stream_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the catalog's mean ratings as rating files arrive."""
    output = inputs.resolve_output_folder(spark, output)
    job = CatalogStream(read_input(spark, data_dir, "movie_lines"), output)
    return job.drain(replay_as_stream(spark, data_dir, "rating_lines", output))


def stream_vote_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming votes and write each as accepted or with a rejection reason."""
    output = inputs.resolve_output_folder(spark, output)
    job = VoteIngestionStream(inputs.movies(spark, data_dir), output)
    return job.drain(replay_as_stream(spark, data_dir, "vote_feed", output))


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each movie's daily vote count and mean rating, tracking late votes separately."""
    output = inputs.resolve_output_folder(spark, output)
    return DailyRatingsStream(spark, output).drain(
        replay_as_stream(spark, data_dir, "vote_feed", output)
    )


def stream_latest_votes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest vote per user and movie as new votes arrive."""
    output = inputs.resolve_output_folder(spark, output)
    return LatestVotesStream(spark, output).drain(
        replay_as_stream(spark, data_dir, "vote_feed", output)
    )


def stream_voting_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's incoming votes to detect bulk voting."""
    output = inputs.resolve_output_folder(spark, output)
    return VotingSessionStream(spark, output).drain(
        replay_as_stream(spark, data_dir, "vote_feed", output)
    )


def stream_search_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Serve search requests as they arrive."""
    output = inputs.resolve_output_folder(spark, output)
    job = SearchRequestStream(inputs.load_catalog(spark, data_dir, stored), output)
    return job.drain(replay_as_stream(spark, data_dir, "search_log", output))


def stream_recommend_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Serve recommendation requests as they arrive."""
    output = inputs.resolve_output_folder(spark, output)
    job = RecommendRequestStream(inputs.load_catalog(spark, data_dir, stored), output)
    return job.drain(replay_as_stream(spark, data_dir, "recommend_requests", output))


def stream_predict_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Serve prediction requests as they arrive."""
    output = inputs.resolve_output_folder(spark, output)
    job = PredictRequestStream(inputs.load_catalog(spark, data_dir, stored), output)
    return job.drain(replay_as_stream(spark, data_dir, "predict_requests", output))


def stream_search_to_vote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Join the search and vote streams to find the searches that convert to a vote."""
    output = inputs.resolve_output_folder(spark, output)
    searches = replay_as_stream(spark, data_dir, "search_log", output)
    votes = replay_as_stream(spark, data_dir, "vote_feed", output)
    job = SearchToVoteStream(inputs.load_catalog(spark, data_dir, stored), output)
    return job.drain(job.interleave(searches, votes))
