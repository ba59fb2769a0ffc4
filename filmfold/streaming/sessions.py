"""Streaming jobs that correlate user events over time: voting sessions and search-to-vote pairs.

Events can arrive arbitrarily out of order, so earlier rows are stored in tables rather than in
Spark's state store, and each micro-batch reads back at most the date partitions it touches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.functions.times import day_of
from filmfold.jobs.dated_table import DatedTable, checkpoint_with_days
from filmfold.jobs.redelivery import admit, admit_votes
from filmfold.operators.search_log import logged_searches
from filmfold.operators.sessions import (
    SESSION_GAP,
    prefilter_by_time_bucket,
    single_vote_sessions,
    merge_sessions,
    summarize_sessions,
    votes_after_searches,
)
from filmfold.operators.votes import is_late
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint, measure
from filmfold.scale.overlap import run_concurrently
from filmfold.scale.sieve import apply_bloom_filter
from filmfold.sources.tables import KeyedTable, Table
from filmfold.streaming.job import StreamJob

VOTE_COLUMNS = ["vote_id", "user_id", "movie_id", "rating", "rated_at", "batch"]


class VotingSessionStream(StreamJob):
    """Sessionizes each user's on-time votes.

    Sessions are stored as mergeable per-movie aggregates. Each batch upserts the aggregates of its
    own votes and the table merges adjoining sessions, so earlier votes are never reprocessed.
    """

    name = "voting_sessions"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(output)
        self._votes = DatedTable(spark, f"{self.folder}/votes")
        key_columns = ["user_id", "started_at", "movie_id"]
        self._sessions = KeyedTable(
            spark, f"{self.folder}/sessions", key_columns, merge_sessions
        )

    def store(self, batch: DataFrame, label: str) -> None:
        new_votes = admit_votes(self._votes, batch.filter(~is_late()), label)
        self._sessions.upsert(merge_sessions(single_vote_sessions(new_votes)), label)

    def read(self) -> DataFrame:
        return summarize_sessions(self._sessions.read())


class SearchToVoteStream(StreamJob):
    """Joins each search to the user's on-time votes cast shortly afterwards on a matching movie.

    Consumes the union of both streams, built by ``interleave``. A pair is appended by the batch
    containing whichever of its two rows arrives last. Titles are joined only to votes that closely
    follow a search.
    """

    name = "search_to_vote"

    def __init__(self, catalog: DataFrame, output: str) -> None:
        super().__init__(output)
        spark = catalog.sparkSession
        self._titles = measure(catalog.select("movie_id", "title"))
        self._searches = DatedTable(spark, f"{self.folder}/searches")
        self._votes = DatedTable(spark, f"{self.folder}/votes")
        self._pairs = Table(spark, f"{self.folder}/search_vote_pairs")

    @staticmethod
    def interleave(search_log: DataFrame, vote_feed: DataFrame) -> DataFrame:
        """Union both streams by column name; each row has either a search ID or a vote ID."""
        return search_log.unionByName(vote_feed, allowMissingColumns=True)

    def store(self, batch: DataFrame, label: str) -> None:
        user_events = batch.filter(F.col("user_id").isNotNull())
        searches = logged_searches(user_events, "user_id", "searched_at")
        votes = user_events.filter(~is_late()).drop(
            "search_id", "searched_at", "search_text"
        )
        searches, votes = run_concurrently(
            batch.sparkSession,
            partial(admit, self._searches, searches, "search_id", "searched_at", label),
            partial(admit_votes, self._votes, votes, label, "rated_at"),
        )

        search_days = searches.select(_explode_session_gap_days("searched_at"))
        days_to_scan = checkpoint_with_days(
            search_days.union(
                votes.select(_explode_session_gap_days("rated_at"))
            ).distinct()
        )
        user_hash = F.xxhash64("user_id").alias("hashed")
        candidate_searches = self._searches.on_days(days_to_scan).select(
            "search_id",
            "query",
            "user_id",
            "searched_at",
            F.expr("batch AS search_batch"),
            user_hash,
        )
        candidate_searches = apply_bloom_filter(
            candidate_searches,
            searches.select(user_hash).union(votes.select(user_hash)),
            "hashed",
        )
        candidate_votes = self._votes.on_days(days_to_scan).select(*VOTE_COLUMNS)
        candidate_searches, candidate_votes = prefilter_by_time_bucket(
            candidate_searches.drop("hashed"), candidate_votes
        )
        votes_with_titles = checkpoint(
            skew_join(candidate_votes, self._titles, "movie_id")
        )
        pairs = (
            votes_after_searches(candidate_searches, votes_with_titles)
            .filter((F.col("search_batch") == label) | (F.col("batch") == label))
            .select("search_id", "vote_id", "movie_id", "rating", "seconds_after")
        )
        self._pairs.append(pairs, label)

    def read(self) -> DataFrame:
        return self._pairs.read()


def _explode_session_gap_days(timestamp_col: str) -> Column:
    event_time = F.col(timestamp_col)
    gap = F.lit(SESSION_GAP)
    return F.explode(
        F.sequence(day_of(event_time - gap), day_of(event_time + gap))
    ).alias("day")
