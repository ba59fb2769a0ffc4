"""Streaming jobs over the vote feed: vote ingestion, daily aggregates and latest votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.functions.times import day_of
from filmfold.jobs.dated_table import DatedTable
from filmfold.jobs.redelivery import admit_votes, unseen
from filmfold.operators.catalog import listings_per_id
from filmfold.operators.votes import is_late, latest_votes, with_status
from filmfold.scale.materialize import checkpoint, measure
from filmfold.sources.tables import KeyedTable
from filmfold.streaming.job import StreamJob


class VoteIngestionStream(StreamJob):
    """Stores each vote exactly once, either accepted or quarantined with the reason in ``status``."""

    name = "vote_intake"

    def __init__(self, movies: DataFrame, output: str) -> None:
        super().__init__(output)
        self._listed_ids = measure(listings_per_id(movies.select("movie_id")))
        self.accepted = DatedTable(movies.sparkSession, f"{self.folder}/accepted_votes")
        self.quarantine = DatedTable(
            movies.sparkSession, f"{self.folder}/votes_quarantine"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        votes_with_day = batch.withColumn("day", day_of(F.col("received_at")))
        new_votes = unseen(votes_with_day, "vote_id", self.accepted, self.quarantine)
        votes_with_status = checkpoint(with_status(new_votes, self._listed_ids))
        is_accepted = F.col("status") == "accepted"
        self.accepted.append(votes_with_status.filter(is_accepted), label)
        self.quarantine.append(votes_with_status.filter(~is_accepted), label)

    def read(self) -> DataFrame:
        votes = self.accepted.read().unionByName(self.quarantine.read())
        return votes.select(
            "vote_id", "user_id", "movie_id", "rating", "status", "late"
        )


class DailyRatingsStream(StreamJob):
    """Maintains the vote count and average rating per movie and event date.

    Late votes are counted separately. Lateness depends on a vote's event time and arrival time,
    not on its batch.
    """

    name = "daily_ratings"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(output)
        self._votes = DatedTable(spark, f"{self.folder}/votes")
        self._days = KeyedTable(
            spark, f"{self.folder}/days", ["movie_id", "day"], _merge_daily_aggregates
        )

    def store(self, batch: DataFrame, label: str) -> None:
        vote_metrics = admit_votes(self._votes, batch, label).withColumns(
            {
                "day": day_of(F.col("rated_at")),
                "n_votes": (~is_late()).cast("int"),
                "rating_sum": F.when(~is_late(), F.col("rating")),
                "n_late": is_late().cast("int"),
            }
        )
        self._days.upsert(_merge_daily_aggregates(vote_metrics), label)

    def read(self) -> DataFrame:
        avg_rating = F.try_divide("rating_sum", "n_votes").alias("avg_rating")
        return self._days.read().select(
            "movie_id", "day", "n_votes", avg_rating, "n_late"
        )


class LatestVotesStream(StreamJob):
    """Maintains the latest vote per user and movie. An older vote never overwrites a newer one."""

    name = "latest_votes"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(output)
        self._votes = DatedTable(spark, f"{self.folder}/votes")
        key_columns = ["user_id", "movie_id"]
        self._current = KeyedTable(
            spark,
            f"{self.folder}/current_votes",
            key_columns,
            _get_latest_votes_with_count,
        )

    def store(self, batch: DataFrame, label: str) -> None:
        new_votes = admit_votes(self._votes, batch, label).withColumn(
            "n_votes", F.lit(1)
        )
        self._current.upsert(_get_latest_votes_with_count(new_votes), label)

    def read(self) -> DataFrame:
        return self._current.read().drop("rated_at")


def _merge_daily_aggregates(figures: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_votes", "rating_sum", "n_late")
    )
    return figures.groupBy("movie_id", "day").agg(*sum_exprs)


def _get_latest_votes_with_count(votes: DataFrame) -> DataFrame:
    return latest_votes(votes, F.sum("n_votes").alias("n_votes"))
