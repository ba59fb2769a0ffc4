"""Streaming search, recommendation and prediction jobs that reuse a catalog prepared once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions.times import day_of
from filmfold.jobs.dated_table import DatedTable
from filmfold.jobs.redelivery import unseen
from filmfold.operators.catalog import prepare_catalog
from filmfold.operators.predict import predict_from_records, prepare_records
from filmfold.operators.proposals import from_requests
from filmfold.operators.recommend import (
    ANSWER_COLUMNS,
    validate_requests,
    recommend_batch,
    invalid_forms,
)
from filmfold.operators.search import search_summary
from filmfold.sources.tables import Table
from filmfold.streaming.job import StreamJob


class SearchRequestStream(StreamJob):
    """Deduplicates logged searches and writes the match count and first match for each."""

    name = "search_stream"

    def __init__(self, catalog: DataFrame, output: str) -> None:
        super().__init__(output)
        self._catalog = prepare_catalog(catalog.select("movie_id", "title"))
        self._answers = DatedTable(
            catalog.sparkSession, f"{self.folder}/search_answers"
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        searches = batch_df.select(
            "search_id", "search_text", day_of(F.col("searched_at")).alias("day")
        )
        new_searches = unseen(searches, "search_id", self._answers)
        self._answers.append(
            search_summary(self._catalog, new_searches, "search_id", "day"), label
        )

    def read(self) -> DataFrame:
        return self._answers.read().drop("day")


class RecommendRequestStream(StreamJob):
    """Writes the top movies for each recommendation request and quarantines invalid requests."""

    name = "recommend_stream"

    def __init__(self, catalog: DataFrame, output: str) -> None:
        super().__init__(output)
        self._catalog = prepare_catalog(catalog)
        self._answers = Table(catalog.sparkSession, f"{self.folder}/recommend_answers")
        self.quarantine = Table(
            catalog.sparkSession, f"{self.folder}/recommend_quarantine"
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.append(invalid_forms(batch_df), label)
        recommendations = recommend_batch(self._catalog, validate_requests(batch_df))
        self._answers.append(recommendations.select(*ANSWER_COLUMNS), label)

    def read(self) -> DataFrame:
        return self._answers.read()


class PredictRequestStream(StreamJob):
    """Predicts a rating for each proposed movie, rejecting requests that are too long."""

    name = "predict_stream"

    def __init__(self, catalog: DataFrame, output: str) -> None:
        super().__init__(output)
        self._records = prepare_records(catalog)
        self._answers = Table(catalog.sparkSession, f"{self.folder}/predict_answers")

    def store(self, batch_df: DataFrame, label: str) -> None:
        self._answers.append(
            predict_from_records(self._records, from_requests(batch_df)), label
        )

    def read(self) -> DataFrame:
        return self._answers.read()
