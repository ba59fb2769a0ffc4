"""Write the result of a single request as a text report or to the shared results table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.operators import results
from filmfold.operators.predict import SubsetRule, predict_rating
from filmfold.operators.recommend import Preference, recommend
from filmfold.operators.search import search, search_first
from filmfold.scale.materialize import checkpoint, measure
from filmfold.sources.tables import Table

RESULTS_TABLE = "results"


def write_search_report(catalog: DataFrame, query: str, output: str) -> DataFrame:
    """Write a search summary and one report per match as text files, and return the reports.

    If nothing matches, the result is empty and the files contain only the no-match message.
    """
    spark = catalog.sparkSession
    reports = measure(results.movie_reports(search(catalog, query), "movie_id"))
    message = results.search_message(F.lit(reports.n_rows))
    header = spark.range(1, numPartitions=1).select(message.alias("value"))
    body = reports.frame.select(F.concat("report", F.lit("\n")))
    Table(spark, f"{output}/search_report", "text").replace(header.union(body))
    return reports.frame.select("movie_id", message.alias("message"), "report")


def replace_results(df: DataFrame, output: str) -> DataFrame:
    """Overwrite the table ``<output>/results`` with ``df`` and read it back.

    Earlier results written there by this process are deleted once the write completes.
    """
    table = Table(df.sparkSession, f"{output}/{RESULTS_TABLE}")
    table.replace(df)
    table.retire()
    return table.read()


class LatestResultTable:
    """The table ``<output>/results``, which holds only the result of the latest request.

    Each request overwrites the table and reads it back. An empty result leaves an empty table.
    """

    def __init__(self, catalog: DataFrame, output: str) -> None:
        self._catalog = catalog
        self._output = output

    def search(self, query: str) -> DataFrame:
        """Store the first movie whose title contains ``query``."""
        return self._store(results.movie_results(search_first(self._catalog, query)))

    def recommend(self, preference: Preference) -> DataFrame:
        """Store the movie that best matches ``preference``."""
        return self._store(
            results.movie_results(recommend(self._catalog, preference, k=1))
        )

    def predict(
        self, title: str, genres: str, rule: SubsetRule = SubsetRule.BEST_SUBSET
    ) -> DataFrame:
        """Store the unrounded predicted rating for a proposed movie."""
        prediction = predict_rating(self._catalog, title, genres, rule)
        return self._store(results.prediction_results(prediction))

    def read(self) -> DataFrame:
        """Read the most recently stored result."""
        return Table(
            self._catalog.sparkSession, f"{self._output}/{RESULTS_TABLE}"
        ).read()

    def _store(self, df: DataFrame) -> DataFrame:
        # Materialize now, because the next write deletes these files.
        return checkpoint(replace_results(df, self._output))
