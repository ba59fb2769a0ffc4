"""Streaming job that updates the catalog's mean ratings as rating files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from filmfold.jobs.live_catalog import LiveCatalog
from filmfold.operators import parsing
from filmfold.operators.catalog import aggregate_rating_lines
from filmfold.sources.tables import Table
from filmfold.streaming.job import StreamJob


class CatalogStream(StreamJob):
    """Merges batches of rating lines into the catalog, without dropping late or duplicate lines."""

    name = "catalog_stream"

    def __init__(self, movie_lines: DataFrame, output: str) -> None:
        super().__init__(output)
        spark = movie_lines.sparkSession
        self._catalog = LiveCatalog(spark, output, state=self.name)
        self._catalog.load(parsing.parse_movies(movie_lines))
        self.quarantine = Table(spark, f"{self.folder}/quarantine")
        self.quarantine.append(parsing.malformed_movie_lines(movie_lines), "movies")

    def store(self, batch_df: DataFrame, label: str) -> None:
        totals, malformed = aggregate_rating_lines(batch_df)
        self.quarantine.append(malformed, label)
        self._catalog.merge_totals(totals, label)

    def read(self) -> DataFrame:
        return self._catalog.read()
