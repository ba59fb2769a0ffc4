"""Ingest raw movie and rating files into typed tables, the catalog and quarantine tables.

Each job overwrites its tables under ``output``. Malformed lines go to a quarantine table. With
``strict`` they also fail the job, after the quarantine is written and before any other write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.operators import parsing
from filmfold.operators.catalog import (
    CATALOG_COLUMNS,
    join_totals,
    aggregate_rating_lines,
    unique_movies,
)
from filmfold.sources.inputs import read_lines
from filmfold.sources.tables import KeyedTable, overwrite_table

CATALOG_TABLE = "catalog"


class MalformedLinesError(ValueError):
    """Raised when a strict load encounters lines that cannot be parsed."""


def read_movies(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read and parse movie files into listings."""
    return parsing.parse_movies(read_lines(spark, path), strict)


def read_ratings(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read and parse rating files into votes."""
    return parsing.parse_ratings(read_lines(spark, path), strict)


def catalog_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the catalog table under ``output``, shared by full builds and incremental merges."""
    return KeyedTable(spark, f"{output}/{CATALOG_TABLE}", ["movie_id"])


def read_active_movies(table: KeyedTable, *extra_cols: str) -> DataFrame:
    """Read a catalog table, excluding tombstones for deleted movies."""
    return (
        table.read()
        .filter("rating_count IS NOT NULL")
        .select(*CATALOG_COLUMNS, *extra_cols)
    )


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    """Read the catalog under ``output``, including all merged votes and edits."""
    return read_active_movies(catalog_table(spark, output))


def store_movies(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load movie files into the typed table ``movies``."""
    malformed = parsing.malformed_movie_lines(read_lines(spark, path))
    _quarantine(malformed, output, "movies_quarantine", strict)
    return overwrite_table(read_movies(spark, path), output, "movies")


def store_ratings(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> DataFrame:
    """Load rating files into the typed table ``ratings``."""
    malformed = parsing.malformed_rating_lines(read_lines(spark, path))
    _quarantine(malformed, output, "ratings_quarantine", strict)
    return overwrite_table(read_ratings(spark, path), output, "ratings")


def store_catalog(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Build the table ``catalog`` from movie and rating files, scanning the ratings only once."""
    totals, bad_ratings = aggregate_rating_lines(read_lines(spark, ratings_path))
    bad_movies = parsing.malformed_movie_lines(read_lines(spark, movies_path))
    _quarantine(bad_movies.unionByName(bad_ratings), output, "quarantine", strict)
    listings = unique_movies(read_movies(spark, movies_path))
    return overwrite_table(join_totals(listings, totals), output, CATALOG_TABLE)


def validate_lines(
    movie_lines: DataFrame, rating_lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Quarantine and return the malformed lines of both inputs, without loading the valid ones."""
    bad_movies = parsing.malformed_movie_lines(movie_lines)
    bad_ratings = parsing.malformed_rating_lines(rating_lines)
    return _quarantine(
        bad_movies.unionByName(bad_ratings), output, "quarantine", strict
    )


def _quarantine(
    bad_lines: DataFrame, output: str, name: str, strict: bool
) -> DataFrame:
    quarantined = overwrite_table(bad_lines, output, name)
    if strict and (example := quarantined.first()):
        raise MalformedLinesError(
            f"Malformed lines such as {example.raw_line!r} ({example.reason}); see {output}/{name}."
        )
    return quarantined
