"""Records are catalog rows without their id, used to deduplicate movies listed under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions.numbers import truncate_rating
from filmfold.scale.materialize import measure

RECORD_COLUMNS = ("title", "year_raw", "genres", "avg_rating")


def distinct_records(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog into records, each with its smallest movie id and movie count."""
    return (
        catalog.groupBy(*RECORD_COLUMNS)
        .agg(F.min("movie_id").alias("first_movie_id"), F.count("*").alias("n_movies"))
        .select("first_movie_id", *RECORD_COLUMNS, "n_movies")
    )


def common_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct records present in both sets of catalog rows."""
    return left.select(*RECORD_COLUMNS).intersect(right.select(*RECORD_COLUMNS))


def intersect_with_fallback(base: DataFrame, *others: DataFrame) -> DataFrame:
    """Intersect the records of ``base`` with each set in turn, skipping empty intersections."""
    remaining = base.select(*RECORD_COLUMNS).distinct()
    for other in others:
        intersection = measure(
            common_records(remaining, other.select(*RECORD_COLUMNS).distinct())
        )
        if intersection.n_rows > 0:
            remaining = intersection.frame
    return remaining


def mean_whole_rating(records: DataFrame) -> DataFrame:
    """Return the record count and mean truncated rating, which is 0 for empty input."""
    return records.agg(
        F.count("*").alias("n_records"),
        F.coalesce(F.avg(truncate_rating()), F.lit(0.0)).alias("mean_whole_rating"),
    )
