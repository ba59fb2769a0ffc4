"""Validation and parsing of the two ``::``-separated line formats.

A movie line is ``id::Title (year)::Genre|Genre`` and a rating line is ``user::id::vote::time``.
Extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.numbers import parse_integer, parse_truncated
from filmfold.scale.materialize import evaluate_once

SEPARATOR = "::"
MOVIES, RATINGS = "movies", "ratings"
UNIX_TIME_PATTERN = r"\A[0-9]{1,10}\z"

MOVIE_COLUMNS = ("movie_id", "title", "year_raw", "year", "genres")
RATING_COLUMNS = ("user_id", "movie_id", "rating", "unix_time")


def validate_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse every movie line, adding a rejection ``reason`` that is null for valid lines.

    The year is read from the first parenthesis, so "Echo (Redux) (2003)" has the title "echo",
    the raw year "Redux)" and a null year.
    """
    raw_title = F.get("fields", 1)
    in_parenthesis = F.substring_index(F.substring_index(raw_title, "(", 2), "(", -1)
    format_error = F.when(~raw_title.contains("("), "no_parenthesis")
    return (
        lines.withColumn("fields", evaluate_once(F.split("raw_line", SEPARATOR, 4)))
        .withColumn("year_raw", F.left(in_parenthesis, F.length(in_parenthesis) - 1))
        .select(
            *lines.columns,
            F.get("fields", 0).alias("movie_id"),
            F.lower(F.substring_index(raw_title, " (", 1)).alias("title"),
            "year_raw",
            parse_truncated(F.col("year_raw")).alias("year"),
            F.lower(F.get("fields", 2)).alias("genres"),
            _rejection_reason(format_error).alias("reason"),
        )
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse every rating line, adding a rejection ``reason`` that is null for valid lines.

    A vote may be any 32-bit integer. An unparseable timestamp becomes null and the line stays valid.
    """
    # Lines never contain a line feed, and splitting on a single character avoids a regex.
    fields = F.split(F.replace("raw_line", F.lit(SEPARATOR), F.lit("\n")), "\n", 5)
    raw_time = F.get("fields", 3)
    return (
        lines.withColumn("fields", evaluate_once(fields))
        .withColumn("rating", evaluate_once(parse_integer(F.get("fields", 2))))
        .select(
            *lines.columns,
            F.get("fields", 0).alias("user_id"),
            F.get("fields", 1).alias("movie_id"),
            "rating",
            F.when(raw_time.rlike(UNIX_TIME_PATTERN), raw_time.try_cast("long")).alias(
                "unix_time"
            ),
            _rejection_reason(F.when(F.col("rating").isNull(), "bad_vote")).alias(
                "reason"
            ),
        )
    )


def parse_movies(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return one listing per valid line. If ``strict``, a malformed line fails the query."""
    return _filter_well_formed(validate_movie_lines(lines), strict).select(
        *MOVIE_COLUMNS
    )


def parse_ratings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return one vote per valid line. If ``strict``, a malformed line fails the query."""
    return _filter_well_formed(validate_rating_lines(lines), strict).select(
        *RATING_COLUMNS
    )


def malformed_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct malformed movie lines with their rejection reason and count."""
    return _summarize_malformed(validate_movie_lines(lines), MOVIES)


def malformed_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct malformed rating lines with their rejection reason and count."""
    return _summarize_malformed(validate_rating_lines(lines), RATINGS)


def _summarize_malformed(validated: DataFrame, source: str) -> DataFrame:
    return (
        validated.filter(F.col("reason").isNotNull())
        .groupBy(F.lit(source).alias("source"), "raw_line", "reason")
        .agg(F.count("*").alias("n_lines"))
    )


def _rejection_reason(format_error: Column) -> Column:
    return (
        F.when(F.col("raw_line").isNull() | (F.col("raw_line") == ""), "blank")
        .when(F.size("fields") < 3, "too_few_fields")
        .otherwise(format_error)
    )


def _filter_well_formed(validated: DataFrame, strict: bool) -> DataFrame:
    is_valid = F.col("reason").isNull()
    if strict:
        # Assert inside the filter so that column pruning cannot remove the check.
        message = F.format_string("Malformed line (%s): %s", "reason", "raw_line")
        is_valid = F.assert_true(is_valid, message).isNull()
    return validated.filter(is_valid)
