"""User-facing output formatting: messages, labelled reports and four-column result rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.numbers import shortest_text
from filmfold.operators.search import label_by_match_count

# Messages for searches with zero, one or multiple matches, and the prediction message prefix.
NO_MATCH_MESSAGE = "No Movies Found with That Name!"
ONE_MATCH_MESSAGE = "Movie Found!"
MANY_MATCHES_MESSAGE = "Multiple Movies Found"
PREDICTION_PREFIX = "The Predicted Rating Is: "

# Maps each result column to its report label.
LABELS = {
    "title": "Title: ",
    "year": "Year: ",
    "genre": "Genre(s): ",
    "rating": "Rating (1-10): ",
}


def search_message(n_matches: Column) -> Column:
    """Return the search message for the given match count."""
    return label_by_match_count(
        n_matches, NO_MATCH_MESSAGE, ONE_MATCH_MESSAGE, MANY_MATCHES_MESSAGE
    )


def prediction_message() -> Column:
    """Return the prediction message, or null for a rejected proposal."""
    return F.concat(F.lit(PREDICTION_PREFIX), "formatted")


def movie_results(movies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Format catalog rows as result rows, preceded by ``passthrough_cols``."""
    values = (
        F.col("title"),
        F.col("year_raw"),
        F.col("genres"),
        shortest_text("avg_rating"),
    )
    result_cols = (
        value.alias(name) for name, value in zip(LABELS, values, strict=True)
    )
    return movies.select(*passthrough_cols, *result_cols)


def prediction_results(predictions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Format non-null predictions as result rows, with the unrounded rating in all four columns."""
    valid_predictions = predictions.filter(F.col("predicted_rating").isNotNull())
    return valid_predictions.select(
        *passthrough_cols,
        *(shortest_text("predicted_rating").alias(name) for name in LABELS),
    )


def movie_reports(movies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Format each movie as a ``report`` of four labelled lines, preceded by ``passthrough_cols``."""
    lines = (F.concat(F.lit(label), name) for name, label in LABELS.items())
    return movie_results(movies, *passthrough_cols).select(
        *passthrough_cols, F.concat_ws("\n", *lines).alias("report")
    )
