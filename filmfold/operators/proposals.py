"""Preparation of proposed movies and matching against the catalog, ahead of rating prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.numbers import truncate_rating
from filmfold.functions.text import contains_all, normalize_text, has_all_characters
from filmfold.operators import subsets
from filmfold.operators.characters import containing_characters
from filmfold.operators.records import (
    RECORD_COLUMNS,
    distinct_records,
    intersect_with_fallback,
)
from filmfold.operators.subsets import CHARS, TITLE_COLUMN, WORDS
from filmfold.operators.substrings import containing_tokens
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import measure

GENRES_COLUMN = "proposed_genres"


def from_requests(requests: DataFrame) -> DataFrame:
    """Build proposals from prediction requests, whose genres are space-separated."""
    title = normalize_text("title").alias(TITLE_COLUMN)
    genres = normalize_text("genres").alias(GENRES_COLUMN)
    return requests.select("request_id", title, genres)


def from_movies(movies: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert listed movies to proposals, retaining ``passthrough_cols``."""
    genres = F.replace("genres", F.lit("|"), F.lit(" "))
    return movies.select(
        *passthrough_cols,
        F.col("title").alias(TITLE_COLUMN),
        genres.alias(GENRES_COLUMN),
    )


def subset_support(catalog: DataFrame, proposals: DataFrame) -> DataFrame:
    """Count the movies that match each subset of a proposal's title tokens, per match mode."""
    subset_queries = subsets.explode_match_modes(subsets.token_subsets(proposals))
    support_counts = subsets.with_support(with_unit_weight(catalog), subset_queries)

    def aggregate_support(mode: str) -> Column:
        return F.max(F.when(F.col("mode") == mode, F.col("support"))).alias(
            f"{mode}_support"
        )

    per_subset = support_counts.groupBy("request_id", "mask", "size", "phrase")
    return per_subset.agg(aggregate_support(CHARS), aggregate_support(WORDS))


def best_subsets(catalog: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the token subset that the predictor selects for each proposal and match mode."""
    best_per_title = subsets.best_subsets(with_unit_weight(catalog), proposals)
    best_per_proposal = skew_join(proposals, best_per_title, TITLE_COLUMN)
    return best_per_proposal.select(
        "request_id", "mode", "size", "mask", "phrase", "support"
    )


def match_counts(catalog: DataFrame, proposals: DataFrame) -> DataFrame:
    """Count the movies that match each proposal by characters, words, genres, and all three."""
    sized_proposals = measure(proposals)
    movies = catalog.select("title", "genres")
    by_chars = containing_characters(
        movies, "title", sized_proposals.frame, TITLE_COLUMN
    ).groupBy("request_id")
    by_words = containing_tokens(
        movies, "title", sized_proposals, TITLE_COLUMN
    ).groupBy("request_id")
    genre_counts = movies.groupBy("genres").count()
    by_genres = containing_tokens(
        genre_counts, "genres", sized_proposals, GENRES_COLUMN
    ).groupBy("request_id")
    matches_chars_and_genres = has_all_characters(
        "title", TITLE_COLUMN
    ) & _has_all_tokens("genres", GENRES_COLUMN)

    result = sized_proposals.frame.select("request_id")
    for counts in (
        by_chars.agg(F.count("*").alias("n_chars")),
        by_words.agg(
            F.count("*").alias("n_words"),
            F.count_if(matches_chars_and_genres).alias("n_all"),
        ),
        by_genres.agg(F.sum("count").alias("n_genres")),
    ):
        result = result.join(counts, "request_id", "left")
    return result.fillna(0).select(
        "request_id", "n_chars", "n_words", "n_genres", "n_all"
    )


def find_full_matches(catalog: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the distinct records that contain all of a proposal's title words and genres."""
    return (
        containing_tokens(
            catalog.select("movie_id", *RECORD_COLUMNS),
            "title",
            proposals,
            TITLE_COLUMN,
        )
        .filter(_has_all_tokens("genres", GENRES_COLUMN))
        .groupBy("request_id", *RECORD_COLUMNS)
        .agg(F.min("movie_id").alias("first_movie_id"))
        .select("request_id", "first_movie_id", *RECORD_COLUMNS)
    )


def closest_records(catalog: DataFrame, title: str, genres: str) -> DataFrame:
    """Find the records with all characters of ``title``, narrowed by its words and then ``genres``.

    Unlike a prediction, this matches the whole title rather than its best subset.
    """
    with_proposal = catalog.withColumns(
        {
            TITLE_COLUMN: normalize_text(F.lit(title)),
            GENRES_COLUMN: normalize_text(F.lit(genres)),
        }
    )
    return intersect_with_fallback(
        with_proposal.filter(has_all_characters("title", TITLE_COLUMN)),
        with_proposal.filter(_has_all_tokens("title", TITLE_COLUMN)),
        with_proposal.filter(_has_all_tokens("genres", GENRES_COLUMN)),
    )


def genre_baseline(catalog: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the mean truncated rating of records with all of a proposal's genres, or 0 if none."""
    genre_stats = (
        distinct_records(catalog)
        .groupBy("genres")
        .agg(
            F.count("*").alias("n_records"),
            F.sum(truncate_rating()).alias("rating_sum"),
        )
    )
    baselines = (
        containing_tokens(
            genre_stats,
            "genres",
            proposals.select("request_id", GENRES_COLUMN),
            GENRES_COLUMN,
        )
        .groupBy("request_id")
        .agg(
            F.sum("n_records").alias("n_records"),
            (F.sum("rating_sum") / F.sum("n_records")).alias("baseline_rating"),
        )
    )
    return (
        proposals.select("request_id").join(baselines, "request_id", "left").fillna(0)
    )


def with_unit_weight(catalog: DataFrame) -> DataFrame:
    """Add a weight of 1 for support counting, where a row may otherwise represent several movies."""
    return catalog.withColumn("n_movies", F.lit(1))


def _has_all_tokens(text_col: str, phrase_col: str) -> Column:
    return contains_all(text_col, f"split({phrase_col}, ' ')")
