"""Title search using case-insensitive substring matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.text import normalize_text
from filmfold.operators.substrings import containing, containing_tokens
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import measure
from filmfold.scale.ranking import top_per_group

MAX_PREFIX_LENGTH = 8
MAX_COMPLETIONS = 5


def search(catalog: DataFrame, query: str) -> DataFrame:
    """Return the catalog rows whose title contains ``query``."""
    return catalog.filter(F.col("title").contains(normalize_text(F.lit(query))))


def search_first(catalog: DataFrame, query: str) -> DataFrame:
    """Return the match with the lowest movie ID, or an empty DataFrame if nothing matches."""
    return search(catalog, query).orderBy("movie_id").limit(1)


def search_batch(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per request and catalog movie matching the request's ``search_text``."""
    matches = containing(
        catalog, "title", _normalize_queries(requests, "request_id"), "query"
    )
    return matches.select(
        "request_id", "movie_id", "title", "year_raw", "genres", "avg_rating"
    )


def search_batch_first(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the match with the lowest movie ID per request, omitting unmatched requests."""
    matches = search_batch(catalog, requests)
    return top_per_group(matches, ["request_id"], ["movie_id"], 1).drop("rank")


def search_all_words(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return movies whose title contains every word of a request, flagging exact phrase matches."""
    titles = catalog.select("movie_id", "title")
    matches = containing_tokens(
        titles, "title", _normalize_queries(requests, "request_id"), "query"
    )
    is_phrase_match = F.col("title").contains(F.col("query"))
    return matches.select(
        "request_id", "movie_id", "title", is_phrase_match.alias("as_phrase")
    )


def search_summary(
    catalog: DataFrame, searches: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` plus the match count, outcome and first match for each search.

    Queries are deduplicated before matching, so each is looked up only once.
    """
    queries = _normalize_queries(searches, *keep_cols)
    distinct_queries = measure(queries.select("query").distinct())
    match_stats = (
        containing(
            catalog.select("movie_id", "title"), "title", distinct_queries, "query"
        )
        .groupBy("query")
        .agg(F.count("*").alias("n_matches"), F.min("movie_id").alias("first_movie_id"))
    )
    return (
        skew_join(queries, match_stats, "query", "left")
        .fillna(0, ["n_matches"])
        .withColumn(
            "outcome", label_by_match_count(F.col("n_matches"), "none", "one", "many")
        )
        .select(*keep_cols, "n_matches", "outcome", "first_movie_id")
    )


def title_completions(catalog: DataFrame) -> DataFrame:
    """Return the five most-voted movies for each title prefix of one to eight characters."""
    prefix_lengths = F.sequence(
        F.lit(1), F.least(F.length("title"), F.lit(MAX_PREFIX_LENGTH))
    )
    prefixes = (
        catalog.filter(F.col("title") != "")
        .withColumn("length", F.explode(prefix_lengths))
        .select(
            F.left("title", "length").alias("prefix"),
            "movie_id",
            "title",
            "rating_count",
        )
    )
    top_movies = top_per_group(
        prefixes, ["prefix"], [F.desc("rating_count"), "movie_id"], MAX_COMPLETIONS
    )
    prefix_counts = prefixes.groupBy("prefix").agg(F.count("*").alias("n_movies"))
    return top_movies.join(prefix_counts.hint("merge"), "prefix").select(
        "prefix", "rank", "movie_id", "title", "n_movies"
    )


def label_by_match_count(
    n_matches: Column, none_label: str, one_label: str, many_label: str
) -> Column:
    """Map a match count to the label for zero, one or multiple matches."""
    return (
        F.when(n_matches == 0, none_label)
        .when(n_matches == 1, one_label)
        .otherwise(many_label)
    )


def _normalize_queries(searches: DataFrame, *keep_cols: str) -> DataFrame:
    return searches.select(*keep_cols, normalize_text("search_text").alias("query"))
