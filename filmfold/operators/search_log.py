"""Search log analysis against the catalog: demand, zero-result queries and spelling corrections.

Queries are deduplicated before they are matched against titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.operators.edit_distance import edit_distance_join
from filmfold.operators.substrings import containing
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint, measure, ensure_parallelism
from filmfold.scale.ranking import top_per_group


def logged_searches(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated, non-empty searches with the lowercased search text as ``query``."""
    non_empty = log.filter(F.col("search_text") != "")
    return non_empty.select(
        "search_id", F.lower("search_text").alias("query"), *extra_cols
    ).distinct()


def search_misses(catalog: DataFrame, movies: DataFrame, log: DataFrame) -> DataFrame:
    """Return zero-result queries and whether each matches a movie excluded from the catalog."""
    queries = measure(
        logged_searches(log, "user_id")
        .groupBy("query")
        .agg(
            F.count("*").alias("n_searches"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    included = catalog.select("title", F.lit(True).alias("in_catalog"))
    excluded = skew_join(movies, catalog.select("movie_id"), "movie_id", "left_anti")
    titles = included.unionByName(
        excluded.select("title", F.lit(False).alias("in_catalog")).distinct()
    )
    matched_queries = (
        containing(
            titles, "title", queries.derive(queries.frame.select("query")), "query"
        )
        .groupBy("query")
        .agg(F.bool_or("in_catalog").alias("in_catalog"))
    )
    cause = F.when(F.col("in_catalog").isNull(), "unknown").when(
        ~F.col("in_catalog"), "excluded"
    )
    return (
        queries.frame.join(matched_queries, "query", "left")
        .select("query", "n_searches", "n_users", cause.alias("cause"))
        .filter(F.col("cause").isNotNull())
    )


def search_demand(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Count the searches for which each movie is a match, an exact match and the only match."""
    queries = (
        logged_searches(log).groupBy("query").agg(F.count("*").alias("n_searches"))
    )
    titles = measure(catalog.groupBy("title").agg(F.count("*").alias("n_movies")))
    matches = checkpoint(
        containing(ensure_parallelism(titles), "title", queries, "query")
    )
    n_searches = F.col("n_searches")
    hits = matches.select(
        "title",
        n_searches.alias("n_found"),
        F.when(F.col("query") == F.col("title"), n_searches).alias("n_exact"),
    )
    sole_hits = (
        matches.groupBy("query", "n_searches")
        .agg(F.sum("n_movies").alias("n_matches"), F.min("title").alias("title"))
        .filter(F.col("n_matches") == 1)
        .select("title", n_searches.alias("n_sole"))
    )
    metric_cols = ["n_found", "n_exact", "n_sole"]
    title_metrics = (
        hits.unionByName(sole_hits, allowMissingColumns=True)
        .groupBy("title")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    demand = skew_join(catalog, titles.derive(title_metrics, growth=2), "title", "left")
    return demand.select("movie_id", *metric_cols).fillna(0, metric_cols)


def suggest_corrections(
    catalog: DataFrame, log: DataFrame, min_length: int = 5, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest full title for each zero-result query, breaking ties by most votes."""
    all_queries = log.select(F.lower("search_text").alias("query"))
    queries = measure(all_queries.filter(F.length("query") >= min_length).distinct())
    titles = catalog.select("title")
    matched_queries = (
        containing(titles, "title", queries, "query").select("query").distinct()
    )
    unmatched_queries = queries.frame.join(matched_queries, "query", "left_anti")

    popularity_order = [F.desc("rating_count"), "movie_id"]
    movies = catalog.select("title", "movie_id", "rating_count")
    top_movie_per_title = top_per_group(movies, ["title"], popularity_order, 1).drop(
        "rank"
    )
    fuzzy_matches = edit_distance_join(
        unmatched_queries, "query", titles, "title", max_edits
    )
    candidates = skew_join(fuzzy_matches, top_movie_per_title, "title")
    suggestions = top_per_group(
        candidates, ["query"], ["distance", *popularity_order], 1
    )
    return suggestions.select("query", "movie_id", "title", "distance")
