"""Recommendation queries: single-request, batch, item-to-item and per-user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.jobs.answers import replace_results
from filmfold.jobs.reports import report
from filmfold.operators import personal, recommend, results
from filmfold.operators.recommend import Preference
from filmfold.plans import inputs
from filmfold.sources.inputs import read_input
from filmfold.sources.tables import overwrite_table


def recommend_top_k(
    spark: SparkSession,
    data_dir: str,
    year: float = 2000,
    rating: float = 7,
    genre: str = "music",
    words: str = "red gear",
    k: int = 10,
    stored: str | None = None,
) -> DataFrame:
    """Recommend the top ``k`` movies for the given year, rating, genre and keywords."""
    preference = Preference(year, rating, genre, words)
    top_movies = recommend.recommend(
        inputs.load_catalog(spark, data_dir, stored), preference, k
    )
    return top_movies.select(
        "rank", "movie_id", "title", "year", "genres", "avg_rating", "score"
    )


def recommend_full_ranking(
    spark: SparkSession,
    data_dir: str,
    year: float = 2000,
    rating: float = 8,
    genre: str = "action",
    words: str = "old night",
    stored: str | None = None,
) -> DataFrame:
    """Rank the full catalog for one preference, including the components of each score."""
    preference = Preference(year, rating, genre, words)
    return recommend.rank_catalog(
        inputs.load_catalog(spark, data_dir, stored), preference
    ).select(
        "movie_id",
        "year_term",
        "rating_term",
        "genre_term",
        "keyword_term",
        "score",
        "rank",
    )


def recommend_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw recommendation forms into typed requests and report any validation errors."""
    return recommend.validate_requests(_load_forms(spark, data_dir))


def recommend_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Write the top movies for each recommendation request and quarantine invalid forms."""
    output = inputs.resolve_output_folder(spark, output)
    overwrite_table(
        recommend.invalid_forms(_load_forms(spark, data_dir)),
        output,
        "recommend_quarantine",
    )
    catalog = inputs.load_prepared_catalog(spark, data_dir, stored)
    recommendations = recommend.recommend_batch(
        catalog, recommend_request_check(spark, data_dir)
    )
    return overwrite_table(
        recommendations.select(*recommend.ANSWER_COLUMNS), output, "recommend_answers"
    )


def recommend_batch_last_word(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Recommend using only each request's last keyword, and compare with the default rule."""
    catalog = inputs.load_prepared_catalog(spark, data_dir, stored)
    return recommend.compare_word_rules(
        catalog, recommend_request_check(spark, data_dir)
    )


def recommend_best_stored(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Overwrite the result table with the top-ranked movie for each recommendation request."""
    catalog = inputs.load_prepared_catalog(spark, data_dir, stored)
    top_movies = recommend.recommend_best(catalog, _load_forms(spark, data_dir))
    results_df = results.movie_results(top_movies, "request_id")
    return replace_results(results_df, inputs.resolve_output_folder(spark, output))


def more_like_this(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Write five similar movies for every catalog movie, ranked by recommendation score."""
    similar_movies = personal.more_like_this(
        inputs.load_prepared_catalog(spark, data_dir, stored)
    )
    return overwrite_table(
        similar_movies, inputs.resolve_output_folder(spark, output), "similar_movies"
    )


def user_taste_profiles(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Infer each user's preferred year, rating and genre from their likes."""
    catalog = inputs.load_catalog(spark, data_dir, stored)
    return personal.taste_profiles(catalog, inputs.current_votes(spark, data_dir))


def recommend_for_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Write ten personalized recommendations per user, excluding movies they have voted on."""
    catalog = inputs.load_prepared_catalog(spark, data_dir, stored)
    recommendations = personal.recommend_for_users(
        catalog, inputs.current_votes(spark, data_dir)
    )
    return overwrite_table(
        recommendations,
        inputs.resolve_output_folder(spark, output),
        "user_recommendations",
    )


def recommend_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: str = "2024-07-01",
    stored: str | None = None,
) -> DataFrame:
    """Backtest user recommendations and a popularity baseline against likes after ``cut_off``."""
    output = inputs.resolve_output_folder(spark, output)
    catalog = inputs.load_prepared_catalog(spark, data_dir, stored)
    scores = personal.backtest(catalog, inputs.load_vote_feed(spark, data_dir), cut_off)
    scores = overwrite_table(scores, output, "recommend_backtest")
    report(personal.backtest_summary(scores), output, "recommend_backtest_report")
    return scores


def _load_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "recommend_requests")
