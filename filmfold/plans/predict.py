"""Prediction queries for proposed and unrated movies, with supporting diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.jobs.answers import replace_results
from filmfold.jobs.reports import report
from filmfold.operators import predict, proposals, records, results
from filmfold.operators.catalog import unique_movies
from filmfold.operators.predict import SubsetRule
from filmfold.plans import inputs
from filmfold.sources.inputs import read_input
from filmfold.sources.tables import overwrite_table


def predict_rating(
    spark: SparkSession,
    data_dir: str,
    title: str = "last night train",
    genres: str = "drama",
    stored: str | None = None,
) -> DataFrame:
    """Predict the rating of one proposed movie from similar movies."""
    return predict.predict_rating(
        inputs.load_prepared_catalog(spark, data_dir, stored), title, genres
    )


def predict_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Write a predicted rating for every prediction request."""
    predictions = predict.predict_batch(
        *_load_catalog_and_proposals(spark, data_dir, stored)
    )
    return overwrite_table(
        predictions, inputs.resolve_output_folder(spark, output), "predict_answers"
    )


def predict_batch_all_or_first(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Predict a rating for each request by matching its full title or only the first token."""
    catalog, proposed_movies = _load_catalog_and_proposals(spark, data_dir, stored)
    return predict.predict_batch(catalog, proposed_movies, SubsetRule.ALL_OR_FIRST)


def predict_stored(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Overwrite the result table with the unrounded prediction for each request."""
    predictions = predict.predict_batch(
        *_load_catalog_and_proposals(spark, data_dir, stored)
    )
    results_df = results.prediction_results(predictions, "request_id")
    return replace_results(results_df, inputs.resolve_output_folder(spark, output))


def predict_evidence(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Return the records used to compute each request's prediction."""
    return predict.predict_evidence(
        *_load_catalog_and_proposals(spark, data_dir, stored)
    )


def predict_popularity(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Predict the vote count of each proposed movie."""
    return predict.predict_popularity(
        *_load_prepared_catalog_and_proposals(spark, data_dir, stored)
    )


def predict_unrated_movies(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Predict a provisional rating for every uniquely listed movie with no votes."""
    listings = unique_movies(inputs.movies(spark, data_dir))
    return predict.predict_unrated(
        inputs.load_prepared_catalog(spark, data_dir, stored), listings
    )


def predict_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_new_year: int = 2022,
    stored: str | None = None,
) -> DataFrame:
    """Backtest the predictor on recent releases and report its mean error per prediction basis."""
    output = inputs.resolve_output_folder(spark, output)
    errors = predict.backtest(
        inputs.load_prepared_catalog(spark, data_dir, stored), first_new_year
    )
    errors = overwrite_table(errors, output, "backtest")
    report(predict.backtest_summary(errors), output, "backtest_report")
    return errors


def subset_support(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Count the movies that match each subset of a proposed title's tokens, in both match modes."""
    return proposals.subset_support(
        *_load_prepared_catalog_and_proposals(spark, data_dir, stored)
    )


def best_subsets(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Return the title token subset the predictor selects per proposal, in both match modes."""
    return proposals.best_subsets(
        *_load_prepared_catalog_and_proposals(spark, data_dir, stored)
    )


def match_counts(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Count the movies that match each proposal on characters, words, genres, or all three."""
    return proposals.match_counts(
        *_load_prepared_catalog_and_proposals(spark, data_dir, stored)
    )


def intersect_matches(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Return the records that match all title words and all genres of each proposal."""
    return proposals.find_full_matches(
        *_load_prepared_catalog_and_proposals(spark, data_dir, stored)
    )


def narrow_with_fallback(
    spark: SparkSession,
    data_dir: str,
    title: str = "old night",
    genres: str = "drama",
    stored: str | None = None,
) -> DataFrame:
    """Return the closest matches for one full title by characters, then words, then genres."""
    catalog = inputs.load_prepared_catalog(spark, data_dir, stored)
    return proposals.closest_records(catalog, title, genres)


def mean_truncated_rating(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Compute the global fallback prediction: the mean truncated rating of all distinct records."""
    catalog = inputs.load_catalog(spark, data_dir, stored)
    return records.mean_whole_rating(records.distinct_records(catalog))


def genre_baseline_rating(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Predict each proposal's rating from genres only, as a baseline for title-based prediction."""
    return proposals.genre_baseline(
        *_load_catalog_and_proposals(spark, data_dir, stored)
    )


def _load_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return proposals.from_requests(read_input(spark, data_dir, "predict_requests"))


def _load_catalog_and_proposals(
    spark: SparkSession, data_dir: str, stored: str | None
) -> tuple[DataFrame, DataFrame]:
    return inputs.load_catalog(spark, data_dir, stored), _load_proposals(
        spark, data_dir
    )


def _load_prepared_catalog_and_proposals(
    spark: SparkSession, data_dir: str, stored: str | None
) -> tuple[DataFrame, DataFrame]:
    return inputs.load_prepared_catalog(spark, data_dir, stored), _load_proposals(
        spark, data_dir
    )
