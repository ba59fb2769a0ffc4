"""Title search queries: single-request search, batch search and search log analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.jobs.answers import replace_results, write_search_report
from filmfold.operators import results, search, search_log
from filmfold.plans import inputs
from filmfold.sources.inputs import read_input
from filmfold.sources.tables import overwrite_table


def search_title(
    spark: SparkSession, data_dir: str, text: str = "night", stored: str | None = None
) -> DataFrame:
    """Return the catalog rows whose title contains ``text``."""
    return search.search(inputs.load_catalog(spark, data_dir, stored), text)


def search_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    text: str = "OLD",
    stored: str | None = None,
) -> DataFrame:
    """Write a labelled report of every movie whose title contains ``text``."""
    catalog = inputs.load_catalog(spark, data_dir, stored)
    return write_search_report(
        catalog, text, inputs.resolve_output_folder(spark, output)
    )


def search_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Write all matching movies for each search request."""
    matches = search.search_batch(
        *_load_catalog_and_input(spark, data_dir, "search_requests", stored)
    )
    return overwrite_table(
        matches, inputs.resolve_output_folder(spark, output), "search_answers"
    )


def search_first_stored(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Overwrite the result table with the first match for each search request."""
    first_matches = search.search_batch_first(
        *_load_catalog_and_input(spark, data_dir, "search_requests", stored)
    )
    results_df = results.movie_results(first_matches, "request_id")
    return replace_results(results_df, inputs.resolve_output_folder(spark, output))


def search_summary(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Count each search request's matches and classify the count as none, one or many."""
    catalog, requests = _load_catalog_and_input(
        spark, data_dir, "search_requests", stored
    )
    return search.search_summary(catalog, requests, "request_id").drop("first_movie_id")


def search_all_words(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Find the titles that contain all the words of each search request, in any order."""
    return search.search_all_words(
        *_load_catalog_and_input(spark, data_dir, "search_requests", stored)
    )


def title_autocomplete(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Write the prefix lookup table for title autocomplete."""
    completions = search.title_completions(
        inputs.load_prepared_catalog(spark, data_dir, stored)
    )
    return overwrite_table(
        completions, inputs.resolve_output_folder(spark, output), "title_completions"
    )


def search_misses(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Return zero-result searches and whether each matches a movie excluded from the catalog."""
    catalog, log = _load_catalog_and_input(spark, data_dir, "search_log", stored)
    return search_log.search_misses(catalog, inputs.movies(spark, data_dir), log)


def search_demand(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Count the logged searches that match each catalog movie."""
    return search_log.search_demand(
        *_load_catalog_and_input(spark, data_dir, "search_log", stored)
    )


def search_did_you_mean(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Suggest a title within edit distance 2 of each zero-result search in the log."""
    return search_log.suggest_corrections(
        *_load_catalog_and_input(spark, data_dir, "search_log", stored)
    )


def _load_catalog_and_input(
    spark: SparkSession, data_dir: str, name: str, stored: str | None
) -> tuple[DataFrame, DataFrame]:
    return inputs.load_prepared_catalog(spark, data_dir, stored), read_input(
        spark, data_dir, name
    )
