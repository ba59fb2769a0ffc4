"""Application entry point: prepare the catalog once, then process all pending requests.

Each request type has a table of full answers and a table of receipts. A request is pending until
it has a receipt, which is written after its answers. A rerun therefore resumes an interrupted run
and processes only new or unfinished requests. If the catalog or the rules have changed, all
requests are reprocessed and the earlier answers are overwritten.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.functions.scoring import KeywordRule
from filmfold.jobs.ingest import catalog_table, read_active_movies, store_catalog
from filmfold.operators import predict, proposals, recommend, results, search
from filmfold.operators.catalog import prepare_catalog
from filmfold.operators.predict import SubsetRule
from filmfold.scale.overlap import run_concurrently
from filmfold.sources.inputs import read_input
from filmfold.sources.tables import Table


@dataclass(frozen=True)
class ServingRules:
    """Rules for keyword scoring in recommendations and token selection in predictions."""

    words: KeywordRule = KeywordRule.EVERY_WORD
    subsets: SubsetRule = SubsetRule.BEST_SUBSET


@dataclass(frozen=True)
class _RequestHandler:
    """The functions that answer one request type and summarize its answers.

    ``sum_up`` returns ``n_results`` (null for a rejected request), ``answer``, ``movie_id`` and
    ``rating`` for every request.
    """

    name: str
    answer: Callable[[DataFrame], DataFrame]
    sum_up: Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class _VersionedResultTable:
    """A table of per-request results, valid for one catalog and rules version (``edition``)."""

    table: Table
    edition: str

    def is_current(self) -> bool:
        return self.table.origin() == self.edition

    def lacking(self, requests: DataFrame) -> DataFrame:
        if not self.is_current():
            return requests
        processed_ids = self.table.read().select("request_id").distinct()
        return requests.join(processed_ids, "request_id", "left_anti")

    def add(self, df: DataFrame) -> DataFrame:
        if self.is_current():
            self.table.append(df, f"run-{self.table.next_number()}")
            return self.table.read()
        return self.table.replace(df, self.edition)


def serve(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    requests_dir: str,
    output: str,
    rules: ServingRules = ServingRules(),
) -> DataFrame:
    """Build the catalog if it is missing from ``output``, then use it to answer the requests."""
    if not catalog_table(spark, output).exists():
        store_catalog(spark, movies_path, ratings_path, output)
    return answer_requests(spark, output, requests_dir, output, rules)


def answer_requests(
    spark: SparkSession,
    catalog_dir: str,
    requests_dir: str,
    output: str,
    rules: ServingRules = ServingRules(),
) -> DataFrame:
    """Process the three request tables against the current catalog in ``catalog_dir``.

    Returns one receipt per request, containing either the first search match or top recommendation
    with its mean rating, or the predicted rating.
    """
    table = catalog_table(spark, catalog_dir)
    version = f"catalog-{table.version()}_{rules.words.value}_{rules.subsets.value}"
    catalog = prepare_catalog(read_active_movies(table))

    def recommend_movies(forms: DataFrame) -> DataFrame:
        return recommend.recommend_batch(
            catalog, recommend.validate_requests(forms), rules.words
        )

    def predict_ratings(forms: DataFrame) -> DataFrame:
        return predict.predict_batch(
            catalog, proposals.from_requests(forms), rules.subsets
        )

    def run_handler(handler: _RequestHandler) -> DataFrame:
        answers, receipts = (
            _VersionedResultTable(
                Table(spark, f"{output}/{handler.name}_{suffix}"), version
            )
            for suffix in ("answers", "receipts")
        )
        requests = read_input(spark, requests_dir, f"{handler.name}_requests")
        return _serve_pending_requests(
            handler, receipts.lacking(requests), answers, receipts
        )

    handlers = (
        _RequestHandler(
            "search", partial(search.search_batch, catalog), _summarize_searches
        ),
        _RequestHandler("recommend", recommend_movies, _summarize_recommendations),
        _RequestHandler("predict", predict_ratings, _summarize_predictions),
    )
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(run_handler, h) for h in handlers)),
    )


def _serve_pending_requests(
    handler: _RequestHandler,
    pending: DataFrame,
    answers: _VersionedResultTable,
    receipts: _VersionedResultTable,
) -> DataFrame:
    if receipts.is_current() and pending.isEmpty():
        return receipts.table.read()
    summaries = handler.sum_up(
        pending, answers.add(handler.answer(answers.lacking(pending)))
    )
    n_results = F.col("n_results")
    status = (
        F.when(n_results > 0, "answered")
        .when(n_results == 0, "empty")
        .otherwise("rejected")
    )
    new_receipts = summaries.withColumns(
        {"kind": F.lit(handler.name), "status": status}
    )
    return receipts.add(
        new_receipts.select(
            "kind", "request_id", "status", "n_results", "answer", "movie_id", "rating"
        )
    )


def _summarize_searches(requests: DataFrame, answers: DataFrame) -> DataFrame:
    stats = answers.groupBy("request_id").agg(
        F.count("*").alias("n_results"),
        F.min("movie_id").alias("movie_id"),
        F.min_by("avg_rating", "movie_id").alias("rating"),
    )
    summaries = requests.join(stats, "request_id", "left").fillna(0, ["n_results"])
    return summaries.withColumn("answer", results.search_message(F.col("n_results")))


def _summarize_recommendations(forms: DataFrame, answers: DataFrame) -> DataFrame:
    def get_top_ranked(column: str) -> Column:
        return F.max(F.when(F.col("rank") == 1, F.col(column)))

    stats = answers.groupBy("request_id").agg(
        F.count("*").alias("n"),
        get_top_ranked("title").alias("answer"),
        get_top_ranked("movie_id").alias("movie_id"),
        get_top_ranked("avg_rating").alias("rating"),
    )
    n_results = F.when(F.col("problem").isNull(), F.coalesce("n", F.lit(0)))
    validated = recommend.validate_requests(forms).select("request_id", "problem")
    return validated.join(stats, "request_id", "left").withColumn(
        "n_results", n_results
    )


def _summarize_predictions(forms: DataFrame, answers: DataFrame) -> DataFrame:
    summary_cols = {
        "n_results": F.col("n_records"),
        "answer": results.prediction_message(),
        "movie_id": F.lit(None).cast("string"),
        "rating": F.col("predicted_rating"),
    }
    return answers.join(forms, "request_id", "left_semi").withColumns(summary_cols)
