"""Queries that serve search, recommendation and prediction requests from one catalog."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.functions.scoring import KeywordRule
from filmfold.jobs.answers import LatestResultTable
from filmfold.jobs.ingest import catalog_table
from filmfold.jobs.serve import ServingRules, answer_requests
from filmfold.operators.predict import SubsetRule
from filmfold.operators.recommend import Preference
from filmfold.plans import inputs
from filmfold.plans.catalog import (
    catalog_apply_edits,
    catalog_build,
    catalog_merge_votes,
)
from filmfold.scale.overlap import run_concurrently

# "written" uses the default rules. "executed" scores only the last keyword and matches either the
# full title or its first token.
RULE_SETS = {
    "written": ServingRules(),
    "executed": ServingRules(KeywordRule.LAST_WORD, SubsetRule.ALL_OR_FIRST),
}


def serve_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the catalog if missing, serve all pending requests, and return a receipt for each."""
    output = inputs.resolve_output_folder(spark, output)
    if not catalog_table(spark, output).exists():
        catalog_build(spark, data_dir, output)
    return answer_requests(spark, output, data_dir, output).drop("movie_id", "rating")


def serve_current_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge edits and new votes into the catalog, then serve requests under both rule sets."""
    output = inputs.resolve_output_folder(spark, output)
    catalog_apply_edits(spark, data_dir, output, batches=1)
    catalog_merge_votes(spark, data_dir, output, batches=1)

    def serve_with_rule_set(name: str) -> DataFrame:
        receipts = answer_requests(
            spark, output, data_dir, f"{output}/{name}", RULE_SETS[name]
        )
        return receipts.select(F.lit(name).alias("rule"), "*")

    tasks = (partial(serve_with_rule_set, name) for name in RULE_SETS)
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def results_overwrite(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Serve four requests in sequence and summarize the shared result table after each."""
    catalog = inputs.load_prepared_catalog(spark, data_dir, stored)
    result_table = LatestResultTable(
        catalog, inputs.resolve_output_folder(spark, output)
    )
    snapshots = [
        result_table.search("night"),
        result_table.recommend(Preference(2000, 7, "music", "red gear")),
        result_table.search("::"),
        result_table.predict("night train", "drama"),
    ]
    return reduce(
        DataFrame.union,
        (_summarize_step(step, snapshot) for step, snapshot in enumerate(snapshots, 1)),
    )


def _summarize_step(step: int, table: DataFrame) -> DataFrame:
    max_exprs = (F.max(name).alias(name) for name in table.columns)
    return table.agg(
        F.lit(step).alias("step"), F.count("*").alias("n_rows"), *max_exprs
    )
