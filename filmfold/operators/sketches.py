"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions.text import genre_labels
from filmfold.functions.times import day_of
from filmfold.operators.catalog_reports import ALL
from filmfold.operators.search_log import logged_searches
from filmfold.operators.votes import valid_votes
from filmfold.scale.joins import skew_join

# 2^14 registers give a standard error of 0.8%.
LOG_REGISTERS = 14
PERCENTILES = [10, 25, 50, 75, 90, 99]
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Tracking COUNTERS_PER_SHARE / min_share counters keeps the frequency error well below min_share.
COUNTERS_PER_SHARE = 20


def monthly_voter_sketches(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the exact vote count and a HyperLogLog sketch of voters per genre and month."""
    movie_genres = catalog.select("movie_id", genre_labels("genres").alias("labels"))
    votes = skew_join(
        valid_votes(feed, "user_id", "movie_id", "rated_at"), movie_genres, "movie_id"
    )
    voter_sketch = F.hll_sketch_agg("user_id", LOG_REGISTERS)
    return (
        votes.withColumn("genre", F.explode("labels"))
        .groupBy("genre", F.trunc(day_of(F.col("rated_at")), "month").alias("month"))
        .agg(F.count("*").alias("n_votes"), voter_sketch.alias("voters"))
    )


def voter_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up vote counts and approximate distinct voters per genre by month, year and overall."""
    year = F.format_string("%04d", F.year("month"))
    month = F.format_string("%s-%02d", year, F.month("month"))
    return (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(month, year, F.lit(ALL)))
        )
        .groupBy("genre", "period")
        .agg(
            F.sum("n_votes").alias("n_votes"),
            F.hll_sketch_estimate(F.hll_union_agg("voters")).alias("approx_users"),
        )
    )


def catalog_quantiles(catalog: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of average rating and vote count, per genre and overall."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    return (
        catalog.withColumn(
            "genre", F.explode(F.array_append(genre_labels("genres"), ALL))
        )
        .groupBy("genre")
        .agg(
            F.lit(PERCENTILES).alias("percent"),
            F.count("*").alias("n_movies"),
            F.percentile_approx("avg_rating", quantiles, QUANTILE_ACCURACY).alias(
                "rating_at"
            ),
            F.percentile_approx("rating_count", quantiles, QUANTILE_ACCURACY).alias(
                "votes_at"
            ),
        )
        .select(
            "genre",
            "n_movies",
            F.inline(F.arrays_zip("percent", "rating_at", "votes_at")),
        )
        .select("genre", "percent", "n_movies", "rating_at", "votes_at")
    )


def top_searches(log: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every query with at least ``min_share`` of all searches, and none below half of that.

    A frequent-items sketch discards the long tail of rare queries instead of shuffling it.
    """
    top_k = math.ceil(2 / min_share)
    n_counters = math.ceil(COUNTERS_PER_SHARE / min_share)
    top_queries = F.call_function(
        "approx_top_k", F.col("query"), F.lit(top_k), F.lit(n_counters)
    )
    return (
        logged_searches(log)
        .agg(top_queries.alias("frequent"), F.count("*").alias("n_total"))
        .select(F.inline("frequent").alias("query", "approx_searches"), "n_total")
        .filter(F.col("approx_searches") >= 0.75 * min_share * F.col("n_total"))
    )
