"""Item-to-item and personalized recommendations, with preferences inferred from the data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.numbers import truncate_rating
from filmfold.functions.text import genre_labels
from filmfold.operators.nearest import nearest_candidates
from filmfold.operators.votes import current_votes, likes
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint, measure
from filmfold.scale.ranking import (
    explode_ranks,
    rank_all,
    top_per_group,
    with_median_bounds,
)

SCORED_COLUMNS = ("movie_id", "year", "genres", "avg_rating", "rating_count")


def more_like_this(catalog: DataFrame, k: int = 5) -> DataFrame:
    """For each movie with a year, find its ``k`` nearest neighbors by year, rating and first genre."""
    queries = catalog.filter(F.col("year").isNotNull()).select(
        F.col("movie_id").alias("asker_id"),
        F.col("year").alias("wanted_year"),
        truncate_rating().alias("wanted_rating"),
        F.substring_index("genres", "|", 1).alias("wanted_genre"),
        F.lit(k + 1).alias("depth"),
    )
    candidates = nearest_candidates(
        catalog.select(*SCORED_COLUMNS), queries, _popularity_order()
    )
    neighbors = candidates.filter(F.col("movie_id") != F.col("asker_id"))
    top_k = top_per_group(neighbors, ["asker_id"], ["score", *_popularity_order()], k)
    return top_k.select(
        F.col("asker_id").alias("movie_id"),
        "rank",
        F.col("movie_id").alias("similar_id"),
        "score",
    )


def taste_profiles(catalog: DataFrame, latest_votes: DataFrame) -> DataFrame:
    """Infer each user's preferred year, rating and genre from the movies they like.

    Year and rating are lower medians. The genre is the most frequent label, with ties broken
    alphabetically.
    """
    movies = catalog.filter(F.col("year").isNotNull()).select(
        "movie_id",
        "year",
        truncate_rating().alias("rating"),
        genre_labels("genres").alias("labels"),
    )
    liked_movies = checkpoint(
        skew_join(likes(latest_votes), movies, "movie_id").drop("movie_id")
    )

    def compute_lower_median(value_col: str) -> DataFrame:
        histogram = liked_movies.groupBy("user_id", value_col).count()
        return (
            with_median_bounds(histogram, ["user_id"], value_col, "count")
            .groupBy("user_id")
            .agg(
                F.sum("count").alias("n_liked"), F.max("lower_middle").alias(value_col)
            )
        )

    top_genres = (
        liked_movies.select("user_id", F.explode("labels").alias("genre"))
        .groupBy("user_id", "genre")
        .count()
        .groupBy("user_id")
        .agg(F.min_by("genre", F.struct(-F.col("count"), "genre")).alias("genre"))
    )
    return (
        compute_lower_median("year")
        .join(compute_lower_median("rating").drop("n_liked"), "user_id")
        .join(top_genres, "user_id", "left")
        .fillna("", ["genre"])
    )


def recommend_for_users(
    catalog: DataFrame, latest_votes: DataFrame, k: int = 10
) -> DataFrame:
    """For each user with a taste profile, recommend the ``k`` nearest movies they have not rated.

    Each user gets ``k`` more candidates than they have votes, so ``k`` remain after the anti-join.
    """
    latest_votes = checkpoint(latest_votes.select("user_id", "movie_id", "rating"))
    depths = latest_votes.groupBy("user_id").agg((F.count("*") + k).alias("depth"))
    queries = profiles_to_preferences(taste_profiles(catalog, latest_votes)).join(
        depths, "user_id"
    )
    candidates = nearest_candidates(
        catalog.select(*SCORED_COLUMNS), queries, _popularity_order()
    )
    unseen = candidates.join(latest_votes, ["user_id", "movie_id"], "left_anti")
    top_k = top_per_group(unseen, ["user_id"], ["score", *_popularity_order()], k)
    return top_k.select("user_id", "rank", "movie_id", "score")


def backtest(
    catalog: DataFrame, vote_feed: DataFrame, cutoff: str, k: int = 10
) -> DataFrame:
    """Evaluate recommendations built from votes before ``cutoff`` (UTC) against later likes.

    The baseline recommends the most voted movies that the user had not rated. ``ndcg`` is the
    discounted cumulative gain (DCG) of the hits, divided by the ideal DCG for the user's targets.
    """
    train_feed = vote_feed.filter(
        F.col("rated_at") < F.lit(cutoff).cast("timestamp_ntz")
    )
    train_votes = checkpoint(current_votes(train_feed))
    join_keys = ["user_id", "movie_id"]
    popularity_ranks = measure(
        rank_all(catalog.filter(F.col("year").isNotNull()), _popularity_order()).select(
            F.col("rank").alias("place"), "movie_id"
        )
    )
    new_likes = likes(current_votes(vote_feed)).join(
        train_votes, join_keys, "left_anti"
    )
    targets = checkpoint(
        skew_join(new_likes, popularity_ranks, "movie_id", "left_semi")
    )
    target_counts = measure(
        targets.groupBy("user_id").agg(F.count("*").alias("n_targets"))
    )

    train_votes = checkpoint(
        skew_join(train_votes, target_counts, "user_id", "left_semi")
    )
    vote_counts = measure(train_votes.groupBy("user_id").count(), most=F.max("count"))
    user_ranks = explode_ranks(
        vote_counts.frame, F.col("count") + k, (vote_counts.figures["most"] or 0) + k
    )
    unseen = skew_join(user_ranks, popularity_ranks, "place").join(
        train_votes, join_keys, "left_anti"
    )

    def compute_metrics(ranked: DataFrame, hits_col: str, dcg_col: str) -> DataFrame:
        with_hits = ranked.join(targets.withColumn("hit", F.lit(1)), join_keys, "left")
        dcg = F.sum(F.coalesce("hit", F.lit(0)) / F.log2(F.col("rank") + 1))
        return with_hits.groupBy("user_id").agg(
            F.count("hit").alias(hits_col), dcg.alias(dcg_col)
        )

    ideal_dcg = sum(
        (F.col("n_targets") > n).cast("int") / math.log2(n + 2) for n in range(k)
    )
    baseline = top_per_group(unseen, ["user_id"], ["place"], k)
    recommendations = recommend_for_users(catalog, train_votes, k)
    return (
        target_counts.frame.join(
            compute_metrics(recommendations, "n_hits", "ndcg"), "user_id"
        )
        .join(compute_metrics(baseline, "baseline_hits", "baseline_ndcg"), "user_id")
        .withColumns(
            {name: F.col(name) / ideal_dcg for name in ("ndcg", "baseline_ndcg")}
        )
    )


def backtest_summary(user_metrics: DataFrame) -> DataFrame:
    """Compute the hit rate and mean NDCG for the recommender and the baseline."""
    return user_metrics.agg(
        F.count("*").alias("n_users"),
        F.avg((F.col("n_hits") > 0).cast("int")).alias("hit_share"),
        F.avg("ndcg").alias("mean_ndcg"),
        F.avg((F.col("baseline_hits") > 0).cast("int")).alias("baseline_hit_share"),
        F.avg("baseline_ndcg").alias("baseline_mean_ndcg"),
    )


def profiles_to_preferences(profiles: DataFrame) -> DataFrame:
    """Prefix taste profile columns with ``wanted_`` to avoid collisions with movie columns."""
    preference_cols = (
        F.col(name).alias(f"wanted_{name}") for name in ("year", "rating", "genre")
    )
    return profiles.select("user_id", *preference_cols)


def _popularity_order() -> list[Column]:
    return [F.desc("rating_count"), F.asc("movie_id")]
