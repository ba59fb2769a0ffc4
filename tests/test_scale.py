"""Tests that skew-handling utilities return correct results and distribute work across tasks."""

import random
import re
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmfold.operators import co_likes, vote_graph, vote_trends
from filmfold.scale import joins, ranking
from filmfold.scale.components import connected_components
from filmfold.scale.limits import BROADCAST_BYTES
from filmfold.scale.materialize import measure
from filmfold.scale.sieve import apply_bloom_filter
from tests.support import frame, get_physical_plan, recorded_plans, rows


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    left_keys = ["both"] * 100 + ["left", "unmatched", None] * 80 + ["right", "cold"]
    right_keys = ["both"] * 40 + ["right"] * 90 + ["left", "cold", "alone", None]
    left = frame(spark, [*enumerate(left_keys), (0, "both")], "a BIGINT, key STRING")
    right = frame(spark, enumerate(right_keys), "b BIGINT, key STRING")
    assert rows(joins.skew_join(left, right, "key", how)) == rows(
        left.join(right, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_skew_join_spreads_hot_key_across_partitions(spark):
    left = spark.range(4000).withColumn("key", F.lit("hot")).checkpoint()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = joins.skew_join(left, frame(spark, ["hot"], "key STRING"), "key")
        partition_sizes = rows(joined.groupBy(F.spark_partition_id()).count(), "count")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < (2000,)


def test_table_is_broadcast_only_within_size_threshold(spark):
    table = measure(
        spark.range(10).withColumn("texts", F.array_repeat(F.lit("x" * 100), 10))
    )
    assert table.n_rows == 10
    assert 10_000 < table.n_bytes < 20_000
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.skew_join(spark.range(9), table, "id")
    )
    spark.conf.set(BROADCAST_BYTES, 10_000)
    try:
        assert "Broadcast" not in get_physical_plan(
            joins.skew_join(spark.range(9), table, "id")
        )
    finally:
        spark.conf.unset(BROADCAST_BYTES)


def test_global_ranking_avoids_single_partition(spark):
    with recorded_plans() as plans:
        ranked = ranking.rank_all(spark.range(500), [F.desc("id")])
    assert rows(ranked) == [(number, 500 - number) for number in range(500)]
    assert not any(
        "SinglePartition" in plan for plan in (*plans, get_physical_plan(ranked))
    )


@pytest.mark.usefixtures("either_layout")
@pytest.mark.parametrize("k", [2, 1200])
def test_top_per_group(spark, k):
    values = [(min(number % 10, 2), number) for number in range(2000)]
    top = ranking.top_per_group(
        frame(spark, values, "key INT, n INT"), ["key"], [F.desc("n")], k
    )
    groups = (
        [row for row in reversed(values) if row[0] == key][:k] for key in range(3)
    )
    assert rows(top) == sorted(
        (*row, n) for group in groups for n, row in enumerate(group, 1)
    )


def test_explode_ranks_generates_complete_ranges(spark):
    counts = [-1, 0, 1, 10_000, 25_001]
    ranks = ranking.explode_ranks(
        frame(spark, counts, "n BIGINT"), F.col("n"), max(counts)
    )
    assert rows(ranks) == [(n, rank) for n in counts for rank in range(1, n + 1)]


def test_medians_of_histograms(spark):
    rng = random.Random(1)
    groups = {key: rng.choices(range(-3, 4), k=key) for key in range(1, 30)}
    counts = [
        (key, *bucket)
        for key, values in groups.items()
        for bucket in Counter(values).items()
    ]
    with_bounds = ranking.with_median_bounds(
        frame(spark, counts, "key INT, v INT, n INT"), ["key"], "v", "n"
    )
    medians = with_bounds.groupBy("key").agg(
        F.max("lower_middle"), ranking.median_from_bounds()
    )
    assert rows(medians) == [
        (key, statistics.median_low(values), statistics.median(values))
        for key, values in groups.items()
    ]


def test_connected_components_converges_quickly_on_long_chain(spark):
    chain = [(n, n + 1) for n in range(999)]
    star = [(1000, n) for n in range(1001, 2000)]
    edges = frame(
        spark, [*chain, *star, (2001, 2000), (3000, 3000)], "a BIGINT, b BIGINT"
    )
    with recorded_plans() as plans:
        components = rows(connected_components(edges).frame)
    assert [node for node, _ in components] == list(range(2002))
    assert all(node // 1000 == component // 1000 for node, component in components)
    assert len({component for _, component in components}) == 3
    assert len(plans) < 50


def test_co_likes_avoids_pair_explosion_for_heavy_users(spark):
    # Self-joining the two heavy users' 60,000 likes would produce billions of rows.
    user_ids = F.explode(F.array(F.lit(-1), F.lit(-2), F.floor(F.col("id") / 2))).alias(
        "user_id"
    )
    likes = spark.range(60_000).select(
        F.col("id").cast("string").alias("movie_id"), user_ids
    )
    assert rows(co_likes.count_co_likes(likes, 3).groupBy("n_both").count()) == [
        (3, 30_000)
    ]


def test_co_like_counts_are_exact_with_heavy_users_and_duplicate_baskets(
    spark, monkeypatch
):
    monkeypatch.setattr(co_likes, "BUSY_FROM", 4)
    rng = random.Random(2)
    baskets = [
        rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 12)) for _ in range(30)
    ]
    baskets += baskets[:6] + baskets[:3] * 3
    counts = Counter(
        (a, b) for basket in baskets for a in basket for b in basket if a < b
    )
    likes = [(user, movie) for user, basket in enumerate(baskets) for movie in basket]
    pairs = co_likes.count_co_likes(
        frame(spark, likes, "user_id BIGINT, movie_id STRING"), 3
    )
    actual = [
        (*sorted(ids), n) for *ids, n in rows(pairs, "movie_id", "other_id", "n_both")
    ]
    assert sorted(actual) == sorted((*pair, n) for pair, n in counts.items() if n >= 3)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashed = spark.range(50_000).withColumn("hashed", F.xxhash64("id"))
    filtered = apply_bloom_filter(hashed, hashed.filter("id < 5000"), "hashed")
    assert filtered.filter("id < 5000").count() == 5_000
    assert filtered.count() < 5_100


@pytest.mark.parametrize("n_heavy", [3, 10])
def test_near_duplicate_heavy_users_generate_few_pairs(spark, n_heavy):
    rng = np.random.default_rng(n_heavy)
    n_movies = 700
    probabilities = np.repeat([0.98, 0.01], [n_heavy, 150])[:, None]
    like_matrix = (rng.random((len(probabilities), n_movies)) < probabilities).astype(
        int
    )
    like_rows = [
        (user, f"{movie:03d}") for user, movie in np.argwhere(like_matrix).tolist()
    ]
    likes = frame(spark, like_rows, "user_id BIGINT, movie_id STRING")

    cooccurrence = like_matrix.T @ like_matrix * (1 - np.eye(n_movies, dtype=int))
    n_likers = like_matrix.sum(axis=0)
    similarity = np.where(
        cooccurrence >= 3, cooccurrence**2 / np.maximum(n_likers, 1), 0
    )
    expected = [
        (f"{movie:03d}", rank, f"{other:03d}", cooccurrence[movie, other])
        for movie, order in enumerate(np.argsort(-similarity, kind="stable"))
        for rank, other in enumerate(order[:10], 1)
        if similarity[movie, other]
    ]
    assert rows(co_likes.co_liked_movies(likes).drop("cosine")) == expected
    assert co_likes.count_co_likes(likes, 3, best=10).count() < 25 * n_movies
    for min_support in (3, n_heavy + 1):
        counts = co_likes.count_co_likes(likes, min_support).groupBy("n_both").count()
        assert dict(rows(counts)) == Counter(
            cooccurrence[np.triu(cooccurrence >= min_support)].tolist()
        )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("n_busy", [0, 1])
def test_biases_are_fitted_within_user_blocks(spark, monkeypatch, n_busy):
    monkeypatch.setattr(vote_graph, "n_shares", lambda *_: 3)
    rng = np.random.default_rng(5)
    vote_mask = rng.random((40, 70)) < np.where(np.arange(40) < n_busy, 1, 0.3)[:, None]
    ratings = rng.integers(1, 11, vote_mask.shape)
    vote_rows = [
        (u, f"{m:02d}", int(ratings[u, m])) for u, m in np.argwhere(vote_mask).tolist()
    ]
    residuals = ratings - ratings[vote_mask].mean()
    user_biases = np.zeros(40)
    for _ in range(2):
        movie_biases = (vote_mask * (residuals - user_biases[:, None])).sum(axis=0) / (
            vote_mask.sum(axis=0) + 5
        )
        user_biases = (vote_mask * (residuals - movie_biases)).sum(axis=1) / (
            vote_mask.sum(axis=1) + 5
        )
    votes = frame(spark, vote_rows, "user_id BIGINT, movie_id STRING, rating INT")
    with recorded_plans() as plans:
        fitted = vote_graph.fit_biases(votes, iterations=2)
    assert [bias for _, bias in rows(fitted.movies.frame)] == pytest.approx(
        movie_biases
    )
    assert [bias for _, bias in rows(fitted.users.frame)] == pytest.approx(user_biases)
    assert any("Exchange hashpartitioning(user_id" in plan for plan in plans) == bool(
        n_busy
    )


def test_co_like_partition_count_scales_with_pair_count(spark):
    likes = [
        (user, str(movie)) for user in range(30) for movie in range(user, user + 30)
    ]
    with recorded_plans() as plans:
        pairs = co_likes.count_co_likes(
            frame(spark, likes, "user_id BIGINT, movie_id STRING"), 3
        )
    assert pairs.agg(F.max("n_both")).first()[0] == 29
    repartition_pattern = (
        r"hashpartitioning\(movie#\w+, other#\w+, 3\), REPARTITION_BY_NUM"
    )
    assert any(re.search(repartition_pattern, plan) for plan in plans)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("n_tasks", [5, 10])
def test_burst_detection_partition_count_scales_with_vote_count(spark, n_tasks):
    rated_at_expr = "timestamp_ntz'2024-01-01 12:00' AS rated_at"
    feed = spark.range(5_000 * n_tasks).selectExpr(
        "id AS vote_id",
        "id % 999 AS user_id",
        "string(id % 2) AS movie_id",
        "8 AS rating",
        rated_at_expr,
    )
    bursts = vote_trends.vote_bursts(feed)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\),", get_physical_plan(bursts)
    )
    assert set(partition_counts) == {str(n_tasks)}
    assert rows(bursts, "n_votes", "n_users") == [(2_500 * n_tasks, 999)] * 2
