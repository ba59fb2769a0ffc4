"""Iterative algorithms on the bipartite graph of movies and their voters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.scale.components import connected_components
from filmfold.scale.joins import skew_join
from filmfold.scale.layout import n_shares, split_hot_keys
from filmfold.scale.materialize import SizedFrame, checkpoint, measure

# A task streams its edges and keeps only one row per user and per movie in memory.
EDGES_PER_IN_MEMORY_ROW = 16


@dataclass(frozen=True)
class Biases:
    """Baseline rating model: global ``mean`` + ``movie_bias`` + ``user_bias``."""

    mean: float
    movies: SizedFrame
    users: SizedFrame


def fit_biases(votes: DataFrame, iterations: int = 10, damping: float = 5) -> Biases:
    """Fit movie and user biases by alternately fitting each to the other's residuals.

    ``votes`` must be checkpointed or otherwise materialized. ``damping`` is added to every vote
    count, which shrinks biases estimated from few votes toward 0.
    """
    global_mean = votes.agg(F.avg("rating")).first()[0] or 0.0

    def build_bias_agg(side: str, other_side: str) -> Column:
        residual_sum = F.sum(
            F.col("rating") - global_mean - F.col(f"{other_side}_bias")
        )
        return (residual_sum / (F.count("*") + damping)).alias(f"{side}_bias")

    movie_bias = build_bias_agg("movie", "user")
    user_bias = build_bias_agg("user", "movie")
    edges = votes.select("user_id", "movie_id", "rating")
    initial_biases = measure(
        edges.withColumn("user_bias", F.lit(0.0)).groupBy("movie_id").agg(movie_bias)
    )
    return Biases(
        global_mean,
        *_run_alternating_updates(
            edges, initial_biases, [user_bias], [movie_bias], iterations - 1
        ),
    )


def bias_adjusted_ratings(current_votes: DataFrame) -> DataFrame:
    """Return each movie's raw mean rating and its rating adjusted for user bias."""
    votes = checkpoint(current_votes.select("user_id", "movie_id", "rating"))
    biases = fit_biases(votes)
    return (
        votes.groupBy("movie_id")
        .agg(F.count("*").alias("n_voters"), F.avg("rating").alias("raw_mean"))
        .join(biases.movies.frame, "movie_id")
        .withColumn("adjusted_rating", biases.mean + F.col("movie_bias"))
        .drop("movie_bias")
    )


def random_walk_rank(
    likes: DataFrame, iterations: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Compute each liked movie's PageRank ``weight`` on a movie-user-movie walk; weights sum to 1."""
    likes = checkpoint(likes)
    n_likers = F.count("*").alias("n_likers")
    movies = measure(likes.groupBy("movie_id").agg(n_likers))
    uniform_weight = 1 / max(movies.n_rows, 1)
    contribution = F.avg(F.col("weight") / F.col("n_likers")).alias("share")
    weight = (
        restart_prob * uniform_weight + (1 - restart_prob) * F.sum("share")
    ).alias("weight")
    initial_weights = movies.derive(
        movies.frame.withColumn("weight", F.lit(uniform_weight)), growth=2
    )
    weights, _ = _run_alternating_updates(
        likes, initial_weights, [contribution], [n_likers, weight], iterations
    )
    return weights.frame


def vote_islands(user_movies: DataFrame) -> DataFrame:
    """Return each voted movie's connected component, linked by shared voters, and its size.

    Each user's movies are linked to one anchor movie, which gives the same connectivity as linking
    all pairs.
    """
    user_movies = checkpoint(user_movies)
    anchors = measure(user_movies.groupBy("user_id").agg(F.min("movie_id").alias("b")))
    edges = skew_join(
        user_movies.withColumnRenamed("movie_id", "a"), anchors, "user_id"
    )
    components = connected_components(edges)

    # Count each user once, at their anchor movie.
    zero_counts = user_movies.select(
        F.col("movie_id").alias("node"), F.lit(0).alias("n_users")
    )
    movies = zero_counts.union(anchors.frame.select("b", F.lit(1)))
    movies = movies.groupBy("node").agg(F.sum("n_users").alias("n_users"))
    members = skew_join(movies, components, "node", "left")
    members = checkpoint(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("component_id"),
        F.count("*").alias("n_movies"),
        F.sum("n_users").alias("n_users"),
    )
    movie_components = members.select(F.col("node").alias("movie_id"), "component")
    return skew_join(movie_components, component_stats, "component").drop("component")


def _run_alternating_updates(
    edges: DataFrame,
    movies: SizedFrame,
    user_aggs: Sequence[Column],
    movie_aggs: Sequence[Column],
    iterations: int,
) -> tuple[SizedFrame, SizedFrame]:
    """Alternately update user and movie state, and return the final movie and user states.

    Each side aggregates over the edges joined with the other side's state. Edges are partitioned
    into user blocks once and are not reshuffled. User state stays local to its block, and each
    movie sends and receives one row per block. Hot users, with too many edges for one block, are
    spread across all blocks.
    """
    n_blocks = n_shares(edges.sparkSession, edges.count() / EDGES_PER_IN_MEMORY_ROW)

    def assign_blocks(df: DataFrame, key: str) -> DataFrame:
        block = F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")
        return df.withColumns({"block": block, "busy": F.lit(key != "user_id")})

    regular_edges, hot_edges = split_hot_keys(edges, "user_id")
    partitioned_edges = assign_blocks(regular_edges, "user_id")
    if hot_edges is not None:
        partitioned_edges = partitioned_edges.union(
            assign_blocks(hot_edges, "movie_id")
        )
    partitioned_edges = partitioned_edges.repartitionById(n_blocks, "block").persist()
    routing_table = partitioned_edges.select("movie_id", "block").distinct()
    routing_table = routing_table.repartition(n_blocks, "movie_id").persist()

    def join_movie_state(df: DataFrame, movie_state: SizedFrame) -> DataFrame:
        if movie_state.broadcastable:
            return df.join(F.broadcast(movie_state.frame), "movie_id")
        routed_state = routing_table.join(
            movie_state.frame.hint("shuffle_hash"), "movie_id"
        )
        routed_state = routed_state.repartitionById(n_blocks, "block")
        return df.join(routed_state.hint("shuffle_hash"), ["block", "movie_id"])

    def aggregate_regular_users(movie_state: SizedFrame) -> DataFrame:
        joined = join_movie_state(partitioned_edges.filter("NOT busy"), movie_state)
        return joined.groupBy("block", "user_id").agg(*user_aggs)

    def aggregate_hot_users(movie_state: SizedFrame) -> DataFrame:
        return checkpoint(
            hot_edges.join(movie_state.frame, "movie_id")
            .groupBy("user_id")
            .agg(*user_aggs)
        )

    try:
        # Spark's planner only uses a cached table's partitioning once the cache is materialized.
        partitioned_edges.count()
        if not movies.broadcastable:
            routing_table.count()
        for _ in range(iterations):
            joined = partitioned_edges.join(
                aggregate_regular_users(movies).hint("shuffle_hash"),
                ["block", "user_id"],
            )
            if hot_edges is not None:
                hot_joined = partitioned_edges.filter("busy").join(
                    F.broadcast(aggregate_hot_users(movies)), "user_id"
                )
                joined = joined.unionByName(hot_joined)
            movies = movies.derive(
                checkpoint(joined.groupBy("movie_id").agg(*movie_aggs))
            )
        users = aggregate_regular_users(movies).drop("block")
        return movies, measure(
            users if hot_edges is None else users.union(aggregate_hot_users(movies))
        )
    finally:
        routing_table.unpersist()
        partitioned_edges.unpersist()
