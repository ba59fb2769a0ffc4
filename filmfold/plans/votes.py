"""Movie and voter analytics over the vote feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmfold.operators import co_likes, liked_sets, vote_graph, vote_trends
from filmfold.operators.similar_voters import similar_voters
from filmfold.operators.votes import likes, voted_movies
from filmfold.plans import inputs


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top ten movies by week-over-week increase in vote count."""
    return vote_trends.trending_movies(inputs.load_vote_feed(spark, data_dir))


def vote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a movie received more votes than in the previous four weeks."""
    return vote_trends.vote_bursts(inputs.load_vote_feed(spark, data_dir))


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-liked movies for each movie."""
    return co_likes.co_liked_movies(likes(inputs.current_votes(spark, data_dir)))


def frequent_liked_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four movies liked by the same users."""
    return liked_sets.frequent_liked_sets(likes(inputs.current_votes(spark, data_dir)))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each movie's mean rating for the rating bias of its voters."""
    return vote_graph.bias_adjusted_ratings(inputs.current_votes(spark, data_dir))


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies by a random walk over the user-movie graph of likes."""
    return vote_graph.random_walk_rank(likes(inputs.current_votes(spark, data_dir)))


def vote_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of movies linked by shared voters."""
    return vote_graph.vote_islands(voted_movies(inputs.load_vote_feed(spark, data_dir)))


def approx_similar_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that vote on nearly the same movies."""
    return similar_voters(voted_movies(inputs.load_vote_feed(spark, data_dir)))
