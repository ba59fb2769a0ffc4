"""Frequent itemset mining over the movies that users like.

Itemsets grow one movie at a time, from least to most liked (Zaki, 2000). A *projection* is an
itemset prefix (``beginning``) with the suffix of a user's likes that are frequent extensions of it
(``rest``). Its length is therefore bounded by the number of frequent extensions, however active the
user is, and users with the same projection share one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.operators.co_likes import count_co_likes
from filmfold.operators.parsing import SEPARATOR
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import (
    SizedFrame,
    checkpoint,
    measure,
    ensure_parallelism,
)

# An item is a movie id prefixed with its like count, zero-padded to this width to sort by frequency.
COUNT_DIGITS = 12


def frequent_liked_sets(
    likes: DataFrame, max_size: int = 4, min_users: int = 5, support_divisor: int = 2000
) -> DataFrame:
    """Find the frequent itemsets of 2 to ``max_size`` movies.

    An itemset must be liked by at least ``min_users`` users and ``1 / support_divisor`` of all users.
    """
    likes = checkpoint(likes)
    n_users = likes.select("user_id").distinct().count()
    min_support_count = max(min_users, math.ceil(n_users / support_divisor))
    items = _encode_item("movie_id", "n_likers"), _encode_item(
        "other_id", "other_likers"
    )
    itemsets = measure(
        count_co_likes(likes, min_support_count).select(
            F.array(F.least(*items)).alias("beginning"),
            F.greatest(*items).alias("last"),
            F.col("n_both").alias("n_users"),
        )
    )
    all_itemsets = itemsets.frame
    projections = _initial_projections(likes, itemsets)
    for size in range(3, max_size + 1):
        projections = _extend_prefixes(
            projections if size == 3 else _prune_projections(projections, itemsets)
        )
        candidates = projections.withColumn("last", F.explode("rest")).groupBy(
            "beginning", "last"
        )
        itemsets = measure(
            candidates.agg(_n_users()).filter(F.col("n_users") >= min_support_count)
        )
        all_itemsets = all_itemsets.unionByName(itemsets.frame)

    movie_ids = F.sort_array(
        F.transform(F.array_append("beginning", F.col("last")), _decode_movie_id)
    )
    return all_itemsets.select(
        F.array_join(movie_ids, SEPARATOR).alias("movie_ids"),
        (F.size("beginning") + 1).alias("size"),
        "n_users",
        F.try_divide("n_users", F.lit(n_users)).alias("support"),
    )


def _initial_projections(likes: DataFrame, frequent_pairs: SizedFrame) -> DataFrame:
    """For each user and liked movie, collect the frequent extensions that the user also likes."""
    extensions = frequent_pairs.frame.withColumn(
        "movie_id", _decode_movie_id(F.col("beginning")[0])
    )
    return (
        skew_join(likes, frequent_pairs.derive(extensions, growth=2), "movie_id")
        .withColumn("movie_id", _decode_movie_id(F.col("last")))
        .join(likes.hint("shuffle_hash"), ["user_id", "movie_id"], "left_semi")
        .groupBy("user_id", "beginning")
        .agg(
            F.sort_array(F.collect_list("last")).alias("rest"),
            F.lit(1).alias("n_users"),
        )
    )


def _prune_projections(projections: DataFrame, itemsets: SizedFrame) -> DataFrame:
    """Keep only the suffix items that form a frequent itemset with the projection's prefix."""
    extensions = itemsets.frame.groupBy("beginning").agg(
        F.collect_list("last").alias("nexts")
    )
    joined = skew_join(projections, itemsets.derive(extensions), "beginning")
    return joined.withColumn("rest", F.sort_array(F.array_intersect("rest", "nexts")))


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Merge identical projections, then extend each prefix with each of its suffix items."""
    merged = (
        projections.filter("size(rest) > 1")
        .groupBy("beginning", "rest")
        .agg(_n_users())
    )
    return (
        ensure_parallelism(measure(merged))
        .selectExpr("*", "posexplode(rest) AS (index, next)")
        .selectExpr(
            "array_append(beginning, next) AS beginning",
            "slice(rest, index + 2, size(rest)) AS rest",
            "n_users",
        )
    )


def _n_users() -> Column:
    return F.sum("n_users").alias("n_users")


def _encode_item(id_col: str, count_col: str) -> Column:
    return F.format_string(f"%0{COUNT_DIGITS}d%s", count_col, id_col)


def _decode_movie_id(item: Column) -> Column:
    return F.substr(item, F.lit(COUNT_DIGITS + 1))
