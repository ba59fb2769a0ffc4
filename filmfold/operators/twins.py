"""Detection of users with identical movie sets, so that each distinct set is processed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import SizedFrame, measure

SET_KEYS = ["size", "fingerprint"]


def find_identical_voters(user_movies: DataFrame, min_size: int) -> SizedFrame:
    """Map each user with at least ``min_size`` movies to the group of users with the same set.

    ``user_movies`` must contain distinct (user, movie) pairs. ``size`` is the user's movie count,
    ``n_twins`` the group size including the user, and ``first_twin`` the group's lowest user ID.
    Sets are compared by an XOR-aggregated 128-bit fingerprint, so they are never collected.
    """
    fingerprint_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), "movie_id")) for seed in (1, 2)
    )
    users = measure(
        user_movies.groupBy("user_id")
        .agg(
            F.count("*").alias("size"),
            F.struct(*fingerprint_parts).alias("fingerprint"),
        )
        .filter(F.col("size") >= min_size)
    )
    duplicate_sets = (
        users.frame.groupBy(*SET_KEYS)
        .agg(F.min("user_id").alias("first_twin"), F.count("*").alias("n_twins"))
        .filter("n_twins > 1")
    )
    user_groups = skew_join(
        users.frame, users.derive(duplicate_sets), SET_KEYS, "left"
    ).selectExpr(
        "user_id",
        "size",
        "coalesce(first_twin, user_id) AS first_twin",
        "coalesce(n_twins, 1) AS n_twins",
    )
    return users.derive(user_groups)
