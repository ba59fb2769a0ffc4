"""Item-to-item movie similarity from exact co-occurrence counts of user likes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.operators.twins import find_identical_voters
from filmfold.scale.joins import skew_join
from filmfold.scale.layout import repartition_to_fit_memory
from filmfold.scale.materialize import (
    SizedFrame,
    checkpoint,
    measure,
    ensure_parallelism,
)
from filmfold.scale.ranking import top_per_group

# Where safe, users with more likes than this are counted by lookup instead of in the self-join.
BUSY_FROM = 50
MAX_EXCLUDED_USERS = 8
# Users with more likes than this never have their individual likes self-joined.
HEAVY_USER_THRESHOLD = 500


def co_liked_movies(likes: DataFrame, k: int = 10, min_shared: int = 3) -> DataFrame:
    """Return each movie's top ``k`` neighbors by cosine similarity of the users who like them."""
    symmetric_pairs = count_co_likes(checkpoint(likes), min_shared, k).selectExpr(
        "stack(2, movie_id, other_id, other_likers, other_id, movie_id, n_likers)"
        " AS (movie_id, other_id, other_likers)",
        "n_both",
        "n_both / sqrt(double(n_likers) * other_likers) AS cosine",
    )
    similarity_order = [_similarity_sort_key("other_likers").desc(), "other_id"]
    top_neighbors = top_per_group(symmetric_pairs, ["movie_id"], similarity_order, k)
    return top_neighbors.select("movie_id", "rank", "other_id", "n_both", "cosine")


def count_co_likes(
    likes: DataFrame, min_shared: int, best: int | None = None
) -> DataFrame:
    """Return one row per movie pair liked by at least ``min_shared`` users, with count ``n_both``.

    If ``best`` is set, pairs outside the top ``best`` neighbors of both movies may be pruned.
    """
    movie_index = measure(
        likes.groupBy("movie_id")
        .agg(F.count("*").alias("n_likers"))
        .filter(F.col("n_likers") >= min_shared)
        .withColumn("movie", F.monotonically_increasing_id())
    )
    likes = skew_join(likes, movie_index, "movie_id")
    heavy_users = measure(
        likes.groupBy("user_id").count().filter(F.col("count") > HEAVY_USER_THRESHOLD)
    )
    max_excluded = min(min_shared - 1, MAX_EXCLUDED_USERS)
    if heavy_users.n_rows <= max_excluded:
        pairs = _pairs_with_prefix_filter(likes, min_shared)
    else:
        pairs = _pairs_with_heavy_users(
            likes, heavy_users, movie_index, min_shared, best
        )
    other_index = movie_index.renamed("other_id", "other_likers", "other")
    pairs_with_ids = skew_join(
        skew_join(checkpoint(pairs), movie_index, "movie"), other_index, "other"
    )
    return pairs_with_ids.select(
        "movie_id", "other_id", "n_both", "n_likers", "other_likers"
    )


def _pairs_with_prefix_filter(likes: DataFrame, min_shared: int) -> DataFrame:
    """Find qualifying pairs (movie, other, n_both) without self-joining the most active users.

    Each movie excludes its most active users, always fewer than ``min_shared``. A qualifying pair
    therefore still shares a user that neither movie excluded, so the self-join finds it. Excluded
    users are then added to the count by looking up their likes.
    """
    max_excluded = min(min_shared - 1, MAX_EXCLUDED_USERS)
    weighted_likes = measure(_weight_likes(likes, max_excluded))
    active_user_likes = weighted_likes.frame.filter(F.col("activity") > BUSY_FROM)
    exclusions = measure(_exclude_most_active_users(active_user_likes, max_excluded))

    pair_counts = measure(_count_pairs(weighted_likes, exclusions))
    candidates = skew_join(pair_counts.frame, exclusions, "movie", "left")
    can_qualify = (
        F.col("n_paired") + F.coalesce(F.array_size("set_aside"), F.lit(0))
        >= min_shared
    )
    lookups = candidates.filter(can_qualify).select(
        "movie", "other", "n_paired", F.explode_outer("set_aside").alias("user_id")
    )
    other_likes = weighted_likes.derive(
        active_user_likes.withColumnRenamed("movie", "other")
    )
    lookup_results = skew_join(lookups, other_likes, ["user_id", "other"], "left")
    return (
        repartition_to_fit_memory(lookup_results, pair_counts.n_rows, "movie", "other")
        .groupBy("movie", "other")
        .agg((F.max("n_paired") + F.count("activity")).alias("n_both"))
        .filter(F.col("n_both") >= min_shared)
    )


def _pairs_with_heavy_users(
    likes: DataFrame,
    heavy_users: SizedFrame,
    movies: SizedFrame,
    min_shared: int,
    best: int | None,
) -> DataFrame:
    """Find qualifying pairs when there are too many heavy users to exclude.

    Movies liked by the same set of heavy users form a group (the ``kind`` column), and heavy users
    are counted per pair of groups. Similar users produce few groups, however many movies they like.
    """
    heavy_likes = checkpoint(skew_join(likes, heavy_users, "user_id", "left_semi"))
    equivalent_movies = find_identical_voters(
        heavy_likes.selectExpr("movie AS user_id", "user_id AS movie_id"), min_size=1
    )
    groups = measure(
        equivalent_movies.frame.selectExpr(
            "user_id AS movie", "first_twin AS kind", "size"
        )
    )
    group_likes = measure(
        skew_join(heavy_likes, groups, "movie").filter("movie = kind")
    )

    regular_likes = skew_join(likes, heavy_users, "user_id", "left_anti")
    regular_likes = skew_join(regular_likes, groups, "movie", "left")
    regular_likes = measure(
        regular_likes.fillna(0, ["size"]).select("user_id", "movie", "kind", "size")
    )
    other_likes = regular_likes.renamed("user_id", "other", "other_kind", "other_size")
    pairs = skew_join(ensure_parallelism(regular_likes), other_likes, "user_id")
    pairs = pairs.filter("size < other_size OR (size = other_size AND movie < other)")
    pair_counts = checkpoint(
        repartition_to_fit_memory(
            pairs, _total_pair_count(regular_likes.frame), "movie", "other"
        )
        .groupBy("movie", "other", "kind", "other_kind", "size")
        .count()
        .filter(F.col("count") + F.col("size") >= min_shared)
    )
    group_users = group_likes.derive(group_likes.frame.select("kind", "user_id"))
    lookups = skew_join(
        pair_counts.select("kind", "other_kind").distinct(), group_users, "kind"
    )
    overlaps = (
        skew_join(
            lookups,
            group_users.renamed("other_kind", "user_id"),
            ["other_kind", "user_id"],
        )
        .groupBy("kind", "other_kind")
        .agg(F.count("*").alias("n_heavy"))
    )
    total_counts = skew_join(
        pair_counts, overlaps, ["kind", "other_kind"], "left"
    ).selectExpr("movie", "other", "count + coalesce(n_heavy, 0) AS n_both")
    members = groups.frame.filter(F.col("size") >= min_shared).join(
        movies.frame, "movie"
    )
    return (
        total_counts.unionByName(
            _heavy_user_only_pairs(
                checkpoint(members), group_likes.frame, min_shared, best
            )
        )
        .groupBy(
            F.expr("least(movie, other) AS movie"),
            F.expr("greatest(movie, other) AS other"),
        )
        .agg(F.max("n_both").alias("n_both"))
        .filter((F.col("movie") != F.col("other")) & (F.col("n_both") >= min_shared))
    )


def _heavy_user_only_pairs(
    members: DataFrame, group_likes: DataFrame, min_shared: int, best: int | None
) -> DataFrame:
    """Find pairs that qualify on heavy users alone, with the shared heavy user count as n_both.

    All movies in a group rank these neighbors identically, and regular users can only raise a
    neighbor's score. To find a movie's top ``best``, it is therefore enough to keep its group's top
    ``best`` candidates, plus one to allow for the movie itself.
    """

    def keep_top_k(df: DataFrame, key: str, *order: Column | str) -> DataFrame:
        return (
            df
            if best is None
            else top_per_group(df, [key], order, best + 1).drop("rank")
        )

    eligible_likes = group_likes.filter(F.col("size") >= min_shared).drop("size")
    cross_group_pairs = _pairs_with_prefix_filter(eligible_likes, min_shared)
    group_pairs = cross_group_pairs.selectExpr(
        "stack(2, movie, other, other, movie) AS (kind, other_kind)", "n_both"
    ).union(members.filter("movie = kind").select("kind", "kind", "size"))
    neighbors = members.selectExpr(
        "kind AS other_kind", "movie AS other", "n_likers", "movie_id"
    )
    neighbors = keep_top_k(neighbors, "other_kind", "n_likers", "movie_id")
    candidates = skew_join(checkpoint(group_pairs), neighbors, "other_kind")
    candidates = keep_top_k(
        candidates, "kind", _similarity_sort_key("n_likers").desc(), "movie_id"
    )
    candidates = candidates.select("kind", "other", "n_both")
    return skew_join(members.select("movie", "kind"), candidates, "kind").drop("kind")


def _similarity_sort_key(neighbor_likers_col: str) -> Column:
    """Build a neighbor sort key with one division of exact integers, so equal cosines tie exactly."""
    return F.col("n_both").cast("double") * F.col("n_both") / F.col(neighbor_likers_col)


def _weight_likes(likes: DataFrame, max_excluded: int) -> DataFrame:
    """Annotate each like with its user's ``activity`` and ``weight`` (number of users represented).

    A group of identical users too large to exclude is collapsed into one weighted user, who is
    always included in the self-join.
    """
    identical_users = find_identical_voters(likes, min_size=2)
    in_large_group = f"n_twins > {max_excluded}"
    users = identical_users.frame.filter(
        f"user_id = first_twin OR NOT {in_large_group}"
    ).selectExpr(
        "user_id",
        f"if({in_large_group}, 0, size) AS activity",
        f"if({in_large_group}, n_twins, 1) AS weight",
    )
    weighted_likes = skew_join(likes, identical_users.derive(users), "user_id")
    return weighted_likes.select("user_id", "movie", "activity", "weight")


def _exclude_most_active_users(active_user_likes: DataFrame, most: int) -> DataFrame:
    """Return each movie's activity threshold (``bar``) and the users above it (up to ``most``)."""
    most_active = top_per_group(
        active_user_likes, ["movie"], [F.desc("activity"), "user_id"], most + 1
    )
    threshold = F.max(
        F.when(F.col("rank") > most, F.col("activity")).otherwise(BUSY_FROM)
    )
    excluded_users = F.filter("busiest", lambda user: user["activity"] > F.col("bar"))
    return (
        most_active.groupBy("movie")
        .agg(
            threshold.alias("bar"),
            F.collect_list(F.struct("user_id", "activity")).alias("busiest"),
        )
        .select("movie", "bar", excluded_users["user_id"].alias("set_aside"))
    )


def _count_pairs(weighted_likes: SizedFrame, exclusions: SizedFrame) -> DataFrame:
    """Count the shared users per pair that neither movie excluded.

    ``movie`` has the lower activity threshold, so it excludes every shared user that ``other`` does.
    """
    included_likes = checkpoint(
        skew_join(ensure_parallelism(weighted_likes), exclusions, "movie", "left")
        .fillna(BUSY_FROM, ["bar"])
        .filter(F.col("activity") <= F.col("bar"))
        .select("user_id", "movie", "bar", "weight")
    )
    other_likes = weighted_likes.derive(
        included_likes.drop("weight").toDF("user_id", "other", "other_bar")
    )
    threshold = F.col("bar")
    other_threshold = F.col("other_bar")
    is_ordered = (threshold < other_threshold) | (
        (threshold == other_threshold) & (F.col("movie") < F.col("other"))
    )
    pairs = skew_join(included_likes, other_likes, "user_id").filter(is_ordered)
    return (
        repartition_to_fit_memory(
            pairs, _total_pair_count(included_likes), "movie", "other"
        )
        .groupBy("movie", "other")
        .agg(F.sum("weight").alias("n_paired"))
    )


def _total_pair_count(likes: DataFrame) -> float:
    """Return the number of movie pairs produced by self-joining ``likes`` on user.

    Most pairs occur only once, so map-side aggregation would only waste task memory.
    """
    like_counts = likes.groupBy("user_id").count()
    return like_counts.agg(F.expr("sum(count / 2 * (count - 1))")).first()[0] or 0
