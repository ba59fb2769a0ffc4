"""Detection of users who vote on nearly the same movies, a sign of coordinated rating fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.operators.twins import find_identical_voters
from filmfold.scale.joins import skew_join
from filmfold.scale.limits import rows_per_task, shuffle_partitions
from filmfold.scale.materialize import (
    SizedFrame,
    checkpoint,
    measure,
    ensure_parallelism,
)
from filmfold.scale.ranking import top_per_group

# A pair with similarity 0.6 collides in about one band in nine, so under 1% of them are missed.
BANDS = 48
BINS = 4
# Buckets with more sets than this are not compared pairwise.
BUCKET_ROOM = 100


def similar_voters(
    user_movies: DataFrame, threshold: float = 0.6, min_movies: int = 10
) -> DataFrame:
    """Return user pairs whose movie sets have a Jaccard similarity of at least ``threshold``.

    Candidates come from MinHash LSH, so a few pairs near the threshold may be missed, but returned
    similarities are exact. Identical movie sets are deduplicated before comparison.
    """
    user_movies = checkpoint(user_movies)
    users = measure(find_identical_voters(user_movies, min_movies).frame)
    representatives = users.frame.filter("user_id = first_twin")
    distinct_sets = users.derive(
        representatives.select(F.col("user_id").alias("set_a"), "size")
    )
    set_movies = measure(
        skew_join(
            user_movies.withColumnRenamed("user_id", "set_a"), distinct_sets, "set_a"
        )
    )

    self_pairs = distinct_sets.frame.select("set_a", "set_a", "size", F.lit(1.0))
    pairs = _similarities(_candidate_pairs(set_movies, threshold), set_movies).union(
        self_pairs
    )
    pairs = pairs.filter(F.col("similarity") >= threshold)

    set_users = users.frame.select("first_twin", "user_id")
    for side in "ab":
        side_users = users.derive(set_users.toDF(f"set_{side}", side))
        pairs = skew_join(ensure_parallelism(measure(pairs)), side_users, f"set_{side}")
    return pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("user_a"),
        F.greatest("a", "b").alias("user_b"),
        "n_shared",
        "similarity",
    )


def _candidate_pairs(set_movies: SizedFrame, threshold: float) -> DataFrame:
    """Return pairs of similarly sized sets that share a bucket.

    Dissimilar sets that share a few popular movies can overflow an LSH bucket. These sets fall back
    to prefix filtering on their rarest movies, which introduces no false negatives.
    """
    lsh_buckets = measure(_band_buckets(set_movies))
    hot_buckets = measure(
        lsh_buckets.frame.groupBy("bucket").count().filter(F.col("count") > BUCKET_ROOM)
    )
    smaller = larger = skew_join(lsh_buckets.frame, hot_buckets, "bucket", "left_anti")
    if hot_buckets.n_rows > 0:
        overflow_sets = (
            skew_join(lsh_buckets.frame, hot_buckets, "bucket")
            .select("set_a")
            .distinct()
        )
        ranked_movies = _rank_by_rarity(
            skew_join(set_movies.frame, overflow_sets, "set_a")
        )
        smaller = smaller.unionByName(
            _prefix_filter_buckets(ranked_movies, 2 * threshold / (1 + threshold))
        )
        larger = larger.unionByName(_prefix_filter_buckets(ranked_movies, threshold))
    larger = larger.withColumnsRenamed({"set_a": "set_b", "size": "other_size"})
    return (
        skew_join(larger, smaller, "bucket")
        .filter("size < other_size OR (size = other_size AND set_a < set_b)")
        .filter(F.col("size") / F.col("other_size") >= threshold)
        .selectExpr("set_a", "set_b", "size + other_size AS both_sizes")
        .distinct()
    )


def _band_buckets(set_movies: SizedFrame) -> DataFrame:
    """Assign each set to one LSH bucket per band.

    Each band uses one permutation hashing (Li, Owen and Zhang, 2012): movies are hashed into bins
    and the minimum hash per bin is kept. A movie falls into only one bin, so a single very popular
    movie cannot cause a band collision on its own.
    """
    spark = set_movies.frame.sparkSession
    movie_hash = F.col("hashed")
    min_hashes = (
        F.min(F.when(F.pmod(movie_hash, BINS) == bin_id, movie_hash))
        for bin_id in range(BINS)
    )
    # Co-locate each set's movies so bands are aggregated before the shuffle. Large sets are salted.
    salt = F.pmod("movie", F.ceil(F.col("size") * BANDS / rows_per_task(spark)))
    return (
        set_movies.frame.select("set_a", "size", F.xxhash64("movie_id").alias("movie"))
        .repartition(shuffle_partitions(spark), "set_a", salt)
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
        .withColumn("hashed", F.xxhash64("movie", "band"))
        .groupBy("set_a", "size", "band")
        .agg(F.xxhash64("band", *min_hashes).alias("bucket"))
        .drop("band")
    )


def _rank_by_rarity(set_movies: DataFrame) -> DataFrame:
    """Add a ``rank`` to each set's movies, by ascending frequency across the given sets."""
    with_counts = skew_join(
        set_movies, set_movies.groupBy("movie_id").count(), "movie_id"
    )
    with_counts = measure(with_counts, largest=F.max("size"))
    order_cols = ["count", "movie_id"]
    return checkpoint(
        top_per_group(
            with_counts.frame, ["set_a"], order_cols, with_counts.figures["largest"]
        )
    )


def _prefix_filter_buckets(ranked_movies: DataFrame, min_overlap: float) -> DataFrame:
    """Assign each set to one bucket per movie in its rarest-first prefix.

    The prefix is long enough to include the first movie of any overlap covering a ``min_overlap``
    fraction of the set. In a pair with similarity t, the larger set shares at least t of its movies
    and the smaller at least 2t / (1 + t) (Xiao, Wang, Lin and Yu, 2008). The epsilon allows for
    floating-point error.
    """
    prefixes = ranked_movies.filter(
        F.col("rank") - 1 <= F.col("size") * (1 - min_overlap + 1e-12)
    )
    return prefixes.select("set_a", "size", F.xxhash64("movie_id").alias("bucket"))


def _similarities(candidates: DataFrame, set_movies: SizedFrame) -> DataFrame:
    movies = set_movies.frame.select("set_a", "movie_id")
    n_shared = F.count("*")
    return (
        skew_join(movies, candidates, "set_a")
        .join(movies.toDF("set_b", "movie_id"), ["set_b", "movie_id"], "left_semi")
        .groupBy("set_a", "set_b", "both_sizes")
        .agg(
            n_shared.alias("n_shared"),
            (n_shared / (F.col("both_sizes") - n_shared)).alias("similarity"),
        )
        .drop("both_sizes")
    )
