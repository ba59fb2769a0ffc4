"""Cluster users into segments by the genres of the movies they vote on."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmfold.functions.text import genre_labels
from filmfold.scale.joins import skew_join
from filmfold.scale.layout import repartition_to_fit_memory
from filmfold.scale.materialize import checkpoint, measure
from filmfold.scale.ranking import rank_all


def label_shares(
    catalog: DataFrame, user_movies: DataFrame, min_movies: int = 5
) -> DataFrame:
    """Compute the ``share`` of each user's catalog movies that have each genre ``label``.

    Users with fewer than ``min_movies`` catalog movies are excluded. Each remaining user also gets
    a total row with a null label, covering all their movies.
    """
    labels = F.array_append(genre_labels("genres"), F.lit(None).cast("string"))
    votes = measure(user_movies)
    movies = catalog.select("movie_id", labels.alias("labels"))
    labelled_votes = skew_join(votes.frame, movies, "movie_id").select(
        "user_id", "labels"
    )
    shares = (
        repartition_to_fit_memory(labelled_votes, votes.n_rows, "user_id")
        .select("user_id", F.explode("labels").alias("label"))
        .groupBy("user_id", "label")
        .count()
        .withColumn("n_movies", F.max("count").over(Window.partitionBy("user_id")))
        .filter(F.col("n_movies") >= min_movies)
    )
    return checkpoint(
        shares.withColumn("share", F.col("count") / F.col("n_movies")).drop("count")
    )


def segment_users(shares: DataFrame, n_segments: int = 8, seed: int = 7) -> DataFrame:
    """Assign each user a ``segment`` by running k-means on the label share vectors."""
    users = measure(_build_feature_vectors(shares))
    if users.n_rows == 0:
        return users.frame.select("user_id", "n_movies", F.lit(0).alias("segment"))
    # Unlike the default solver, the row solver handles fewer distinct vectors than clusters.
    model = KMeans(k=n_segments, seed=seed, maxIter=30, tol=1e-3, solver="row").fit(
        users.frame
    )
    return model.setPredictionCol("segment").transform(users.frame).drop("features")


def describe_segments(segments: DataFrame, shares: DataFrame) -> DataFrame:
    """Return each segment's ``n_users`` and centroid, as one ``mean_share`` row per label."""
    sizes = segments.groupBy("segment").agg(F.count("*").alias("n_users"))
    sums = (
        shares.dropna()
        .join(segments, "user_id")
        .groupBy("segment", "label")
        .agg(F.sum("share").alias("total"))
    )
    mean_share = (F.col("total") / F.col("n_users")).alias("mean_share")
    return sizes.join(sums, "segment", "left").select(
        "segment", "n_users", "label", mean_share
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector of each user's shares, with one dimension per label."""
    labels = rank_all(checkpoint(shares.select("label").dropna().distinct()), ["label"])
    labels = measure(labels.select("label", (F.col("rank") - 1).alias("dimension")))
    entry = F.when(F.col("label").isNotNull(), F.struct("dimension", "share"))
    entries = F.sort_array(F.collect_list(entry))
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(max(labels.n_rows, 1)).alias("size"),
        entries["dimension"].alias("indices"),
        entries["share"].alias("values"),
    )
    # No built-in function creates a sparse vector, but from_json can parse its serialized form.
    vector = F.from_json(
        F.to_json(F.struct(sparse.alias("v"))), StructType().add("v", VectorUDT())
    )
    per_user = skew_join(shares, labels, "label", "left").groupBy("user_id", "n_movies")
    return per_user.agg(vector["v"].alias("features"))
