"""Predict a user's vote on a movie as the global mean plus learned user and movie biases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.learning.holdout import on_rating_scale, rmse
from filmfold.operators.vote_graph import Biases, fit_biases
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import measure
from filmfold.sources.tables import Table

# Tuned on a validation split of the training votes.
ITERATIONS = 3
DAMPING = 1


def fit(train_df: DataFrame) -> Biases:
    """Fit the model to checkpointed votes by alternating least squares."""
    return fit_biases(train_df, ITERATIONS, DAMPING)


def save(model: Biases, path: str) -> None:
    """Save the model as a single table so that it is replaced atomically."""
    spark = model.movies.frame.sparkSession
    model_df = spark.range(1, numPartitions=1).select(F.lit(model.mean).alias("mean"))
    for biases in (model.movies, model.users):
        model_df = model_df.unionByName(biases.frame, allowMissingColumns=True)
    Table(spark, path).replace(model_df)


def load(spark: SparkSession, path: str) -> Biases:
    """Load a model written by ``save``."""
    model_df = Table(spark, path).read()
    return Biases(
        mean=model_df.agg(F.max("mean")).first()[0],
        movies=measure(model_df.select("movie_id", "movie_bias").dropna()),
        users=measure(model_df.select("user_id", "user_bias").dropna()),
    )


def predict(model: Biases, pairs: DataFrame) -> DataFrame:
    """Add a ``predicted_rating`` from 1 to 10. Unseen users and movies get a bias of zero."""
    joined_df = skew_join(pairs, model.movies, "movie_id", "left")
    joined_df = skew_join(joined_df, model.users, "user_id", "left")
    prediction = on_rating_scale(model.mean + F.col("movie_bias") + F.col("user_bias"))
    filled_df = joined_df.fillna(0.0, ["movie_bias", "user_bias"])
    return filled_df.select(*pairs.columns, prediction.alias("predicted_rating"))


def evaluate_predictions(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline using each movie's mean training vote."""
    movie_means = train_df.groupBy("movie_id").agg(F.avg("rating").alias("baseline"))
    baseline = F.coalesce("baseline", train_df.agg(F.avg("rating")).scalar())
    joined_df = skew_join(predictions, movie_means, "movie_id", "left")
    return joined_df.withColumn("baseline", baseline).agg(
        F.count("*").alias("n_votes"),
        rmse(F.col("predicted_rating"), "rating").alias("model_rmse"),
        rmse(F.col("baseline"), "rating").alias("baseline_rmse"),
    )
