"""Ridge regression of a movie's mean rating on its title words, genres and decade."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.functions.text import genre_labels, distinct_words
from filmfold.learning.holdout import on_rating_scale, rmse

# Feature hashing dimension. Hashing includes every term without collecting a vocabulary.
N_FEATURES = 1 << 18
# The L2 penalty is equivalent to this many movies in which a term has no effect.
PRIOR_MOVIES = 5
RATING_MIDPOINT = 5.5


def fit(train_df: DataFrame, n_features: int = N_FEATURES) -> PipelineModel:
    """Fit the model to prepared catalog rows. With no rows, it predicts ``RATING_MIDPOINT``."""
    n_movies, latest_decade = train_df.agg(
        F.count("*"), F.max_by(_decade(), "year")
    ).first()
    if n_movies == 0:
        constant_sql = f"SELECT *, {RATING_MIDPOINT}D AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=PRIOR_MOVIES / n_movies,
        standardization=False,
        solver="l-bfgs",
        maxIter=25,
        tol=1e-4,
    )
    # Use the latest decade as the reference category, so unseen later decades are scored like it.
    # Downweight movies with few votes: their means are noisy, and one outlier could skew the fit.
    examples = _with_terms(train_df).select(
        F.array_remove("terms", latest_decade).alias("terms"),
        on_rating_scale(F.col("avg_rating")).alias("label"),
        (F.col("rating_count") / (F.col("rating_count") + 2)).alias("weight"),
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(examples)


def predict(model: PipelineModel, movies: DataFrame) -> DataFrame:
    """Add a ``predicted_rating`` from 1 to 10 to rows with a title, genres and year."""
    prediction = on_rating_scale(F.col("prediction")).alias("predicted_rating")
    return model.transform(_with_terms(movies)).select(*movies.columns, prediction)


def evaluate_predictions(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that always predicts the training mean."""
    train_mean = train_df.agg(F.avg("avg_rating")).scalar()
    return predictions.withColumn("constant", train_mean).agg(
        F.count("*").alias("n_movies"),
        rmse(F.col("predicted_rating"), "avg_rating").alias("model_rmse"),
        rmse(F.col("constant"), "avg_rating").alias("constant_rmse"),
    )


def _decade() -> Column:
    return F.format_string("decade %s", F.floor(F.col("year") / 10))


def _with_terms(movies: DataFrame) -> DataFrame:
    # Title words contain no spaces, so they cannot collide with genre or decade terms.
    labels = F.transform(
        genre_labels("genres"), lambda label: F.concat(F.lit("genre "), label)
    )
    terms = F.concat(distinct_words("title"), labels, F.array(_decade()))
    return movies.withColumn("terms", terms)
