"""Predict genres from title words using naive Bayes over a table of word and label counts.

The model remains a DataFrame, so neither the vocabulary nor the label set needs a size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions.text import genre_labels, distinct_words
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import measure

# Smoothing strength: a word's label counts weigh as much as the prior at this many titles.
PRIOR_TITLES = 40


def predict_genres(train_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the most likely ``genre`` among the training labels, based on the title alone.

    A label's score is its log prior plus a gain for each title word it co-occurred with. Only such
    labels can outscore the most frequent label, so no other candidate pairs are generated.
    """
    examples = train_df.select(
        "title", F.explode(genre_labels("genres")).alias("genre")
    )
    labels = measure(
        examples.groupBy("genre").agg(F.count("*").alias("n_titles")),
        n_examples=F.sum("n_titles"),
        commonest=F.min_by("genre", F.struct(-F.col("n_titles"), "genre")),
    )
    if labels.n_rows == 0:
        return movies.withColumn("genre", F.lit(None).cast("string"))
    prior = F.col("n_titles") / labels.figures["n_examples"]

    word_counts = _explode_title_words(examples).groupBy("word", "genre").count()
    gain = F.log1p(F.col("count") / (PRIOR_TITLES * prior))
    model = skew_join(word_counts, labels, "genre").select(
        "word", "genre", gain.alias("gain")
    )

    titles = movies.select("title").distinct()
    word_gains = skew_join(_explode_title_words(titles), model, "word").select(
        "title", "genre", "gain"
    )
    fallback = titles.select("title", F.lit(labels.figures["commonest"]), F.lit(0.0))
    gains = (
        word_gains.union(fallback)
        .groupBy("title", "genre")
        .agg(F.sum("gain").alias("gain"))
    )
    top_genre = F.min_by("genre", F.struct(-(F.log(prior) + F.col("gain")), "genre"))
    predictions = (
        skew_join(gains, labels, "genre").groupBy("title").agg(top_genre.alias("genre"))
    )
    return skew_join(movies, predictions, "title")


def hit_rate(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of labelled movies whose predicted genre is one of their labels."""
    hit = F.array_contains(genre_labels("genres"), F.col("genre"))
    return predictions.agg(
        F.count("*").alias("n_movies"), F.avg(hit.cast("int")).alias("hit_rate")
    )


def _explode_title_words(titles: DataFrame) -> DataFrame:
    return titles.withColumn("word", F.explode(distinct_words("title")))
