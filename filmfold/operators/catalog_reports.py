"""Summaries and rankings of a prepared catalog by genre, decade and title word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions.numbers import vote_sum
from filmfold.functions.text import distinct_tokens, genre_labels
from filmfold.scale.ranking import top_per_group

# Real labels are lowercase, so these sentinel values cannot collide with them.
ALL = "ALL"
NO_GENRE = "NONE"
NO_DECADE = "UNKNOWN"


def genre_decade_summary(catalog: DataFrame) -> DataFrame:
    """Aggregate movies, votes and ratings by genre and decade, with subtotals and a grand total.

    The all-genres total uses its own label, so it does not double-count multi-genre movies.
    """
    labels = F.when(F.size("labels") > 0, F.col("labels")).otherwise(F.lit([NO_GENRE]))
    decade = F.coalesce(
        (F.col("year") - F.pmod("year", 10)).cast("string"), F.lit(NO_DECADE)
    )
    return (
        catalog.withColumn("labels", genre_labels("genres"))
        .withColumn("genre", F.explode(F.array_append(labels, ALL)))
        .withColumn("decade", F.explode(F.array(decade, F.lit(ALL))))
        .groupBy("genre", "decade")
        .agg(
            F.count("*").alias("n_movies"),
            F.sum("rating_count").alias("n_votes"),
            F.avg("avg_rating").alias("mean_rating"),
            (F.sum(vote_sum()) / F.sum("rating_count")).alias("vote_mean"),
        )
    )


def top_movies_per_genre(
    catalog: DataFrame, k: int = 20, prior_votes: int = 25
) -> DataFrame:
    """Return the top ``k`` movies per genre by Bayesian average rating.

    Each movie is scored as if it had ``prior_votes`` additional votes at the global mean.
    """
    global_mean = catalog.agg(F.sum(vote_sum()) / F.sum("rating_count")).scalar()
    damped_rating = (vote_sum() + prior_votes * global_mean) / (
        F.col("rating_count") + prior_votes
    )
    scored = catalog.withColumn("damped_rating", damped_rating)
    movie_genres = scored.withColumn("genre", F.explode(genre_labels("genres")))
    ranked = top_per_group(
        movie_genres, ["genre"], [F.desc("damped_rating"), "movie_id"], k
    )
    return ranked.select(
        "genre", "rank", "movie_id", "title", "rating_count", "damped_rating"
    )


def title_word_ratings(catalog: DataFrame, min_movies: int = 5) -> DataFrame:
    """Compute the mean rating and mean vote count of the movies containing each title word."""
    global_mean = catalog.agg(F.avg("avg_rating")).scalar()
    return (
        catalog.withColumn("word", F.explode(distinct_tokens("title")))
        .groupBy("word")
        .agg(
            F.count("*").alias("n_movies"),
            F.avg("avg_rating").alias("mean_rating"),
            F.avg("rating_count").alias("mean_votes"),
        )
        .filter(F.col("n_movies") >= min_movies)
        .withColumn("rating_lift", F.try_divide("mean_rating", global_mean))
    )
