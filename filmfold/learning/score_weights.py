"""Fit the recommender's year, rating and genre weights to observed user votes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions.numbers import truncate_rating
from filmfold.operators.personal import taste_profiles, profiles_to_preferences
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint

TERMS = ("intercept", "year_gap", "rating_gap", "genre_match")


def fit_score_weights(catalog: DataFrame, current_votes: DataFrame) -> DataFrame:
    """Regress votes on taste profile features and return each term's least-squares ``weight``.

    Spark aggregates the normal equations as integers, and they are solved with rational arithmetic.
    The weights are therefore exact, and are null if and only if there is no unique solution.
    """
    grouped_examples = (
        _build_training_examples(
            catalog, checkpoint(current_votes.select("user_id", "movie_id", "rating"))
        )
        .groupBy(*TERMS)
        .agg(F.count("*").alias("n_votes"), F.sum("rating").alias("rating_sum"))
    )
    decimal_terms = [F.col(term).cast("decimal(12,0)") for term in TERMS]
    columns = [term * F.col("n_votes") for term in decimal_terms] + [
        F.col("rating_sum")
    ]
    sums = grouped_examples.agg(
        *(
            F.array(*(F.sum(row * column) for column in columns))
            for row in decimal_terms
        )
    )
    equations = [[Fraction(total or 0) for total in row] for row in sums.first()]

    weights = _solve_normal_equations(equations) or [None] * len(TERMS)
    rows = (
        F.struct(
            F.lit(term).alias("term"), F.lit(weight).cast("double").alias("weight")
        )
        for term, weight in zip(TERMS, weights, strict=True)
    )
    n_examples = F.lit(int(equations[0][0])).cast("long").alias("n_examples")
    return catalog.sparkSession.range(1).select(F.inline(F.array(*rows)), n_examples)


def _build_training_examples(catalog: DataFrame, votes: DataFrame) -> DataFrame:
    movies = catalog.select("movie_id", "year", "genres", "avg_rating").dropna(
        subset="year"
    )
    preferences = profiles_to_preferences(taste_profiles(catalog, votes))
    return skew_join(
        skew_join(votes, movies, "movie_id"), preferences, "user_id"
    ).select(
        "rating",
        F.lit(1).alias("intercept"),
        F.abs(F.col("year").cast("long") - F.col("wanted_year")).alias("year_gap"),
        F.abs(truncate_rating().cast("long") - F.col("wanted_rating")).alias(
            "rating_gap"
        ),
        F.col("genres")
        .contains(F.col("wanted_genre"))
        .cast("int")
        .alias("genre_match"),
    )


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[float] | None:
    """Solve by Gauss-Jordan elimination, or return None if the system is singular.

    Normal equations have a zero pivot only if they are singular, so no row swaps are needed.
    """
    for index in range(len(equations)):
        pivot = equations[index][index]
        if pivot == 0:
            return None
        pivot_row = [value / pivot for value in equations[index]]
        equations = [
            [
                value - row[index] * scaled
                for value, scaled in zip(row, pivot_row, strict=True)
            ]
            for row in equations
        ]
        equations[index] = pivot_row
    return [float(row[-1]) for row in equations]
