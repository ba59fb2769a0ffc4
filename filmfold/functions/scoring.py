"""Components of the recommendation score. A lower score is a better match."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmfold.functions.numbers import truncate_rating
from filmfold.functions.text import count_contained

# Weights per year of difference, whole rating point of difference, genre match and keyword match.
YEAR_POINTS = 5
RATING_POINTS = 10
GENRE_POINTS = -25
WORD_POINTS = -15


class KeywordRule(Enum):
    """Controls which of a request's keywords contribute to the score."""

    EVERY_WORD = "every-word"
    """Score each keyword found in the title; keywords repeated in the request count each time."""

    LAST_WORD = "last-word"
    """Match only the last keyword, weighted by the total number of keywords."""


def year_penalty(target_year: Column) -> Column:
    """Compute the penalty for the difference between a movie's year and the target year."""
    return YEAR_POINTS * F.abs(F.col("year").cast("long") - target_year)


def rating_penalty(target_rating: Column) -> Column:
    """Compute the penalty for the difference between the truncated mean rating and the target."""
    return RATING_POINTS * F.abs(truncate_rating().cast("long") - target_rating)


def genre_bonus(target_genre: Column) -> Column:
    """Compute the bonus for a genre substring match, e.g. the target "music" matches "musical"."""
    return GENRE_POINTS * F.col("genres").contains(target_genre).cast("long")


def keyword_bonus(keywords_col: str, max_keywords: int | None = None) -> Column:
    """Compute the bonus for keywords found in the title; ``max_keywords`` bounds the array size."""
    return WORD_POINTS * count_contained("title", keywords_col, max_keywords).cast(
        "long"
    )


def select_keywords(keywords: Column, rule: KeywordRule) -> Column:
    """Select the keywords to pass to ``keyword_bonus`` according to ``rule``."""
    if rule is KeywordRule.LAST_WORD:
        return F.array_repeat(F.try_element_at(keywords, F.lit(-1)), F.size(keywords))
    return keywords
