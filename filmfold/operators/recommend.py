"""Recommendations: the movies closest to a wanted year, rating, genre and words.

Movies without a numeric year have no score and are never recommended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.functions import scoring, text
from filmfold.functions.numbers import parse_integer, parse_truncated
from filmfold.functions.scoring import KeywordRule
from filmfold.operators.grid import CELL_KEYS, find_nearby_cells, assign_grid_cells
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint, measure
from filmfold.scale.ranking import rank_all, top_per_group

ANSWER_COLUMNS = ("request_id", "rank", "movie_id", "title", "score")
RANKING_ORDER = ("score", "movie_id")
# Up to this k, every task keeps its best k movies and one task merges them.
SHORTLIST_LIMIT = 1_000


@dataclass(frozen=True)
class Preference:
    """What one person asks for. Year and rating are truncated; case does not matter."""

    year: float
    rating: float
    genre: str = ""
    words: str = ""
    rule: KeywordRule = KeywordRule.EVERY_WORD


def score_catalog(catalog: DataFrame, wish: Preference) -> DataFrame:
    """Every movie that has a year, with the four terms of its score and their sum."""
    words = scoring.select_keywords(
        text.words(text.normalize_text(F.lit(wish.words))), wish.rule
    )
    terms = {
        "year_term": scoring.year_penalty(F.lit(int(wish.year))),
        "rating_term": scoring.rating_penalty(F.lit(int(wish.rating))),
        "genre_term": scoring.genre_bonus(text.normalize_text(F.lit(wish.genre))),
        "keyword_term": scoring.keyword_bonus("words"),
    }
    scored = (
        catalog.filter("year IS NOT NULL").withColumn("words", words).withColumns(terms)
    )
    return scored.withColumn("score", sum(F.col(name) for name in terms)).drop("words")


def rank_catalog(catalog: DataFrame, wish: Preference) -> DataFrame:
    """The whole scored catalog with its ``rank``. Ties go to the smaller movie id."""
    return rank_all(checkpoint(score_catalog(catalog, wish)), RANKING_ORDER)


def recommend(catalog: DataFrame, wish: Preference, k: int) -> DataFrame:
    """The ``k`` best movies with their ``rank``: all if there are fewer, none if ``k`` < 1."""
    if k > SHORTLIST_LIMIT:
        return rank_catalog(catalog, wish).filter(F.col("rank") <= k)
    best = score_catalog(catalog, wish).orderBy(*RANKING_ORDER).limit(max(k, 0))
    # This window has no partitions, but sees only the short list.
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(*RANKING_ORDER)).cast("long")
    )


def validate_requests(forms: DataFrame) -> DataFrame:
    """Typed requests from typed-in forms, with the first ``problem`` that makes one unusable."""
    typed = forms.select(
        "request_id",
        parse_truncated(F.col("year_text")).alias("year"),
        parse_truncated(F.col("rating_text")).alias("rating"),
        parse_integer(F.col("k_text")).alias("k"),
        text.normalize_text("genre").alias("genre"),
        text.words(text.normalize_text("words")).alias("words"),
    )
    problems = (
        F.when(F.col(name).isNull(), f"bad_{name}") for name in ("year", "rating", "k")
    )
    return typed.withColumn("problem", F.coalesce(*problems))


def invalid_forms(forms: DataFrame) -> DataFrame:
    """The forms that cannot be answered, as they were typed, each with its ``problem``."""
    problems = validate_requests(forms).filter(F.col("problem").isNotNull())
    return forms.join(problems.select("request_id", "problem"), "request_id")


def recommend_batch(
    catalog: DataFrame, requests: DataFrame, rule: KeywordRule = KeywordRule.EVERY_WORD
) -> DataFrame:
    """The ``k`` best catalog rows, with ``rank`` and ``score``, for each usable checked request.

    Bonuses only lower a score, so the distance of a request's ``k``-th nearest movie is a ``bar``
    that its best ``k`` all meet. A request is joined only to the cells of the grid from which its
    bonuses can reach that bar, and only movies that do reach it are ranked.
    """
    askers = (
        requests.filter("problem IS NULL AND k > 0")
        .withColumn("words", scoring.select_keywords(F.col("words"), rule))
        .selectExpr(
            "request_id",
            "year AS wanted_year",
            "rating AS wanted_rating",
            "genre AS wanted_genre",
            "words",
            "k AS depth",
            f"-({scoring.GENRE_POINTS}L + {scoring.WORD_POINTS}L * size(words)) AS slack",
        )
    )
    movies = assign_grid_cells(catalog)
    # Long requests are answered apart, so that one of them does not slow all the others down.
    is_long = F.expr(
        f"depth > {SHORTLIST_LIMIT} OR size(words) > {text.MAX_UNROLLED_ELEMENTS}"
    )
    reachable = measure(
        _cells_within_threshold(movies, askers),
        usual_depth=F.max(F.when(~is_long, F.col("depth"))),
        usual_words=F.max(F.when(~is_long, F.size("words"))),
        long_depth=F.max(F.when(is_long, F.col("depth"))),
    )

    def best(which: Column, k: int, most_words: int | None) -> DataFrame:
        cells = reachable.derive(reachable.frame.filter(which))
        candidates = _score_candidates(skew_join(movies, cells, CELL_KEYS), most_words)
        return top_per_group(candidates, ["request_id"], RANKING_ORDER, k)

    most = reachable.figures
    ranked = best(~is_long, most["usual_depth"] or 1, most["usual_words"])
    if most["long_depth"]:
        ranked = ranked.unionByName(best(is_long, most["long_depth"], None))
    return ranked.filter("rank <= depth").select(
        "request_id", "rank", *catalog.columns, "score"
    )


def recommend_best(catalog: DataFrame, forms: DataFrame) -> DataFrame:
    """The single best catalog row for each form with a readable year and rating, whatever its k."""
    return recommend_batch(
        catalog, validate_requests(forms.withColumn("k_text", F.lit("1")))
    )


def compare_word_rules(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """The recommendations under the last-word rule, and whether the usual rule gives them too.

    Each request is asked once per rule in a single batch, so that the catalog is searched once.
    """

    def asked_under(rule: KeywordRule) -> DataFrame:
        key = F.struct(F.col("request_id").alias("id"), F.lit(rule.value).alias("rule"))
        words = scoring.select_keywords(F.col("words"), rule)
        return requests.withColumns({"request_id": key, "words": words})

    both = asked_under(KeywordRule.EVERY_WORD).unionByName(
        asked_under(KeywordRule.LAST_WORD)
    )
    n_rules = F.count("*").over(Window.partitionBy("request_id.id", "movie_id"))
    return (
        recommend_batch(catalog, both)
        .withColumn("also_recommended", n_rules == 2)
        .filter(F.col("request_id.rule") == KeywordRule.LAST_WORD.value)
        .withColumn("request_id", F.col("request_id.id"))
        .select("request_id", "rank", "movie_id", "score", "also_recommended")
    )


def _cells_within_threshold(movies: DataFrame, askers: DataFrame) -> DataFrame:
    """Each asker with its ``bar`` and the cells whose movies could meet it."""
    own = Window.partitionBy("request_id")
    n_as_near = F.sum("n_in_cell").over(own.orderBy("distance"))
    at_depth = F.expr("min(if(n_as_near >= depth, distance, NULL))").over(own)
    return (
        find_nearby_cells(movies, askers)
        .withColumn("n_as_near", n_as_near)
        .withColumn("bar", F.coalesce(at_depth, F.max("distance").over(own)))
        .filter("distance - slack <= bar")
        .select(
            "request_id",
            "wanted_genre",
            "words",
            "depth",
            *CELL_KEYS,
            "distance",
            "bar",
        )
    )


def _score_candidates(pairs: DataFrame, most_words: int | None) -> DataFrame:
    """Score pairs of movie and asker. Titles are searched only where all words would be enough."""
    wordless = F.col("distance") + scoring.genre_bonus(F.col("wanted_genre"))
    return (
        pairs.filter(wordless + scoring.WORD_POINTS * F.size("words") <= F.col("bar"))
        .withColumn("score", wordless + scoring.keyword_bonus("words", most_words))
        .filter("score <= bar")
        .drop("wanted_genre", "words", "distance", "bar")
    )
