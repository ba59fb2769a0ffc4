import random
from dataclasses import replace

import pytest

from filmfold.functions.scoring import KeywordRule
from filmfold.operators import recommend
from filmfold.operators.nearest import nearest_candidates
from filmfold.operators.recommend import Preference
from tests.samples import START
from tests.support import frame, get_physical_plan, rows

PREFERENCES = Preference(2000, 8.9, "ACTION", "home night")
EXPECTED_SCORES = {
    KeywordRule.EVERY_WORD: {
        "03": -30,
        "01": -25,
        "08": -25,
        "02": 10,
        "05": 30,
        "04": 65,
        "06": 130,
    },
    KeywordRule.LAST_WORD: {
        "01": -40,
        "08": -40,
        "03": -15,
        "02": -5,
        "05": 30,
        "04": 65,
        "06": 130,
    },
}


@pytest.mark.parametrize("rule", KeywordRule)
def test_single_and_batch_rankings(spark, catalog, rule):
    ranking = [
        (rank, *movie_score)
        for rank, movie_score in enumerate(EXPECTED_SCORES[rule].items(), 1)
    ]
    k_values = [-3, 0, 1, 3, 5000]
    for k in k_values:
        top_k = recommend.recommend(catalog, replace(PREFERENCES, rule=rule), k)
        assert rows(top_k, "rank", "movie_id", "score") == ranking[: max(k, 0)]

    raw_requests = [
        (k, START, "2000", "8.9", PREFERENCES.genre, PREFERENCES.words, str(k))
        for k in k_values
    ]
    requests = recommend.validate_requests(
        frame(spark, raw_requests, "recommend_requests")
    )
    answers = recommend.recommend_batch(catalog, requests, rule)
    assert rows(answers, "request_id", "rank", "movie_id", "score") == [
        (k, *row) for k in k_values for row in ranking[: max(k, 0)]
    ]


def test_small_top_k_avoids_global_sort(catalog):
    plan = get_physical_plan(recommend.recommend(catalog, PREFERENCES, 3))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_candidate_set_is_small_and_contains_top_k(spark):
    rng = random.Random(3)
    genres = ["drama", "music", "musical|drama", "war"]
    years = [rng.choice([2000, rng.randint(1900, 2020)]) for _ in range(3000)]
    movies = [
        (f"{n:04d}", year, rng.choice(genres), n % 10 + 0.5)
        for n, year in enumerate(years)
    ]
    movies += [
        ("far", -999_999_999, "rare", 2147483647.0),
        ("low", 2000, "rare", -2147483648.0),
    ]
    genres += ["", "rare"]
    requests = [
        (n, rng.randint(1880, 2040), rng.randint(-1, 11), rng.choice(genres), n + 1)
        for n in range(40)
    ]
    preference_schema = "wanted_year INT, wanted_rating INT, wanted_genre STRING"
    candidates = nearest_candidates(
        frame(
            spark, movies, "movie_id STRING, year INT, genres STRING, avg_rating DOUBLE"
        ),
        frame(spark, requests, f"asker BIGINT, {preference_schema}, depth INT"),
        ["movie_id"],
    )
    actual = rows(candidates, "asker", "score", "movie_id")
    for request_id, year, rating, genre, k in requests:
        scores = [
            (
                request_id,
                5 * abs(y - year)
                + 10 * abs(int(mean) - rating)
                - 25 * (genre in movie_genres),
                movie,
            )
            for movie, y, movie_genres, mean in movies
        ]
        assert [row for row in actual if row[0] == request_id][:k] == sorted(scores)[:k]
    assert len(actual) < 3 * sum(request[-1] for request in requests)
