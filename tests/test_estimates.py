"""Tests that approximate results stay within their stated error bounds."""

import math
import random

import pytest

from filmfold.operators import sketches
from filmfold.operators.similar_voters import BUCKET_ROOM, similar_voters
from filmfold.plans import reports
from tests.samples import START
from tests.support import query_definition, frame, rows


def test_quantiles(spark, either_dir):
    select = "SELECT unnest(labels || ['ALL']), avg_rating, rating_count FROM result"
    movies = query_definition(either_dir, "catalog_labels", select)
    estimates = rows(reports.approx_catalog_quantiles(spark, either_dir))
    assert len(estimates) == len(sketches.PERCENTILES) * len(
        {movie[0] for movie in movies}
    )
    for genre, percent, n_movies, *quantiles in estimates:
        for column, estimate in enumerate(quantiles, 1):
            values = [movie[column] for movie in movies if movie[0] == genre]
            assert len(values) == n_movies
            assert estimate in values
            assert (
                100 * sum(value < estimate for value in values)
                <= (percent + 0.5) * n_movies
            )
            assert (
                100 * sum(value <= estimate for value in values)
                >= (percent - 0.5) * n_movies
            )


def test_voter_reach(spark, either_dir):
    labels = dict(
        query_definition(
            either_dir, "catalog_labels", "SELECT movie_id, labels FROM result"
        )
    )
    votes = query_definition(
        either_dir, "valid_votes", "SELECT user_id, movie_id, rated_at FROM result"
    )
    voters = {}
    for user, movie, rated_at in votes:
        for genre in labels.get(movie, []):
            for period in (f"{rated_at:%Y-%m}", f"{rated_at:%Y}", "ALL"):
                voters.setdefault((genre, period), []).append(user)
    estimates = rows(reports.approx_voter_reach(spark, either_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(users)) for key, users in voters.items()
    )
    for genre, period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(voters[genre, period])), rel=0.05, abs=3
        )


def test_top_searches_from_search_log(spark, either_dir):
    counts = dict(
        query_definition(
            either_dir, "logged_queries", "SELECT query, n_searches FROM result"
        )
    )
    assert_top_searches_within_tolerance(
        rows(reports.approx_top_searches(spark, either_dir)), counts
    )


def test_top_searches_with_more_distinct_queries_than_counters(spark):
    counts = {"hot": 30_000, "just in": 190, "too rare": 85}
    counts |= dict.fromkeys(map(str, range(60_000)), 1)
    texts = [text for text, count in counts.items() for _ in range(count)]
    random.Random(1).shuffle(texts)
    searches = [
        (search_id, START, None, text.upper()) for search_id, text in enumerate(texts)
    ]
    log = frame(spark, searches + searches[:9000], "search_log")
    assert_top_searches_within_tolerance(rows(sketches.top_searches(log)), counts)


def assert_top_searches_within_tolerance(estimates, counts):
    total = sum(counts.values())
    frequent = {query for query, count in counts.items() if count >= 0.002 * total}
    assert frequent <= {query for query, _, _ in estimates}
    for query, estimate, n_total in estimates:
        assert n_total == total
        assert counts[query] >= 0.001 * total
        assert abs(estimate - counts[query]) <= 0.001 * total


@pytest.mark.usefixtures("either_layout")
@pytest.mark.parametrize(("bucket_room", "missed"), [(BUCKET_ROOM, 0.05), (0, 0)])
def test_similar_voters(spark, monkeypatch, bucket_room, missed):
    monkeypatch.setattr("filmfold.operators.similar_voters.BUCKET_ROOM", bucket_room)
    # Cover pairs exactly at the Jaccard threshold, duplicate sets, and a user who rates nearly every movie.
    starts = [start + shift for start in range(20, 3000, 20) for shift in (0, 3)]
    movie_sets = [{0, *range(start, start + 11)} for start in starts]
    movie_sets += [movie_sets[0]] * 5 + [set(range(9))] * 2 + [set(range(3000))]
    exact_pairs = {
        (
            a,
            b,
            len(movies_a & movies_b),
            len(movies_a & movies_b) / len(movies_a | movies_b),
        )
        for a, movies_a in enumerate(movie_sets)
        for b, movies_b in enumerate(movie_sets)
        if a < b and min(len(movies_a), len(movies_b)) >= 10
        if 5 * len(movies_a & movies_b) >= 3 * len(movies_a | movies_b)
    }
    votes = [
        (user, str(movie)) for user, movies in enumerate(movie_sets) for movie in movies
    ]
    actual = rows(
        similar_voters(frame(spark, votes, "user_id BIGINT, movie_id STRING"))
    )
    assert len(actual) == len(set(actual))
    assert set(actual) <= exact_pairs
    assert len(exact_pairs) - len(actual) <= math.ceil(missed * len(exact_pairs))


def test_similar_voters_avoids_all_pairs_comparison_on_popular_movies(spark):
    # 30,000 users share eight popular movies and have three more each (Jaccard 4/7). Each odd user shares
    # one of the three with the previous user (Jaccard 9/13). Most pairs would collide in some LSH band.
    rare_movies = "array(concat('a', id div 2), concat('b', id), concat('c', id))"
    movies = f"explode(concat(split('12345678', ''), {rare_movies})) AS movie_id"
    actual = rows(
        similar_voters(spark.range(30_000).selectExpr("id AS user_id", movies))
    )
    exact_pairs = {(user, user + 1, 9, 9 / 13) for user in range(0, 30_000, 2)}
    assert set(actual) <= exact_pairs
    assert len(actual) >= 0.99 * len(exact_pairs)
