"""Tests for reports on small synthetic datasets with hand-computed expected results."""

from datetime import date, timedelta

import pytest
from pytest import approx

from filmfold.plans import catalog, predict, recommend, reports, search, votes
from filmfold.sources.tables import Table
from tests.samples import MOVIE_LINES, RATING_LINES, START
from tests.support import rows, write_inputs

# The sample catalog's 12 ratings sum to 80, and its 7 per-movie means sum to 241/6.
MEAN_VOTE = 80 / 12
DAY = timedelta(days=1)


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes the sample inputs, adding or overriding the given tables."""
    files = {"movie_lines": MOVIE_LINES, "rating_lines": RATING_LINES}
    return lambda **overrides: write_inputs(tmp_path / "inputs", **files | overrides)


def build_vote_feed(*vote_specs):
    """Build vote feed rows from (user, movie, rating, days after START). START is a Sunday."""
    return [
        (n, *vote, START + days * DAY, START)
        for n, (*vote, days) in enumerate(vote_specs)
    ]


def test_rating_history(spark, tables):
    # 2,678,400 seconds are the 31 days of January 1970.
    lines = [
        "1::01::2::0",
        "1::01::4::2678399",
        "2::01::9::2678400",
        "3::01::1",
        "3::99::5::0",
    ]
    assert rows(reports.rating_history(spark, tables(rating_lines=lines))) == [
        ("01", date(1970, 1, 1), 2, 3.0, 2, 3.0),
        ("01", date(1970, 2, 1), 1, 9.0, 3, 5.0),
    ]


def test_rating_distribution(spark, small_dir):
    actual = {
        row[0]: row[1:] for row in rows(reports.rating_distribution(spark, small_dir))
    }
    assert actual["01"] == ([0, 0, 0, 0, 0, 0, 1, 1, 0, 0], 0, 7.5, 0.5)
    assert actual["03"] == ([0] * 8 + [1, 2], 0, 10.0, approx(2**0.5 / 3))
    assert actual["06"] == ([0] * 10, 1, 0.0, 0.0)


def test_one_vote_per_user_means(spark, tables):
    lines = ["a::1::9", "a::1::2::5", "b::1::3::7", "b::1::6::7", "::1::10::9"]
    result = reports.one_vote_per_user_means(spark, tables(rating_lines=lines))
    assert rows(result) == [("1", 4, 5.0, 2, 4.0)]


def test_genre_decade_summary(spark, small_dir):
    actual = {
        row[:2]: row[2:] for row in rows(reports.genre_decade_summary(spark, small_dir))
    }
    assert len(actual) == 7 + 6 + 2 + 1
    assert actual["ALL", "ALL"] == approx((7, 12, 241 / 42, MEAN_VOTE))
    assert actual["ALL", "1990"] == (3, 5, 5.0, 6.0)
    assert actual["NONE", "1990"] == (1, 1, 0.0, 0.0)
    assert actual["drama", "2000"] == approx((2, 4, 47 / 6, 8.75))


def test_top_movies_per_genre(spark, small_dir):
    action_movies = reports.top_movies_per_genre(spark, small_dir).filter(
        "genre = 'action'"
    )
    assert rows(action_movies, "rank", "movie_id", "damped_rating") == [
        (1, "03", approx((29 + 25 * MEAN_VOTE) / 28)),
        (2, "01", approx((15 + 25 * MEAN_VOTE) / 27)),
        (3, "08", approx((15 + 25 * MEAN_VOTE) / 27)),
    ]


def test_title_word_ratings(spark, tables):
    titles = ["Red Red", "Red Sea", "red sea", "RED Sea", "Sea Red", "Red,"]
    data_dir = tables(
        movie_lines=[f"{n}::{title} (2000)::" for n, title in enumerate(titles)],
        rating_lines=[f"1::{n}::{vote}" for n, vote in enumerate([4, 5, 6, 7, 8, 0])],
    )
    assert rows(reports.title_word_ratings(spark, data_dir)) == [
        ("red", 5, 6.0, 1.0, 1.2)
    ]


def test_trending_movies(spark, tables):
    feed = build_vote_feed(
        (1, "a", 2, 0), (1, "a", 4, 1), (2, "a", 6, 7), (1, "b", 1, 1), (1, "b", 3, 2)
    )
    feed += [feed[0], (9, 1, "b", 5, START + 8 * DAY, START)]
    assert rows(votes.trending_movies(spark, tables(vote_feed=feed))) == [
        (date(2024, 3, 4), 1, "a", 1, 1, 2.0),
        (date(2024, 3, 11), 1, "b", 2, 2, 2.0),
        (date(2024, 3, 11), 2, "a", 2, 1, 5.0),
    ]


def test_vote_bursts(spark, tables):
    baseline = [(1, "a", 2, -29), (1, "a", 4, -28)]
    bursts = [(n % 4, "a", 10 - day, day) for day in (0, 1) for n in range(10)]
    actual = rows(
        votes.vote_bursts(spark, tables(vote_feed=build_vote_feed(*baseline, *bursts)))
    )
    assert actual == [("a", START.date(), 10, 4, 1, 10.0, 8.0)]


def test_bias_adjusted_ratings(spark, tables):
    # Each rating is 3 from the mean, so the user and movie biases converge to b = (3 - b) / 6.
    data_dir = tables(vote_feed=build_vote_feed((1, "a", 8, 0), (2, "b", 2, 0)))
    assert rows(votes.bias_adjusted_ratings(spark, data_dir)) == [
        ("a", 1, 8.0, approx(5 + 3 / 7)),
        ("b", 1, 2.0, approx(5 - 3 / 7)),
    ]


def test_movie_walk_rank(spark, tables):
    # The weight of movie b converges to the fixed point w = 0.075 + 0.85 * ((1 - w) / 4 + w / 2).
    feed = build_vote_feed(
        (1, "a", 8, 0), (1, "b", 9, 0), (2, "a", 10, 0), (2, "c", 7, 0)
    )
    assert rows(votes.movie_walk_rank(spark, tables(vote_feed=feed))) == [
        ("a", 2, approx(40 / 63)),
        ("b", 1, approx(23 / 63)),
    ]


def test_predict_popularity(spark, tables):
    requests = [
        (1, START, "train", "action"),
        (2, START, "zzz", ""),
        (3, START, "a " * 13, ""),
    ]
    assert rows(
        predict.predict_popularity(spark, tables(predict_requests=requests))
    ) == [
        approx((1, 3, 7 / 3, 2.0, 49 / 36)),
        (2, 0, 0.0, 0.0, 0.0),
    ]


def test_catalog_changes(spark, tables):
    edits = [(1, START, "delete", "01"), (2, START, "upsert", "04::It (2005)::Sci-Fi")]
    feed = build_vote_feed((1, "07", 3, 0), (1, "02", 8, 0), (1, "05", 6, 0))
    assert rows(
        catalog.catalog_changes(spark, tables(movie_edits=edits, vote_feed=feed))
    ) == [
        ("01", "removed", "night train", None, 7.5, None),
        ("02", "rerated", "the last night", "the last night", 6.0, 7.0),
        ("04", "relisted", "thing", "it", 4.0, 4.0),
        ("07", "added", None, "unseen", None, 3.0),
    ]


def test_title_autocomplete(spark, small_dir):
    suggestions = search.title_autocomplete(spark, small_dir)
    filtered = suggestions.filter("prefix IN ('th', 'the ', 'night tr', 'night tra')")
    assert rows(filtered, "prefix", "rank", "movie_id", "n_movies") == [
        ("night tr", 1, "01", 2),
        ("night tr", 2, "08", 2),
        ("th", 1, "02", 2),
        ("th", 2, "04", 2),
        ("the ", 1, "02", 1),
    ]


def test_search_misses(spark, tables):
    searches = [
        (1, "UNSEEN"),
        (1, "unseen"),
        (None, "thing "),
        (2, "thing"),
        (2, ""),
        (2, None),
    ]
    log = [(n, START, *entry) for n, entry in enumerate(searches)] * 2
    actual = rows(search.search_misses(spark, tables(search_log=log)))
    assert actual == [("thing ", 1, 0, "unknown"), ("unseen", 2, 1, "excluded")]


def test_recommend_backtest(spark, tables, output):
    # Liking 01 ranks 08, 03, 02 and 05 first, whereas the popularity baseline ranks 03, 05, 08 and 02.
    feed = build_vote_feed(
        (1, "01", 9, 0), (1, "02", 9, 200), (2, "01", 9, 0), (3, "02", 9, 200)
    )
    scores = recommend.recommend_backtest(spark, tables(vote_feed=feed), output)
    assert rows(scores) == [approx((1, 1, 1, 0.5, 1, 0.4306766))]
    report = Table(spark, f"{output}/recommend_backtest_report").read()
    assert rows(report) == [approx((1, 1.0, 0.5, 1.0, 0.4306766))]
