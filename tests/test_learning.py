"""Tests that models outperform a baseline on held-out data and handle edge cases."""

import re

import numpy as np
import pytest

from filmfold.learning import taste_segments, title_rating
from filmfold.learning.score_weights import fit_score_weights
from filmfold.sources.tables import Table
from tests.support import query_definition, frame, recorded_plans, rows

SPLIT_VOTES_SQL = """
    SELECT user_id, movie_id, rating, count(*) OVER (PARTITION BY user_id) >= 5
        AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, vote_id DESC) = 1
    FROM result"""


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def rmse(errors):
    return np.sqrt(np.mean(np.square(list(errors))))


def read_report(spark, output, name):
    return Table(spark, f"{output}/{name}_report").read().first()


def split_votes(data_dir):
    votes = query_definition(data_dir, "current_votes", SPLIT_VOTES_SQL)
    return [vote[:3] for vote in votes if not vote[3]], [
        vote[:3] for vote in votes if vote[3]
    ]


def test_segmentation_separates_users_differing_only_in_rare_labels(spark):
    common_labels = "|".join(f"common{n}" for n in range(63))
    movies = [(str(n), f"{common_labels}|rare{n // 5}") for n in range(40)]
    votes = [(user, str(5 * (user % 8) + n)) for user in range(160) for n in range(5)]
    shares = taste_segments.label_shares(
        frame(spark, movies, "movie_id STRING, genres STRING"),
        frame(spark, votes, "user_id BIGINT, movie_id STRING"),
    )
    assignments = {
        (user % 8, segment)
        for user, _, segment in rows(taste_segments.segment_users(shares))
    }
    assert len(assignments) == len({segment for _, segment in assignments}) == 8


def test_word_in_single_title_affects_prediction(spark):
    schema = (
        "title STRING, genres STRING, year INT, rating_count BIGINT, avg_rating DOUBLE"
    )
    train_df = frame(
        spark, [("plain", "", 2000, 9, 5.0)] * 20 + [("gem", "", 2000, 9, 10.0)], schema
    )
    test_df = frame(
        spark, [(title, "", 2000, 0, 0.0) for title in ("gem", "unseen")], schema
    )
    gem, unseen = rows(title_rating.predict(title_rating.fit(train_df), test_df))
    assert gem[-1] > unseen[-1] + 0.1


def test_score_weights_are_null_without_unique_solution(spark, catalog):
    votes = [(user, "02", 8 + user % 3) for user in range(9)]
    votes_df = frame(spark, votes, "user_id BIGINT, movie_id STRING, rating INT")
    assert (
        rows(fit_score_weights(catalog, votes_df), "weight", "n_examples")
        == [(None, 9)] * 4
    )


def test_labels_are_aggregated_after_partitioning_by_user(spark):
    movies = frame(
        spark, [("a", "x|y"), ("b", "x"), ("c", "")], "movie_id STRING, genres STRING"
    )
    votes = [(1, "a"), (1, "b"), (1, "unlisted"), (2, "c")]
    votes_df = frame(spark, votes, "user_id BIGINT, movie_id STRING")
    with recorded_plans() as plans:
        shares = taste_segments.label_shares(movies, votes_df, min_movies=2)
    assert rows(shares) == [(1, None, 2, 1.0), (1, "x", 2, 1.0), (1, "y", 2, 0.5)]
    assert not any(
        re.search(r"hashpartitioning\(user_id#\w+, label", plan) for plan in plans
    )
