from filmfold.operators.catalog import build_catalog, catalog_exclusions
from filmfold.operators.duplicates import duplicate_listings
from filmfold.operators.parsing import parse_movies, parse_ratings
from tests.samples import MOVIE_LINES, RATING_LINES
from tests.support import frame, get_physical_plan, rows


def parse_inputs(spark, movie_lines, rating_lines):
    movies_df = parse_movies(frame(spark, movie_lines, "movie_lines"))
    return movies_df, parse_ratings(frame(spark, rating_lines, "rating_lines"))


def test_average_rating_includes_every_vote(catalog):
    expected = {
        "01": 7.5,
        "02": 6.0,
        "03": 29 / 3,
        "04": 4.0,
        "05": 5.5,
        "06": 0.0,
        "08": 7.5,
    }
    assert dict(rows(catalog, "movie_id", "avg_rating")) == expected


def test_catalog_and_exclusions_reconcile_with_input(spark):
    movies_df, ratings_df = parse_inputs(
        spark, [*MOVIE_LINES, MOVIE_LINES[0]], RATING_LINES
    )
    excluded = rows(catalog_exclusions(movies_df, ratings_df))
    assert excluded == [
        ("01", "repeated_id", 2, 1, 2),
        ("07", "unrated", 1, 1, 0),
        ("1", "unknown_movie", 0, 0, 1),
        ("99", "unknown_movie", 0, 0, 1),
    ]
    included = rows(build_catalog(movies_df, ratings_df), "rating_count")
    assert sum(row[-1] for row in included + excluded) == len(RATING_LINES)


def test_votes_are_partially_aggregated_before_single_shuffle(spark):
    plan = get_physical_plan(
        build_catalog(*parse_inputs(spark, MOVIE_LINES, RATING_LINES))
    )
    assert "partial_sum(rating" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_groups_duplicates_transitively_and_excludes_sequels(spark):
    # Synthetic listings with intentional typos.
    titles = [
        "Night Train",
        "Night Trains",
        "Night Brains",
        "NIGHT TRAIN",
        "Night Train2",
    ]
    listings = [f"{n}::{title} (1999)::Drama" for n, title in enumerate(titles)]
    votes = [f"1::{n}::{n + 5}" for n in (0, 1, 2, 2, 3, 4)]
    duplicates_df = duplicate_listings(
        build_catalog(*parse_inputs(spark, listings, votes))
    )
    assert rows(duplicates_df) == [(str(n), "2", 4, 5, 6.6) for n in range(4)]
