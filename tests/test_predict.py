import pytest

from filmfold.operators import subsets
from filmfold.plans import predict as queries
from tests.support import assert_matches_definition, frame, rows

# (title, genres, best-subset prediction, all-tokens prediction with first-token fallback)
PREDICTION_CASES = [
    ("night", "", "6.50", "6.50"),
    ("Night Train", "ACTION", "7.00", "7.00"),
    ("night train", "western", "7.00", "7.00"),
    ("ginth", "sci-fi", "4.00", "4.00"),
    ("ginth", "western", "5.67", "5.67"),
    ("zzz", "drama", "0.00", "0.00"),
    ("night zzz", "drama", "6.00", "6.00"),
    ("home night", "drama", "6.00", "0.00"),
    ("last night train", "drama", "7.00", "0.00"),
    ("summer last train", "", "8.00", "0.00"),
    ("", "", "5.17", "5.17"),
    ("night " * 12, "", None, "6.50"),
]


def test_size_first_strategy_selects_same_subsets(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(subsets, "ONE_PASS_WORK", 0)
    assert_matches_definition(
        queries.best_subsets(spark, awkward_dir), "best_subsets", awkward_dir
    )
