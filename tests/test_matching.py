"""Tests for substring, character and edit-distance joins against a brute-force reference."""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmfold.operators import substrings
from filmfold.operators.characters import containing_characters
from filmfold.operators.edit_distance import edit_distance_join
from tests.support import frame, get_physical_plan, recorded_plans, rows

ALPHABET = "ab é🎬%\0"
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=30, max_size=60, unique=True)
JOINS = {
    substrings.containing: lambda text, phrase: phrase in text,
    substrings.containing_tokens: lambda text, phrase: all(
        t in text for t in phrase.split(" ")
    ),
    containing_characters: lambda text, phrase: set(phrase) <= set(text),
}


def assert_join_matches_reference(spark, join, texts, phrases):
    texts_df = frame(spark, texts, "text STRING")
    phrases_df = frame(spark, phrases, "phrase STRING")
    expected = sorted(
        pair for pair in itertools.product(texts, phrases) if JOINS[join](*pair)
    )
    assert (
        rows(join(texts_df, "text", phrases_df, "phrase"), "text", "phrase") == expected
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("join", JOINS)
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS)
def test_random_texts(spark, join, texts):
    assert_join_matches_reference(
        spark, join, texts + texts[:3], {*texts, *(text[1:-1] for text in texts)}
    )


@pytest.mark.usefixtures("either_layout")
@pytest.mark.parametrize("join", JOINS)
def test_long_repetitive_and_frequent_texts(spark, join, monkeypatch):
    monkeypatch.setattr(substrings, "FEW_PHRASES", 0)
    texts = [
        "",
        "a" * 300,
        "ab" * 500 + "é",
        *(f"the night of {n}" for n in range(150)),
    ]
    phrases = ["", " ", "bé", "a" * 299, "a" * 301, "night the", *texts[100:]]
    assert_join_matches_reference(spark, join, texts, phrases)


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_in_dense_and_sparse_buckets(spark, limit):
    rng = random.Random(limit)

    def generate_texts():
        suffixes = (
            "".join(rng.choices("ab🎬", k=rng.randint(0, 8))) for _ in range(500)
        )
        return {
            rng.choice(["", "the ", "the ", "the "]) + suffix for suffix in suffixes
        }

    left_texts = generate_texts() | {"x" + "long " * 20}
    right_texts = generate_texts() | {"long " * 20}
    pairs = (
        (left, right, edit_distance(left, right))
        for left in left_texts
        for right in right_texts
    )
    left_df = frame(spark, left_texts, "a STRING")
    right_df = frame(spark, right_texts, "b STRING")
    matches = edit_distance_join(left_df, "a", right_df, "b", limit)
    assert rows(matches, "a", "b", "distance") == sorted(
        pair for pair in pairs if pair[2] <= limit
    )


def test_dense_bucket_is_split_without_enumerating_variants(spark):
    titles = [f"the {n:04d}" for n in range(0, 4000, 13)]
    pairs = (
        (left, right, edit_distance(left, right)) for left in titles for right in titles
    )
    left_df = frame(spark, titles, "a STRING")
    right_df = frame(spark, titles, "b STRING")
    with recorded_plans() as plans:
        matches = edit_distance_join(left_df, "a", right_df, "b", 2)
    assert rows(matches, "a", "b", "distance") == sorted(
        pair for pair in pairs if pair[2] <= 2
    )
    assert not any(
        "explode(sequence(" in plan for plan in (*plans, get_physical_plan(matches))
    )


def test_character_join_uses_bitmasks_and_matches_rare_characters_exactly(spark):
    texts = frame(spark, ["", "night 2", "thing", "thing é", "thing ü"], "text STRING")
    phrases = frame(spark, ["2 nigh", "night", "é night"], "phrase STRING")
    matches = containing_characters(texts, "text", phrases, "phrase")
    assert rows(matches.filter("phrase != 'night'")) == [
        ("2 nigh", "night 2"),
        ("é night", "thing é"),
    ]
    assert matches.count() == 6
    assert "Contains(" not in get_physical_plan(matches)
