import random
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from filmfold.llm.minhash import dedup
from filmfold.llm.minhash.dedup import (
    DedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from filmfold.llm.minhash.sketches import Banding, sketch
from filmfold.llm.queries import NEAR_DUPLICATES_SQL, minhash_duplicates
from filmfold.scale.workers import distribute_library
from tests.llm.support import (
    ascii_lower,
    add_conflicting_columns,
    generate_random_words,
    find_connected_components,
    run_reference_sql,
    table,
    words_of,
)
from tests.support import rows


def brute_force_clusters(texts):
    tokenized_texts = [words_of(ascii_lower(text)) for text in texts]
    shingles = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w)))}
        for w in tokenized_texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_random_words(rng, 1)[0]
    return words


def generate_near_duplicate_texts():
    """Generate near-threshold variants, near duplicates, a transitive chain, and texts sharing a passage."""
    rng = random.Random(5)
    original, passage, chain = (generate_random_words(rng, n) for n in (120, 70, 300))
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(120)
    ]
    shared_passage_docs = [
        passage + generate_random_words(rng, rng.randint(8, 40)) for _ in range(90)
    ]
    near_duplicates = [
        apply_random_edits(rng, words, 2)
        for words in variants[:25] + shared_passage_docs[:25]
    ]
    sliding_windows = [chain[start : start + 100] for start in range(0, 200, 10)]
    texts = [
        " ".join(words)
        for words in variants + shared_passage_docs + near_duplicates + sliding_windows
    ]
    rng.shuffle(texts)
    return texts


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    result = minhash_duplicates(spark, str(sample_dir))
    assert rows(result) == run_reference_sql(sample_dir, NEAR_DUPLICATES_SQL)


def test_clusters_of_overlapping_texts_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    assert rows(
        find_near_duplicates(table(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


@pytest.mark.usefixtures("no_broadcast")
def test_tiling_large_candidate_groups_preserves_clusters(spark):
    texts = generate_near_duplicate_texts()
    result = find_near_duplicates(
        table(spark, enumerate(texts)), DedupSettings(tile_shingles=2_000)
    )
    assert rows(result) == brute_force_clusters(texts)


def test_tokenization_shingling_and_threshold_edge_cases(spark):
    words = generate_random_words(random.Random(2), 60_000)
    texts = [" ".join(words[:n]) for n in (10, 12)] + [
        " ".join(words[20:n]) for n in (98, 124)
    ]
    texts += [
        "a b",
        "A\t\n B ",
        "b a",
        "a b c",
        "É",
        "é",
        "a b",
        "a\x00",
        "a",
        "x " * 9,
        "x " * 5,
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        *(" ".join(words[:n]) for n in (60_000, 59_991, 30_000)),
    ]
    assert rows(
        find_near_duplicates(table(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


def test_large_cluster_avoids_quadratic_edge_count(spark):
    rng = random.Random(7)
    original = generate_random_words(rng, 200)
    docs_df = table(
        spark,
        [(n, " ".join(apply_random_edits(rng, original, 1))) for n in range(1_500)],
    )
    with mock.patch.object(
        dedup, "connected_components", wraps=dedup.connected_components
    ) as spy:
        assert rows(find_near_duplicates(docs_df).filter("kept"), "doc_id") == [(0,)]
    assert spy.call_args.args[0].count() < 10 * 1_500


def test_half_key_collision_rate_matches_banding_recall(spark):
    distribute_library(spark)
    rng, banding = random.Random(9), Banding()
    base_docs = [generate_random_words(rng, 64) for _ in range(600)]
    texts = [(" ".join(words[:44]), " ".join(words[20:])) for words in base_docs]
    pairs_df = table(spark, texts, "a string, b string")
    half_keys = pairs_df.select(
        *(sketch(F.col(side), banding)["halves"] for side in "ab")
    ).collect()
    collisions = [
        bool({*a[:20]} & {*b[:20]} and {*a[20:]} & {*b[20:]}) for a, b in half_keys
    ]
    assert sum(collisions) / len(collisions) == pytest.approx(
        banding.recall(1 / 3), abs=0.06
    )
    assert banding.recall(0.75) > 0.9999


def test_handles_edge_case_rows(spark):
    docs = [
        (None, "one two"),
        (4, "One two"),
        (4, "One two"),
        (4, "one  two"),
        (9, "one two"),
    ]
    docs += [(None, "alone"), (4, "another text"), (5, None), (6, None)]
    input_df = add_conflicting_columns(table(spark, docs))
    assert rows(find_near_duplicates(input_df), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 4, False),
        *[(4, 4, True)] * 4,
        (5, 5, True),
        (6, 6, True),
        (9, 4, False),
    ]
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (4,), (4,), (5,), (6,)]


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []
