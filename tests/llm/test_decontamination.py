import hashlib
import random
import re
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from filmfold.llm.decontamination.overlap import (
    decontaminate,
    longest_matches,
    with_overlap,
)
from filmfold.llm.decontamination.suffix_array import END_MARKER, SuffixArray
from filmfold.llm.queries import benchmark_overlap
from tests.llm.support import (
    ascii_lower,
    add_conflicting_columns,
    generate_random_words,
    read_sample_rows,
    table,
)
from tests.support import get_physical_plan, rows

ITEM_SCHEMA = "item_id long, text string"
FIELDS = [
    "doc_id",
    "overlap.n_words",
    "overlap.n_hit",
    "overlap.item_ids",
    "overlap.contaminated",
]


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(docs, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[start : start + 13], set()).add(str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def longest_common_span_length(left, right):
    return (
        SequenceMatcher(
            None, split_normalized_words(left), split_normalized_words(right), False
        )
        .find_longest_match()
        .size
    )


@pytest.fixture(scope="module")
def repetitive():
    """Documents and benchmark items drawn from a tiny vocabulary to produce all kinds of overlap."""
    rng = random.Random(8)

    def generate_text(n_words):
        words = rng.choices(["a", "A", "b", "é", "É"], [12, 6, 6, 1, 1], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    docs = [(n, generate_text(rng.randint(0, 150))) for n in range(60)]
    return docs, [
        (n, generate_text(rng.choice([0, 6, 9, 12, 13, 14, 30]))) for n in range(25)
    ]


def test_sample_contamination_matches_brute_force(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    ]
    items = [tuple(item.values()) for item in read_sample_rows(sample_dir, "benchmark")]
    expected = [
        (
            *doc_stats,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *doc_stats, ids, contaminated in brute_force_contamination(docs, items)
    ]
    result = benchmark_overlap(spark, str(sample_dir))
    assert [row[:6] for row in rows(result)] == expected
    assert "Exchange" not in get_physical_plan(result)


@given(st.lists(st.lists(st.integers(1, 3), max_size=30), min_size=1, max_size=5))
def test_suffixes_are_sorted(texts):
    words = [word for text in texts for word in (*text, END_MARKER)]
    expected = sorted(
        range(len(words)),
        key=lambda start: words[start : words.index(END_MARKER, start)],
    )
    assert SuffixArray(np.array(words)).suffixes.tolist() == expected


@pytest.mark.parametrize("shard_bytes", [1, 1 << 20])
def test_overlap_is_independent_of_shard_size(spark, repetitive, shard_bytes):
    docs, items = repetitive
    result = with_overlap(
        table(spark, docs), table(spark, items, ITEM_SCHEMA), shard_bytes=shard_bytes
    )
    actual = rows(result, *FIELDS, "overlap.longest_match")
    assert [row[:-1] for row in actual] == list(brute_force_contamination(docs, items))
    expected_lengths = [
        max(longest_common_span_length(text, item) for _, item in items)
        for _, text in docs
    ]
    assert [row[-1] for row in actual] == expected_lengths


def test_returns_longest_match_and_offsets_per_item(spark, repetitive):
    docs, items = map(dict, repetitive)
    matches = longest_matches(
        table(spark, docs.items()), table(spark, items.items(), ITEM_SCHEMA), 2_000
    )
    assert matches.count() == sum(map(bool, items.values()))
    for item_id, length, item_offset, doc_id, doc_offset in matches.collect():
        item = items[int(item_id)]
        assert length == max(
            longest_common_span_length(text, item) for text in docs.values()
        )
        assert (
            split_normalized_words(item)[item_offset:][:length]
            == split_normalized_words(docs[doc_id])[doc_offset:][:length]
        )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    question, essay = (" ".join(generate_random_words(rng, n)) for n in (13, 3_000))
    items = [
        *[(1, question)] * 2,
        (None, "nameless item"),
        (2, None),
        (3, "?!"),
        (4, essay),
    ]
    docs = [
        (None, question),
        (1, None),
        (2, ""),
        (3, "Nameless item"),
        (3, "Nameless item"),
    ]
    docs += [
        (4, question + " x" * 247),
        (5, question + " x" * 248),
        (6, "x " * 400_000 + essay),
    ]
    docs_df = add_conflicting_columns(table(spark, docs))
    benchmark_df = add_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    assert rows(
        with_overlap(docs_df, benchmark_df), *FIELDS, "overlap.longest_match"
    ) == [
        (None, 13, 13, ["1"], True, 13),
        (1, 0, 0, [], False, 0),
        (2, 0, 0, [], False, 0),
        *[(3, 2, 2, [], True, 2)] * 2,
        (4, 260, 13, ["1"], True, 13),
        (5, 261, 13, ["1"], False, 13),
        (6, 403_000, 3_000, ["4"], False, 3_000),
    ]
    clean_df = decontaminate(docs_df, benchmark_df)
    assert (clean_df.columns, rows(clean_df, "doc_id")) == (
        docs_df.columns,
        [(1,), (2,), (5,), (6,)],
    )
    assert get_physical_plan(clean_df).count("search_suffix_arrays") == 1
    assert decontaminate(docs_df, table(spark, [], ITEM_SCHEMA)).count() == len(docs)
    assert decontaminate(table(spark, []), benchmark_df).collect() == []
