import random
import re
from itertools import pairwise

import pytest

from filmfold.llm.licenses.scan import scan_licenses
from filmfold.llm.licenses.templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    read_templates,
)
from filmfold.llm.queries import license_scan
from tests.llm.support import (
    PYTHON_OPERATOR_PATTERN,
    add_conflicting_columns,
    read_sample_rows,
    table,
)
from tests.support import get_physical_plan, rows

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def find_best_matches(spark, texts, **options):
    scanned_rows = (
        scan_licenses(table(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        row.license_matches[0] if row.license_matches else None for row in scanned_rows
    ]


def test_detects_only_expected_notices_in_sample(spark, sample_dir):
    result = license_scan(spark, str(sample_dir))
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        names = sorted(
            name for notice, name in NOTICES.items() if notice in doc["text"]
        )
        expected.append((doc["doc_id"], ",".join(names)))
    assert rows(result, "doc_id", "licenses") == expected
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN.pattern}|Exchange", get_physical_plan(result)
    )


def test_detects_full_licenses_in_comments_with_spelling_variants(spark):
    templates = read_templates()
    variants = [text.upper().replace("LICENSE", "licence") for _, text in templates]
    commented = [
        f"// Copyright 2021 Example\n{text}".replace("\n", "\n// ") for text in variants
    ]
    matches = find_best_matches(spark, commented)
    assert [match.license for match in matches] == [name for name, _ in templates]


def generate_filler_text(n_words, seed):
    # Synthetic text for the tests.
    rng = random.Random(seed)
    return " ".join(
        rng.choices(["the", "of", "İzmir", "river", "software", "is", "or"], k=n_words)
    )


def test_detects_full_licenses_embedded_in_long_documents(spark):
    templates = read_templates()
    formatters = [
        lambda text: f"\n\n{text}\n\n",
        lambda text: f"\n{text}".replace("\n", "\r\n * "),
        lambda text: f" {' '.join(text.split())} ",
    ]
    cases = [
        (name, formatter(text)) for name, text in templates for formatter in formatters
    ]
    texts = [
        generate_filler_text(2_000, 1) + text + generate_filler_text(2_000, 2)
        for _, text in cases
    ]
    texts.append("\n".join(text for _, text in templates * 2))
    *case_rows, multi_license_row = (
        scan_licenses(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    for (name, text), row in zip(cases, case_rows, strict=True):
        assert {match.license for match in row.license_matches} == {name}
        best_match = row.license_matches[0]
        assert best_match.dice == 1 and re.findall(
            r"\w+", best_match.passage
        ) == re.findall(r"\w+", text)
    exact_matches = {
        match.license for match in multi_license_row.license_matches if match.dice == 1
    }
    assert exact_matches == {name for name, _ in templates}


def test_matches_multiline_notice_but_not_prefix_alone(spark):
    notices = [
        "Released under\nthe MIT\nLicense",
        "This work is licensed under the old house rules",
    ]
    texts = [
        f"{generate_filler_text(50, 1)}\n{notice}\n{generate_filler_text(50, 2)}"
        for notice in notices
    ]
    multiline_match, prefix_match = find_best_matches(spark, texts)
    assert multiline_match == ("MIT", 1.0, notices[0]) and prefix_match is None


def test_best_window_score_matches_brute_force(spark):
    rng = random.Random(2)
    template_words = [f"w{n}" for n in range(20)]
    template = Template(
        "L", " ".join(template_words[:10]) + "\n\n" + " ".join(template_words[10:])
    )

    def compute_dice(words):
        window_bigrams = set(pairwise(words))
        template_bigrams = set(pairwise(template_words))
        return (
            2
            * len(window_bigrams & template_bigrams)
            / (len(window_bigrams) + len(template_bigrams))
        )

    # Synthetic documents: the template with random deletions and insertions, surrounded by filler.
    docs = [[word for word in template_words if rng.random() > 0.1] for _ in range(60)]
    for words in docs:
        for n in range(8):
            words.insert(
                rng.choice([0, len(words), rng.randrange(len(words))]), f"x{n}"
            )
    matches = find_best_matches(
        spark, [" ".join(words) for words in docs], templates=[template]
    )
    for words, match in zip(docs, matches, strict=True):
        best_score = max(
            compute_dice(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        assert (match and match.dice) == (best_score if best_score >= 0.8 else None)


def test_size_filter_has_no_false_negatives(spark):
    rng = random.Random(1)

    def generate_text():
        return " ".join(rng.choices("abcde", k=rng.randint(0, 30)))

    def compute_dice(left, right):
        left = set(pairwise(left.split()))
        right = set(pairwise(right.split()))
        return 2 * len(left & right) / max(len(left) + len(right), 1)

    templates = [Template(f"L{index:02d}", generate_text()) for index in range(15)]
    texts = [generate_text() for _ in range(300)]
    for text, match in zip(
        texts, find_best_matches(spark, texts, templates=templates, min_dice=0.6)
    ):
        neg_score, name = min(
            (-compute_dice(text, template_text), name)
            for name, template_text in templates
        )
        assert (match and match[:2]) == (
            (name, -neg_score) if -neg_score >= 0.6 else None
        )


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    long_text = "some filler words " * 40_000 + f"and more. {notice} The end"
    docs = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, "MIT"),
        (4, long_text),
        *[(5, notice)] * 2,
    ]
    input_df = add_conflicting_columns(table(spark, docs))
    result = scan_licenses(input_df)
    assert result.columns == input_df.columns
    expected = [
        (None, ["MIT"]),
        (1, []),
        (2, []),
        (3, []),
        (4, ["MIT"]),
        *[(5, ["MIT"])] * 2,
    ]
    assert rows(result, "doc_id", "license_matches.license") == expected
    assert scan_licenses(table(spark, [])).collect() == []
    assert find_best_matches(spark, [notice], templates=[]) == [None]
    with pytest.raises(ValueError, match="min_dice"):
        scan_licenses(input_df, min_dice=0)
