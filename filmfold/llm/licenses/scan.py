"""Licence detection using the Dice coefficient of word bigrams and only built-in Spark functions.

For the Dice coefficient 2|A∩T| / (|A| + |T|) to reach t, each set and the intersection must be at
least t / (2 - t) times the size of the other set. This bound prunes templates first by their overlap
with the document, then by their size relative to each passage, with no false negatives. The scan is
a single projection, so it needs no shuffle regardless of skew.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.llm.common.columns import let
from filmfold.llm.licenses.templates import Template, standard_templates

WORD = r"[\p{L}\p{N}]+"
# A raw word plus trailing separators. Lowercasing İ adds a combining mark that ends the word.
RAW_WORD = r"(?:[\p{L}\p{N}&&[^İ]]*+İ|[\p{L}\p{N}]++)[^\p{L}\p{N}]*+"
TRAILING_SEPARATORS = r"(?<=[\p{L}\p{N}])[^\p{L}\p{N}]++\z"
# Normalises British spellings in licence texts to American ones.
SPELLING_REPLACEMENTS = {"licenc": "licens", "authoris": "authoriz"}
LINE_OR_SENTENCE_END = r"[.!?]\s|\n"
# Delimiters for paragraphs (a line with no words, such as an empty comment), lines and sentences.
PASSAGE_BREAKS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s", LINE_OR_SENTENCE_END)
# Floating-point tolerance, so a size exactly on the bound is not filtered out.
EPSILON = 1e-9
TEMPLATES_SCHEMA = "array<struct<license: string, bigrams: array<bigint>, length: int, notice: boolean>>"
WINDOWS_SCHEMA = (
    "array<struct<distance: double, license: string, start: int, length: int>>"
)
MATCHES_SCHEMA = "array<struct<license: string, dice: double, passage: string>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Add ``license_matches``: the passages of ``text`` that match a licence, best match first.

    Passages are the full text and each of its paragraphs, lines and sentences. They are lowercased,
    stripped of punctuation and normalised for spelling before comparison. Each match contains
    ``license``, ``dice`` and ``passage``. A passage matches only its closest template, with ties
    broken by ascending licence name. Bigrams are compared by their 64-bit hashes.

    A licence can span passages, so each template is also compared with every sliding window of up
    to (2 - min_dice) / min_dice times its length. For single-line, single-sentence notices, windows
    are aligned to line or sentence boundaries, because the opening words alone would otherwise
    match. For other templates, a window is any span of words. Windows mostly covered by better ones
    are suppressed, so a licence does not also match similar licences.

    Every row is scanned independently and returned, including duplicates and null ids. Null texts
    and texts with fewer than two words have no matches, and long texts are never truncated. Other
    columns pass through, but an existing ``license_matches`` column is overwritten.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice must be above 0 and at most 1, not {min_dice}.")
    prepared = _prepare_templates(
        docs.sparkSession, standard_templates() if templates is None else templates
    )
    min_ratio = min_dice / (2 - min_dice) - EPSILON
    text = F.col("text")

    def find_matches(candidates: Column) -> Column:
        best_matches = F.transform(
            _split_passages(text),
            lambda passage: _find_best_match(passage, candidates, min_ratio),
        )
        passage_matches = F.filter(
            best_matches, lambda match: match["dice"] >= min_dice
        )
        window_matches = _find_window_matches(
            text, F.col("license_matches"), candidates, min_dice, min_ratio
        )
        merged = _sort_matches(
            let(
                passage_matches,
                lambda matches: _merge_window_matches(matches, window_matches),
            )
        )
        return F.when(F.size(candidates) > 0, merged).otherwise(
            F.array().cast(MATCHES_SCHEMA)
        )

    # Stage the bigrams in the output column so no temporary column can collide with an input one.
    candidates = _filter_candidate_templates("license_matches", prepared, min_ratio)
    with_bigrams = docs.withColumn("license_matches", word_bigrams(text))
    return with_bigrams.withColumn("license_matches", let(candidates, find_matches))


def word_bigrams(text: Column) -> Column:
    """Normalise the text and return the hashes of its word bigrams, including duplicates."""
    text = F.lower(F.coalesce(text, F.lit("")))
    for british, american in SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(british), F.lit(american))

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, index: F.xxhash64(F.get(words, index), word)
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), hash_bigrams)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Compute each template's bigram set with the same expression used to normalise documents."""
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(templates_json, "array<struct<license: string, text: string>>")
        )
    )
    bigrams = word_bigrams(F.col("text"))
    boundaries = _mark_boundaries(_extract_raw_words(F.col("text")))
    bigram_sets = templates_df.select(
        "license",
        F.array_distinct(bigrams).alias("bigrams"),
        F.size(bigrams).alias("length"),
        (F.array_position(boundaries, True) == F.size(boundaries)).alias("notice"),
    )
    return [row.asDict() for row in bigram_sets.collect() if row.bigrams]


def _filter_candidate_templates(
    bigrams_col: str, prepared: list[dict], min_ratio: float
) -> Column:
    """Return the templates that overlap ``bigrams_col`` enough for a passage to possibly match."""
    templates = F.from_json(F.lit(json.dumps(prepared)), TEMPLATES_SCHEMA)
    vocabulary = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    in_list = ", ".join(f"{bigram}L" for bigram in vocabulary) or "NULL"
    known_bigrams = F.array_distinct(
        F.expr(f"filter({bigrams_col}, bigram -> bigram IN ({in_list}))")
    )

    def has_min_overlap(bigrams: Column, template: Column) -> Column:
        min_overlap = min_ratio * F.size(template["bigrams"])
        overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
        return (F.size(bigrams) >= min_overlap) & (overlap >= min_overlap)

    return let(
        known_bigrams,
        lambda bigrams: F.filter(
            templates, lambda template: has_min_overlap(bigrams, template)
        ),
    )


def _split_passages(text: Column) -> Column:
    passages = F.concat(
        F.array(text), *(F.split(text, pattern) for pattern in PASSAGE_BREAKS)
    )
    return F.array_distinct(passages)


def _find_best_match(passage: Column, candidates: Column, min_ratio: float) -> Column:
    """Return a passage's best match among the candidates within the size bound, or null."""

    def select_best(bigrams: Column) -> Column:
        def is_within_size_bound(template: Column) -> Column:
            sizes = F.size(bigrams), F.size(template["bigrams"])
            return F.least(*sizes) >= min_ratio * F.greatest(*sizes)

        def score_template(template: Column) -> Column:
            overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
            dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
            return F.struct(
                template["license"].alias("license"),
                dice.alias("dice"),
                passage.alias("passage"),
            )

        return F.get(
            _sort_matches(
                F.transform(F.filter(candidates, is_within_size_bound), score_template)
            ),
            0,
        )

    return let(F.array_distinct(word_bigrams(passage)), select_best)


def _extract_raw_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(RAW_WORD), 0)


def _mark_boundaries(words: Column) -> Column:
    """Flag each raw word that ends a line, a sentence or the text."""
    return F.transform(
        words,
        lambda word, index: word.rlike(LINE_OR_SENTENCE_END)
        | (index == F.size(words) - 1),
    )


def _find_window_matches(
    text: Column, bigrams: Column, candidates: Column, min_dice: float, min_ratio: float
) -> Column:
    """Return the sliding-window matches in a text, given all its ``bigrams`` in order."""

    def find_windows(boundaries: Column) -> Column:
        windows = F.transform(
            candidates,
            lambda template: _find_best_windows(
                bigrams, boundaries, template, min_ratio
            ),
        )
        return _suppress_overlapping_windows(
            F.filter(F.flatten(windows), lambda w: -w["distance"] >= min_dice)
        )

    def build_matches(words: Column) -> Column:
        def to_match(window: Column) -> Column:
            raw_passage = F.array_join(
                F.slice(words, window["start"] + 1, window["length"] + 1), ""
            )
            return F.struct(
                window["license"].alias("license"),
                (-window["distance"]).alias("dice"),
                F.regexp_replace(raw_passage, TRAILING_SEPARATORS, "").alias("passage"),
            )

        return F.array_distinct(
            F.transform(let(_mark_boundaries(words), find_windows), to_match)
        )

    return let(_extract_raw_words(text), build_matches)


def _find_best_windows(
    bigrams: Column, boundaries: Column, template: Column, min_ratio: float
) -> Column:
    """Return the best window for each valid start position, or null where overlap is too low."""
    template_bigrams = template["bigrams"]
    max_length = F.least(
        template["length"] / max(min_ratio, EPSILON), F.size(bigrams)
    ).cast("int")

    def is_valid_start(start: Column) -> Column:
        follows_boundary = F.coalesce(F.get(boundaries, start - 1), F.lit(True))
        # Starting or ending a word span on a bigram outside the template never improves its score.
        in_template = F.array_contains(template_bigrams, F.get(bigrams, start))
        return F.when(template["notice"], follows_boundary).otherwise(in_template)

    def find_best_window_at(start: Column) -> Column:
        def build_window(
            n_shared: Column, n_distinct: Column, length: Column
        ) -> Column:
            return F.struct(
                (-2 * n_shared / (n_distinct + F.size(template_bigrams))).alias(
                    "distance"
                ),
                template["license"].alias("license"),
                start.alias("start"),
                length.cast("int").alias("length"),
            )

        def score_line_spans(lookahead: Column) -> Column:
            def score_span(length: Column) -> Column:
                bigram_set = F.array_distinct(F.slice(lookahead, 1, length))
                return build_window(
                    F.size(F.array_intersect(bigram_set, template_bigrams)),
                    F.size(bigram_set),
                    length,
                )

            lengths = F.sequence(F.lit(1), F.size(lookahead))
            return F.transform(
                F.filter(lengths, lambda length: F.get(boundaries, start + length)),
                score_span,
            )

        def score_word_spans(lookahead: Column) -> Column:
            # Both sets preserve first-occurrence order, so positions double as running counts.
            def score_prefixes(bigram_set: Column) -> Column:
                def score_span(n_distinct: Column, index: Column) -> Column:
                    # Duplicate bigrams don't affect the score, so include them up to the template length.
                    shortest = F.array_position(
                        lookahead, F.get(bigram_set, n_distinct - 1)
                    )
                    longest = (
                        F.array_position(lookahead, F.get(bigram_set, n_distinct)) - 1
                    )
                    length = F.greatest(
                        shortest,
                        F.least(longest, F.size(lookahead), template["length"]),
                    )
                    return build_window(index + 1, n_distinct, length)

                shared = F.array_intersect(bigram_set, template_bigrams)
                prefix_sizes = F.transform(
                    shared,
                    lambda bigram: F.array_position(bigram_set, bigram).cast("int"),
                )
                return F.transform(prefix_sizes, score_span)

            return let(F.array_distinct(lookahead), score_prefixes)

        def select_best(lookahead: Column) -> Column:
            has_min_overlap = F.size(
                F.array_intersect(lookahead, template_bigrams)
            ) >= min_ratio * F.size(template_bigrams)
            windows = F.when(template["notice"], score_line_spans(lookahead)).otherwise(
                score_word_spans(lookahead)
            )
            return F.when(has_min_overlap, F.array_min(windows))

        return let(F.slice(bigrams, start + 1, max_length), select_best)

    return F.transform(
        F.filter(F.sequence(F.lit(0), F.size(bigrams) - 1), is_valid_start),
        find_best_window_at,
    )


def _suppress_overlapping_windows(windows: Column) -> Column:
    """Select windows greedily, best first, dropping any mostly covered by those already selected."""

    def append_unless_covered(selected: Column, window: Column) -> Column:
        def count_overlap(other: Column) -> Column:
            end = F.least(*(w["start"] + w["length"] for w in (window, other)))
            return F.greatest(
                end - F.greatest(window["start"], other["start"]), F.lit(0)
            )

        n_covered = F.aggregate(
            selected, F.lit(0), lambda acc, other: acc + count_overlap(other)
        )
        return F.when(2 * n_covered > window["length"], selected).otherwise(
            F.array_append(selected, window)
        )

    return F.aggregate(
        F.sort_array(windows), F.array().cast(WINDOWS_SCHEMA), append_unless_covered
    )


def _merge_window_matches(passage_matches: Column, window_matches: Column) -> Column:
    """Merge matches, dropping windows inside a same-licence passage that scores at least as high."""

    def subsumes(passage: Column, window: Column) -> Column:
        dominates = (passage["license"] == window["license"]) & (
            passage["dice"] >= window["dice"]
        )
        return dominates & F.contains(passage["passage"], window["passage"])

    new_matches = F.filter(
        window_matches,
        lambda window: ~F.exists(passage_matches, lambda p: subsumes(p, window)),
    )
    return F.concat(passage_matches, new_matches)


def _sort_matches(matches: Column) -> Column:
    def sort_key(match: Column) -> Column:
        return F.struct((-match["dice"]).alias("distance"), match.alias("match"))

    def compare(left: Column, right: Column) -> Column:
        return (
            F.when(sort_key(left) < sort_key(right), -1)
            .when(left == right, 0)
            .otherwise(1)
        )

    return F.array_sort(matches, compare)
