"""Scan text for secrets using fixed patterns and the guess cost of credential values.

The scan is a single projection. A linear-time regex prefilters every text, so only those that
could match a pattern are processed in Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from filmfold.llm.common.columns import sanitize_utf8
from filmfold.llm.secrets.guess_cost import GuessCostEstimator
from filmfold.llm.secrets.word_lists import rank_words
from filmfold.scale.workers import distribute_library

# Kinds that are always reported, as (regex whose last group is the value, minimum value length).
FIXED_KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
PASSWORD_KIND = "password"
KINDS = [*FIXED_KINDS, PASSWORD_KIND]

_NAMES = (
    r"pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?"
    r"|(?:api|access|private|secret)[-_]?key"
)
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`,;]*[^\s"'`,;.]))"""
# Contexts where credentials appear: assignments, command-line options, HTTP headers and URLs.
CREDENTIAL_CONTEXTS = (
    rf"""(?:{_NAMES})["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE}""",
    rf"--(?:{_NAMES})[ \t]+{_VALUE}",
    r"authorization: *(?:basic|bearer) +([A-Za-z0-9+/_.~=-]+)",
    r"://[^\s/:@]+:([^\s/@]+)@",
)
# Matches references to a secret rather than literals: variables, templates, calls and lookups.
PLACEHOLDER_PATTERN = re.compile(
    r"\$[A-Z_]+$|\$[{(]|\{\{|<.*>$|%\w+%$|[A-Za-z_.]+(?:[(\[]$|\(.*\)$|\[.*\]$)"
)
# Must match every text that contains a finding (no false negatives).
PREFILTER_PATTERN = (
    rf"""(?i:(?:{_NAMES})["']?[ \t]*[:=]|--(?:{_NAMES})|authorization:)"""
    r"|://[^/:@]+:[^/@]+@|AKIA|[0-9a-f]{16}"
)
FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "log10_guesses": pa.float64(),
            "patterns": pa.string(),
        }
    )
)


def scan_secrets(
    docs: DataFrame, words: Iterable[str] = (), min_log10_guesses: float = 7.0
) -> DataFrame:
    """Add a ``secrets`` column of the findings in ``text``, sorted by start, then in KINDS order.

    Each finding has a ``kind``; ``start`` and exclusive ``end`` offsets in code points, which span
    the whole match for FIXED_KINDS; ``value_start``, which skips an assignment's key; and the
    value's ``log10_guesses`` and minimum-cost ``patterns``. The value itself is never included.
    Each of the FIXED_KINDS is matched left to right without overlaps. Any other value in a
    credential context is reported as "password" if its guess cost is at least ``min_log10_guesses``
    for an attacker who knows ``words``, a bounded-size list sorted by descending frequency.

    Texts and values are never truncated, and null text has no findings. Rows are scanned
    independently, including duplicates and rows with null ids. Other columns are preserved, but an
    existing ``secrets`` column is overwritten.
    """
    distribute_library(docs.sparkSession)
    broadcast_estimator = docs.sparkSession.sparkContext.broadcast(
        GuessCostEstimator(rank_words(words))
    )

    @F.arrow_udf(from_arrow_type(FINDINGS_TYPE))
    def find_secrets(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        is_candidate = pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(
            False
        )
        for row in np.flatnonzero(is_candidate):
            findings[row] = findings_in(
                texts[row].as_py(), broadcast_estimator.value, min_log10_guesses
            )
        return pa.array(findings, FINDINGS_TYPE)

    return docs.withColumn("secrets", find_secrets(sanitize_utf8("text")))


def findings_in(
    text: str, estimator: GuessCostEstimator, min_log10_guesses: float
) -> list[dict]:
    """Return the sorted findings for a single text."""
    fixed_matches = [
        (kind, match.start(), match.span(match.lastindex))
        for kind, (pattern, min_length) in FIXED_KINDS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    fixed_spans = {span for _, _, span in fixed_matches}
    candidate_spans = set(_find_credential_spans(text)) - fixed_spans
    estimates = {
        span: _estimate_guess_cost(text[slice(*span)], estimator)
        for span in fixed_spans | candidate_spans
    }
    password_spans = [
        span
        for span in candidate_spans
        if estimates[span]["log10_guesses"] >= min_log10_guesses
    ]
    findings = [
        {
            "kind": kind,
            "start": start,
            "end": value_span[1],
            "value_start": value_span[0],
            **estimates[value_span],
        }
        for kind, start, value_span in fixed_matches
        + [(PASSWORD_KIND, span[0], span) for span in password_spans]
    ]
    return sorted(
        findings,
        key=lambda finding: (
            finding["start"],
            KINDS.index(finding["kind"]),
            finding["end"],
        ),
    )


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for context in CREDENTIAL_CONTEXTS:
        for match in re.finditer(context, text, re.ASCII | re.IGNORECASE):
            if not PLACEHOLDER_PATTERN.match(match[match.lastindex]):
                yield match.span(match.lastindex)


def _estimate_guess_cost(value: str, estimator: GuessCostEstimator) -> dict:
    segments = estimator.cheapest(value)
    return {
        "log10_guesses": sum(segment.cost for segment in segments),
        "patterns": ",".join(sorted({segment.pattern for segment in segments})),
    }
