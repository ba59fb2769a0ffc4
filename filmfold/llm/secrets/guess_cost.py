"""Estimate a value's guess count from its minimum-cost segmentation (based on Wheeler, 2016).

Costs are log10 guess counts, so the costs of consecutive segments are additive. A low cost
indicates a placeholder or an ordinary word; a high cost indicates a real secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from heapq import merge
from itertools import groupby, pairwise, product
from math import inf, log10
from typing import NamedTuple

BRUTE_FORCE = "brute"
# Each character not covered by a pattern multiplies the guess count by ten.
CHARACTER_COST = 1.0
# Per-pattern penalty, since an attacker must also guess which pattern type comes next.
PATTERN_COST = log10(3)
# Longer keyboard walks and repeat units are scored as several segments to keep the runtime linear.
MAX_PATTERN_LENGTH = 32
# Leetspeak substitutions. "1" can stand for either "i" or "l".
LEET_TRANSLATIONS = [
    str.maketrans("@4310!$57+", f"aae{letter}oisstt") for letter in "il"
]
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
WORD_SEPARATORS = "-_. "
# US keyboard rows, unshifted and shifted. Each starts half a key to the right of the row above.
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (-1, 0), (1, -1), (-1, 1)}
KEY_POSITIONS = {
    key: (row, column)
    for rows in (KEY_ROWS, SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
SHIFTED_KEYS = set("".join(SHIFTED_ROWS))

_DAY = r"(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_YEAR = r"(?:19|20)[0-9]{2}"
_ANY_YEAR = rf"(?:{_YEAR}|[0-9]{{2}})"
# Pairs of (date regex, number of likely dates).
DATE_PATTERNS = [(re.compile(rf"(?=({_YEAR}))"), 100)] + [
    (re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"), 36_500)
    for first, second, third in (
        (_DAY, _MONTH, _ANY_YEAR),
        (_MONTH, _DAY, _ANY_YEAR),
        (_ANY_YEAR, _MONTH, _DAY),
    )
]
REPEAT_PATTERNS = [
    re.compile(rf"(.{{1,{MAX_PATTERN_LENGTH}}}{lazy})\1+", re.DOTALL)
    for lazy in ("?", "")
]


class Segment(NamedTuple):
    """A character span [``start``, ``end``) matched by a single pattern."""

    start: int
    end: int
    pattern: str
    cost: float


class GuessCostEstimator:
    """Estimates the guess cost of values using a ranked word list."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self._ranks = ranks
        self._longest_word = max(map(len, ranks), default=0)

    def cost(self, value: str) -> float:
        """Return log10 of the estimated number of guesses needed to find ``value``."""
        return sum(segment.cost for segment in self.cheapest(value))

    def cheapest(self, value: str) -> list[Segment]:
        """Find the minimum-cost segmentation by dynamic programming over prefixes."""
        # Track each prefix's minimum cost and its last segment (None for brute force).
        min_costs = [0.0] + [inf] * len(value)
        last_segments: list[Segment | None] = [None] * len(min_costs)
        matches = self.patterns(value)
        segment = next(matches, None)
        for start in range(len(value)):
            if min_costs[start] + CHARACTER_COST <= min_costs[start + 1]:
                min_costs[start + 1], last_segments[start + 1] = (
                    min_costs[start] + CHARACTER_COST,
                    None,
                )
            while segment and segment.start == start:
                if min_costs[start] + segment.cost < min_costs[segment.end]:
                    min_costs[segment.end], last_segments[segment.end] = (
                        min_costs[start] + segment.cost,
                        segment,
                    )
                segment = next(matches, None)
        return list(_backtrack_segments(last_segments))[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Match words, dates, repeats, keyboard walks and sequences in start order, with overlaps."""
        dates = (_match_dates(value, *date_pattern) for date_pattern in DATE_PATTERNS)
        matches = merge(
            self._words(value),
            *dates,
            self._repeats(value),
            _match_keyboard_walks(value),
            _match_sequences(value),
        )
        return (
            segment._replace(cost=segment.cost + PATTERN_COST) for segment in matches
        )

    def _words(self, value: str) -> Iterator[Segment]:
        lowered = value.translate(ASCII_LOWER)
        variants = list(
            dict.fromkeys([lowered, *map(lowered.translate, LEET_TRANSLATIONS)])
        )
        for start in range(len(value)):
            ends = range(start + 2, min(start + self._longest_word, len(value)) + 1)
            for variant, end in product(variants, ends):
                if rank := self._ranks.get(variant[start:end]):
                    n_substitutions = sum(
                        map(str.__ne__, variant[start:end], lowered[start:end])
                    )
                    cost = log10(
                        rank
                        * 2
                        ** (n_substitutions + _capitalization_bits(value[start:end]))
                    )
                    yield Segment(start, end, "word", cost)
                    if end < len(value) and value[end] in WORD_SEPARATORS:
                        yield Segment(start, end + 1, "word", cost)

    def _repeats(self, value: str) -> Iterator[Segment]:
        repeats = {
            (*match.span(), match[1])
            for pattern in REPEAT_PATTERNS
            for match in pattern.finditer(value)
        }
        for start, end, unit in sorted(repeats):
            yield Segment(
                start, end, "repeat", self.cost(unit) + log10((end - start) / len(unit))
            )


def _backtrack_segments(last_segments: list[Segment | None]) -> Iterator[Segment]:
    """Yield the selected segments in reverse order, merging consecutive brute-force characters."""
    end = len(last_segments) - 1
    while end:
        start = end
        while start and not last_segments[start]:
            start -= 1
        segment = last_segments[end] or Segment(
            start, end, BRUTE_FORCE, (end - start) * CHARACTER_COST
        )
        yield segment
        end = segment.start


def _capitalization_bits(word: str) -> int:
    """Estimate the bits of entropy added by the word's capitalization."""
    if word.istitle() or word.isupper():
        return 1
    return min(2 * sum(map(str.isupper, word)), len(word))


def _match_dates(value: str, pattern: re.Pattern, n_dates: int) -> Iterator[Segment]:
    return (
        Segment(*match.span(1), "date", log10(n_dates))
        for match in pattern.finditer(value)
    )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Match runs of adjacent keys, scored by starting key, length, turns and Shift toggles."""
    steps = [_key_offset(key, next_key) for key, next_key in pairwise(value)]
    for start in range(len(steps)):
        n_paths = len(KEY_POSITIONS)
        for i in range(start, min(start + MAX_PATTERN_LENGTH, len(steps))):
            if steps[i] not in ADJACENT_KEY_OFFSETS:
                break
            if i > start and steps[i] != steps[i - 1]:
                n_paths *= len(ADJACENT_KEY_OFFSETS)
            if (value[i] in SHIFTED_KEYS) != (value[i + 1] in SHIFTED_KEYS):
                n_paths *= 2
            yield Segment(start, i + 2, "walk", log10(n_paths * (i + 2 - start)))


def _key_offset(key: str, next_key: str) -> tuple[int, int] | None:
    pos = KEY_POSITIONS.get(key)
    next_pos = KEY_POSITIONS.get(next_key)
    return (next_pos[0] - pos[0], next_pos[1] - pos[1]) if pos and next_pos else None


def _match_sequences(value: str) -> Iterator[Segment]:
    """Match ascending or descending runs of consecutive characters, such as "abc" or "321"."""
    start = 0
    for step, run in groupby(
        ord(next_char) - ord(char) for char, next_char in pairwise(value)
    ):
        n_steps = len(list(run))
        if abs(step) == 1:
            yield Segment(
                start, start + n_steps + 1, "sequence", log10(26 * (n_steps + 1))
            )
        start += n_steps
