"""A word-level suffix array over one shard of training text, with vectorized search.

Texts are arrays of word ids starting at 1, each terminated by END_MARKER. In query texts, a
negative id is a word that matches nothing, and each query text must be terminated by one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from filmfold.llm.common.arrays import mark_run_starts

END_MARKER = 0


class Matches(NamedTuple):
    """The result of a search. Ranks are indices into the suffix array."""

    # For each query suffix: the length of a match and the position of one occurrence. These
    # include the longest match of each query text.
    lengths: np.ndarray
    positions: np.ndarray
    # For each position in the shard: the length of a match that starts there. These include the
    # longest match of each training text.
    shard_lengths: np.ndarray
    # One row (query suffix, start rank, exclusive end rank) per matching window.
    windows: np.ndarray


class SuffixArray:
    """The sorted suffixes of ``words``, each compared only up to the end of its own text."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.suffixes = _sort_suffixes(words)

    def search(self, queries: np.ndarray, window_lengths: np.ndarray) -> Matches:
        """Binary-search for every suffix of ``queries``, narrowing its rank range word by word.

        ``window_lengths`` gives the length of the window that starts at each suffix, or 0 if none.
        """
        lengths = np.zeros(len(queries), np.int64)
        positions = np.zeros(len(queries), np.int64)
        coverage_deltas = np.zeros(len(self.words) + 1, np.int64)
        windows = [np.zeros((0, 3), np.int64)]
        active = np.flatnonzero(queries > END_MARKER)
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.words))
        depth = 0
        while len(active):
            targets = queries[active + depth]
            prev_counts = high - low
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            depth += 1

            # A suffix is dominated if each of its occurrences is part of a longer match of the
            # preceding suffix. Pruning it keeps the search linear in the length of a long match.
            dominated = np.zeros(len(active), bool)
            dominated[1:] = (np.diff(active) == 1) & (
                (high - low)[:-1] == prev_counts[1:]
            )
            still_active = (low < high) & ~(
                dominated & (depth > window_lengths[active])
            )
            active = active[still_active]
            low = low[still_active]
            high = high[still_active]

            lengths[active], positions[active] = depth, self.suffixes[low]
            # Ranges at the same depth are equal or disjoint, and duplicates are counted only once.
            coverage_deltas[low] += 1
            coverage_deltas[high] -= 1
            window_matched = window_lengths[active] == depth
            if window_matched.any():
                windows.append(np.column_stack([active, low, high])[window_matched])

        shard_lengths = np.empty(len(self.words), np.int64)
        shard_lengths[self.suffixes] = np.cumsum(coverage_deltas[:-1])
        return Matches(lengths, positions, shard_lengths, np.concatenate(windows))

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each range's lower bound: the first rank whose word at ``depth`` is >= target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            below = self.words[self.suffixes[middle] + depth] < targets[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    n = len(words)
    suffixes, slots = np.arange(n), np.arange(n)
    ranks = np.empty(n, np.int64)
    # Give each END_MARKER a unique key so that ties never extend past the end of a text.
    keys = np.where(words == END_MARKER, slots - n, words)
    prefix_length = 1
    while len(slots):
        order = np.argsort(keys)
        tied = suffixes[slots] = suffixes[slots][order]
        is_run_start = mark_run_starts(keys[order])
        ranks[tied] = np.maximum.accumulate(np.where(is_run_start, slots, 0))
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = ranks[tied] * n + ranks[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes
