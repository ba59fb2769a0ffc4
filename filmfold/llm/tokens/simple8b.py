"""Simple-8b (Anh and Moffat, 2010): pack as many integers as possible into each 64-bit word.

The top four bits are the selector. The other 60 store the values, starting at the lowest bits.
"""

from __future__ import annotations

import numpy as np

from filmfold.llm.common.arrays import lengths_to_offsets

PAYLOAD_BITS = 60
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack(values: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned values greedily, starting a new word after every ``block_size`` values.

    Returns the packed words and the word offsets of the block boundaries.
    """
    if len(values) and int(values.max()) >> PAYLOAD_BITS:
        raise ValueError(f"Simple-8b holds values of up to {PAYLOAD_BITS} bits.")
    selectors = _best_selectors(values, block_size)
    block_starts = np.arange(0, len(values), block_size)

    # Vectorized across blocks: each iteration advances every unfinished block by one word.
    is_word_start = np.zeros(len(values), bool)
    positions = block_starts
    ends = np.minimum(block_starts + block_size, len(values))
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        unfinished = positions < ends
        positions = positions[unfinished]
        ends = ends[unfinished]

    word_starts = np.flatnonzero(is_word_start)
    word_selectors = selectors[word_starts]
    words = word_selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(
        np.bincount(word_selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        word_indices = np.flatnonzero(word_selectors == selector)
        starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            packed |= values[starts + slot].astype(np.uint64) << int(
                slot * WIDTHS[selector]
            )
        words[word_indices] = packed
    return words, np.append(
        np.searchsorted(word_starts, block_starts), len(word_starts)
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack words into values, decoding all words with the same selector at once."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        starts = offsets[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            values[starts + slot] = (packed >> slot * width) & ((1 << width) - 1)
    return values


def _best_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most values from each position, within its block."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    remaining_in_block = np.resize(
        np.arange(block_size, 0, -1, dtype=np.int32), len(values)
    )
    window_max, window_size = values, 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        # Each count is at most twice the previous one, so two overlapping windows cover it.
        window_max = np.maximum(
            window_max[: window_size - count], window_max[count - window_size :]
        )
        window_size = count
        fits = (window_max < 1 << width) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
