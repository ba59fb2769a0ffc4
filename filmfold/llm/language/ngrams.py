"""Hashed character n-gram counts over full texts, stored as sparse rows."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from filmfold.llm.common.arrays import (
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    reduce_runs,
    mark_run_starts,
)
from filmfold.llm.common.texts import (
    CHARACTER_BOUNDARY,
    SLICE_BYTES,
    chunk_texts,
    iter_slices,
)

LONGEST_NGRAM = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
HASH_FACTOR = 0x9E3779B1
SPACE = ord(" ")


class SparseRows(NamedTuple):
    """A CSR matrix. Row n spans ``bounds[n]:bounds[n + 1]`` of ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return ``self @ weights.T``, where ``weights`` has shape (classes, features)."""
        scores = [
            reduce_runs(np.add, w[self.features] * self.values, self.bounds)
            for w in weights
        ]
        return np.column_stack(scores)


def stack_rows(matrices: Sequence[SparseRows]) -> SparseRows:
    """Stack sparse matrices vertically, preserving row order."""
    offsets, features, values = zip(*matrices)
    lengths = np.concatenate([np.diff(row_offsets) for row_offsets in offsets])
    return SparseRows(
        lengths_to_offsets(lengths), np.concatenate(features), np.concatenate(values)
    )


def count_ngrams(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> SparseRows:
    """Count the hashed n-grams of one to three characters in each text.

    Texts are lowercased and padded with a space at each end, and each run of characters other than
    letters or marks collapses to one space. A text without letters has no n-grams. Input is
    processed in chunks of about ``max_bytes``, which bounds memory without affecting the counts.
    """
    key_type = np.uint32 if len(texts) < 1 << (32 - FEATURE_BITS) else np.uint64
    row_keys = np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    keys, counts = row_keys[:0], np.zeros(0)
    for chunk in _iter_symbol_chunks(texts, row_keys, max_bytes):
        new_keys, new_counts = np.unique(_ngram_keys(*chunk), return_counts=True)
        if len(keys):
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts))
        keys, counts = new_keys, new_counts
    features = (keys & (N_FEATURES - 1)).astype(np.int32)
    return SparseRows(
        np.searchsorted(keys, row_keys), features, counts.astype(np.float32)
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(reduce_runs(np.add, values * values, counts.bounds))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))


def _iter_symbol_chunks(
    texts: pa.Array, row_keys: np.ndarray, max_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each chunk's symbols, their row keys and its overlap length with the previous chunk."""
    symbols = np.zeros(0, np.uint32)
    symbol_row_keys = row_keys[:0]
    for chunks, text_indices in _iter_padded_chunks(texts, max_bytes):
        symbols = symbols[1 - LONGEST_NGRAM :]
        symbol_row_keys = symbol_row_keys[1 - LONGEST_NGRAM :]
        n_overlap = len(symbols)
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        symbols = np.append(symbols, _build_symbol_table()[code_points])
        symbol_row_keys = np.append(
            symbol_row_keys,
            row_keys[text_indices].repeat([len(chunk) for chunk in chunks]),
        )
        keep_mask = (
            (symbols != SPACE)
            | mark_run_starts(symbols)
            | mark_run_starts(symbol_row_keys)
        )
        symbols = symbols[keep_mask]
        symbol_row_keys = symbol_row_keys[keep_mask]
        yield symbols, symbol_row_keys, n_overlap


def _iter_padded_chunks(
    texts: pa.Array, max_bytes: int
) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield batches of padded chunks and their text indices, blanking texts without letters."""
    chunks, offsets = chunk_texts(texts, CHARACTER_BOUNDARY, max_bytes)
    text_indices = run_indices(np.diff(offsets))
    chunk_has_letter = np.array([_has_letter(chunk.as_py()) for chunk in chunks], bool)
    text_has_letter = reduce_runs(np.logical_or, chunk_has_letter, offsets)[
        text_indices
    ]
    is_first = mark_run_starts(text_indices)
    is_last = mark_run_starts(text_indices[::-1])[::-1]
    for batch_slice in iter_slices(chunks, max_bytes):
        flagged_chunks = zip(
            *(
                values[batch_slice].tolist()
                for values in (chunks, text_has_letter, is_first, is_last)
            )
        )
        padded = [
            " " * lpad + text + " " * rpad if keep else ""
            for text, keep, lpad, rpad in flagged_chunks
        ]
        yield padded, text_indices[batch_slice]


def _ngram_keys(
    symbols: np.ndarray, row_keys: np.ndarray, n_overlap: int
) -> np.ndarray:
    """Return a packed (row, feature) key for each n-gram that ends after the overlap."""
    keys, hashes = [], np.zeros_like(symbols)
    for shift in range(LONGEST_NGRAM):
        last_symbols = symbols[shift:]
        hashes = hashes[: len(last_symbols)]
        hashes = ((hashes ^ (hashes >> 15)) + last_symbols) * HASH_FACTOR
        is_valid = row_keys[: len(last_symbols)] == row_keys[shift:]
        is_valid[: max(n_overlap - shift, 0)] = False
        keys.append((row_keys[shift:] | (hashes >> (32 - FEATURE_BITS)))[is_valid])
    return np.concatenate(keys)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@cache
def _build_symbol_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
