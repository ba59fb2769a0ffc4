"""Compute shingle sets and the left and right half keys that are combined into LSH keys."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from filmfold.llm.common.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    mark_run_starts,
)
from filmfold.llm.common.texts import map_slices, word_hashes

ROLLING_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Banding:
    """Parameters for tensored LSH banding (Christiani, 2017).

    Each document gets two collections of ``halves`` half keys, each built from ``hashes_per_half``
    minhashes. Every left/right pair forms the key for one hash table. The defaults give 400 tables
    of six minhashes from only 120 minhashes, whereas independent bands would need 2,400.
    """

    shingle_words: int = 5
    hashes_per_half: int = 3
    halves: int = 20
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share an LSH key."""
        return (1 - (1 - similarity**self.hashes_per_half) ** self.halves) ** 2


def sketch(text: Column, banding: Banding) -> Column:
    """Return a struct of ``n_shingles`` and ``halves`` (left half keys, then right half keys)."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, banding.shingle_words)
        keys = _half_keys(shingles, offsets, banding)
        halves = _to_list_array(keys.ravel(), np.arange(len(texts) + 1) * keys.shape[1])
        return pa.StructArray.from_arrays(
            [np.diff(offsets), halves], ["n_shingles", "halves"]
        )

    @F.arrow_udf("n_shingles long, halves array<long>")
    def minhash_sketch(texts: pa.Array) -> pa.Array:
        return map_slices(sketch_batch, texts)

    return minhash_sketch(text)


def shingle_set(text: Column, banding: Banding) -> Column:
    """Return the 64-bit hashes of all distinct shingles in a text."""

    @F.arrow_udf("array<long>")
    def shingle_hashes(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda batch: _to_list_array(*_shingle_sets(batch, banding.shingle_words)),
            texts,
        )

    return shingle_hashes(text)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus per-text offsets."""
    shingles, offsets = _compute_rolling_hashes(texts, shingle_size)
    shingles = mix64(shingles)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = mark_run_starts(shingles)
    distinct_mask[offsets[:-1][np.diff(offsets) > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _compute_rolling_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``shingle_size`` words. Shorter texts are padded to one shingle."""
    hashes, n_words = word_hashes(texts)
    hashes = np.insert(hashes, np.cumsum(n_words).repeat(shingle_size), 0)
    rolling_hashes = np.zeros_like(hashes)
    for shift in range(shingle_size):
        rolling_hashes *= ROLLING_HASH_MULTIPLIER
        rolling_hashes[: len(hashes) - shift] += hashes[shift:]
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    padded_offsets = lengths_to_offsets(n_words + shingle_size)
    partial_indices = concat_ranges(
        padded_offsets[:-1] + n_shingles, n_words + shingle_size - n_shingles
    )
    return np.delete(rolling_hashes, partial_indices), lengths_to_offsets(n_shingles)


def _half_keys(
    shingles: np.ndarray, offsets: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row of half keys per set. Each minhash permutes the hashes by an odd multiplier."""
    n_halves = 2 * banding.halves
    hashes_per_half = banding.hashes_per_half
    seeds = mix64(np.full(n_halves * hashes_per_half, banding.seed + 1))
    multipliers = mix64(seeds + np.arange(len(seeds), dtype=np.uint64)) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(shingles)
    minhashes = np.zeros((len(multipliers), len(offsets) - 1), np.uint64)
    for row, multiplier in zip(minhashes, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    return (
        mix64(minhashes)
        .reshape(n_halves, hashes_per_half, len(offsets) - 1)
        .sum(axis=1)
        .T
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))
