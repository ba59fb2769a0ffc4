"""Search one shard of documents for benchmark items, one batch of items at a time."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmfold.llm.common.arrays import (
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    reduce_runs,
)
from filmfold.llm.common.texts import split_words
from filmfold.llm.decontamination.suffix_array import END_MARKER, Matches, SuffixArray

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
NO_MATCH = -1


class IndexedShard:
    """A shard of documents indexed by a suffix array."""

    def __init__(self, texts: pa.Array, window_words: int) -> None:
        words, self._n_words = split_words(texts, SEPARATORS, lower=True)
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._window_words = window_words
        self._bounds = lengths_to_offsets(self._n_words + 1)
        self._document_at = run_indices(self._n_words + 1)
        self._index = SuffixArray(
            _insert_terminators(
                encoded.indices.to_numpy() + 1, self._n_words, END_MARKER
            )
        )

    def overlaps(self, benchmark: Iterable[pa.RecordBatch]) -> pa.StructArray:
        """Return n_words, n_hit, item_ids, longest_match and longest_match_at for each document."""
        coverage_deltas = np.zeros(self._bounds[-1], np.int64)
        match_lengths = np.zeros_like(coverage_deltas)
        item_ids = [set() for _ in self._n_words]
        for items in benchmark:
            matches, n_words = self._search(items["text"])
            np.maximum(match_lengths, matches.shard_lengths, out=match_lengths)
            batch_item_ids = items["item_id"].to_pylist()
            window_item_indices = run_indices(n_words + 1)[matches.windows[:, 0]]
            windows = np.column_stack([window_item_indices, matches.windows[:, 1:]])
            for item_index, low, high in np.unique(windows, axis=0).tolist():
                starts = self._index.suffixes[low:high]
                coverage_deltas[starts] += 1
                coverage_deltas[
                    starts + min(n_words[item_index], self._window_words)
                ] -= 1
                for doc_index in set(self._document_at[starts].tolist()):
                    item_ids[doc_index].add(batch_item_ids[item_index])

        max_lengths, match_starts = _max_and_argmax_per_run(match_lengths, self._bounds)
        columns = {
            "n_words": self._n_words,
            "n_hit": reduce_runs(np.add, np.cumsum(coverage_deltas) > 0, self._bounds),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
            "longest_match": max_lengths,
            "longest_match_at": pa.array(match_starts, mask=max_lengths == 0),
        }
        return pa.record_batch(columns).to_struct_array()

    def longest_matches(
        self, items: pa.RecordBatch, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        """Return the length and location of each item's longest match, omitting unmatched items."""
        matches, n_words = self._search(items["text"])
        offsets = lengths_to_offsets(n_words + 1)
        max_lengths, match_starts = _max_and_argmax_per_run(matches.lengths, offsets)
        positions = matches.positions[offsets[:-1] + match_starts]
        doc_indices = self._document_at[positions]
        columns = {
            "item_id": items["item_id"],
            "length": max_lengths,
            "item_at": match_starts,
            "doc_id": doc_ids.take(doc_indices),
            "doc_at": positions - self._bounds[doc_indices],
        }
        return pa.record_batch(columns).filter(max_lengths > 0)

    def _search(self, texts: pa.Array) -> tuple[Matches, np.ndarray]:
        words, n_words = split_words(texts, SEPARATORS, lower=True)
        word_ids = pc.add(pc.index_in(words, value_set=self._vocabulary), 1).fill_null(
            NO_MATCH
        )
        item_lengths = np.repeat(n_words, n_words + 1)
        window_lengths = np.minimum(item_lengths, self._window_words)
        window_lengths[
            concat_ranges(0, n_words + 1) + window_lengths > item_lengths
        ] = 0
        return (
            self._index.search(
                _insert_terminators(word_ids.to_numpy(), n_words, NO_MATCH),
                window_lengths,
            ),
            n_words,
        )


def _insert_terminators(
    word_ids: np.ndarray, n_words: np.ndarray, terminator: int
) -> np.ndarray:
    return np.insert(word_ids.astype(np.int32), np.cumsum(n_words), terminator)


def _max_and_argmax_per_run(
    lengths: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's maximum and the index of its first occurrence within the run."""
    max_lengths = np.maximum.reduceat(lengths, offsets[:-1])
    max_indices = np.flatnonzero(lengths == np.repeat(max_lengths, np.diff(offsets)))
    return (
        max_lengths,
        max_indices[np.searchsorted(max_indices, offsets[:-1])] - offsets[:-1],
    )
