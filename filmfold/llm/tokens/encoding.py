"""Encode batches of text as token ids using the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from filmfold.llm.common.arrays import lengths_to_offsets, concat_ranges
from filmfold.llm.common.texts import map_words, iter_slices, split_words

# Once a worker's word cache exceeds this many bytes, entries that have not been reused are evicted.
REMEMBERED_BYTES = 32 << 20
TEXT_BATCH_BYTES = 4 << 20
WORD_BATCH_BYTES = 1 << 14
# Test input to detect whether whitespace or adjacent words affect how a word is encoded.
SPACING_PROBE = " It's  a\ttest,\r\n\nof\v12 \N{COMBINING ACUTE ACCENT}words\f. "


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count (zero for null text)."""
        ids_per_text = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        lengths = np.array([len(ids) for ids in ids_per_text], np.int64)
        return np.fromiter(chain.from_iterable(ids_per_text), np.uint32), lengths


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word, for tokenizers that split on and discard whitespace."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._words = pa.array([], pa.large_string())
        self._recurred = np.zeros(0, bool)
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)
        probe = pa.array([SPACING_PROBE])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            raise ValueError(
                "This tokenizer does not encode words independently of each other."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return map_words(self._encode_words, texts, TEXT_BATCH_BYTES)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        while (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > REMEMBERED_BYTES
        ):
            self._forget()
        words, n_words = split_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        starts = self._bounds[cache_indices]
        stops = self._bounds[cache_indices + 1]
        word_indices = dict_encoded.indices.to_numpy()
        lengths = (stops - starts)[word_indices]
        ids = self._ids[concat_ranges(starts[word_indices], lengths)]
        return ids, np.diff(lengths_to_offsets(lengths)[lengths_to_offsets(n_words)])

    def _forget(self) -> None:
        reused_indices = np.flatnonzero(self._recurred)
        lengths = np.diff(self._bounds)[reused_indices]
        self._ids, self._bounds = self._ids[
            concat_ranges(self._bounds[reused_indices], lengths)
        ], lengths_to_offsets(lengths)
        self._words, self._recurred = self._words.take(reused_indices), np.zeros(
            len(reused_indices), bool
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any words that are missing."""
        positions = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = distinct_words.take(cache_misses)
        ids = [self._ids]
        lengths = [np.diff(self._bounds)]
        for row_slice in iter_slices(new_words, WORD_BATCH_BYTES):
            batch = new_words[row_slice].to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        self._recurred = np.append(
            self._recurred | (positions >= 0), np.zeros(len(new_words), bool)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return cache_indices


@lru_cache(maxsize=1)
def encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return WordEncoder(definition) if by_word else TextEncoder(definition)
