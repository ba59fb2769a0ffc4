"""Size-bounded slicing and vectorized word tokenization for Arrow batches of text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmfold.llm.common.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    reduce_runs,
)

WHITESPACE = b" \t\n\v\f\r"
# Match the bytes before which a text can be split without breaking a word or a character.
WORD_BOUNDARY = re.compile(b"[%s]" % WHITESPACE)
CHARACTER_BOUNDARY = re.compile(rb"[^\x80-\xBF]")
# Slices of this size keep the working set of most operators in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``func`` to each slice, so that its memory use is independent of the batch size."""
    results = [func(texts[rows]) for rows in iter_slices(texts, max_bytes)]
    return pa.concat_arrays(results) if results else func(texts)


def chunk_texts(
    texts: pa.Array, boundary_pattern: re.Pattern[bytes], chunk_bytes: int = SLICE_BYTES
) -> tuple[pa.Array, np.ndarray]:
    """Split long texts into chunks, and return the chunks and each text's offsets into them.

    A chunk ends at the first ``boundary_pattern`` match at or after ``chunk_bytes``. Every text
    produces at least one chunk.
    """
    if (pc.max(pc.binary_length(texts)).as_py() or 0) <= chunk_bytes:
        return texts, np.arange(len(texts) + 1)
    strings = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, content = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    starts, row_offsets = [], [0]
    for start, stop in pairwise(offsets.tolist()):
        starts.append(start)
        while boundary := boundary_pattern.search(
            content, starts[-1] + chunk_bytes, stop
        ):
            starts.append(boundary.start())
        row_offsets.append(len(starts))
    chunk_offsets = pa.py_buffer(np.append(starts, offsets[-1]))
    return pa.LargeStringArray.from_buffers(
        len(starts), chunk_offsets, content
    ), np.array(row_offsets)


def map_words(
    func: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    texts: pa.Array,
    max_bytes: int = SLICE_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply a word-level ``func`` in chunks, so that its memory use is independent of text length.

    Both ``func`` and this function return the flattened values and the number of values per text.
    """
    chunks, offsets = chunk_texts(texts, WORD_BOUNDARY, max_bytes)
    results = [func(chunks[rows]) for rows in iter_slices(chunks, max_bytes)] or [
        func(chunks)
    ]
    values, lengths = map(np.concatenate, zip(*results))
    return values, reduce_runs(np.add, lengths, offsets)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return the flattened words of all texts and the word count of each, which is 0 for nulls.

    Words are delimited by the ASCII ``separators``. ``lower`` lowercases A-Z before splitting.
    """
    delimiter = separators[:1]
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    joined = delimiter.join([b"", *encoded.to_pylist(), b""])
    if lower:
        joined = joined.lower()
    in_word = np.frombuffer(
        joined.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    offsets = lengths_to_offsets(ends - starts)
    content = joined.translate(None, separators)
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(content)
    )
    text_offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    return words, np.diff(np.searchsorted(starts, text_offsets))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of the ASCII-lowercased words and the word count of each text."""

    def hash_chunks(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, n_words = split_words(chunks, lower=True)
        return hash_words(words), n_words

    return map_words(hash_chunks, texts)


def hash_words(words: pa.LargeStringArray) -> np.ndarray:
    """Compute a 64-bit hash of each word returned by ``split_words``, in 8-byte blocks."""
    _, offset_buffer, content = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)
    padded = content.to_pybytes() + bytes(8)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    n_blocks = (np.diff(offsets) + 7) >> 3
    starts = np.repeat(offsets[:-1], n_blocks) + 8 * concat_ranges(0, n_blocks)
    bytes_left = np.repeat(offsets[1:], n_blocks) - starts
    blocks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    return reduce_runs(
        np.add,
        mix64(mix64(blocks) + bytes_left.view(np.uint64)),
        lengths_to_offsets(n_blocks),
    )
