"""Binary file format for a shard of token ids. All numbers are little-endian.

    blocks | dictionary | block offsets | block word counts | document index | trailer

Each block stores BLOCK_IDS ids as Simple-8b words, followed by its escaped ids as 32-bit integers,
padded to a word boundary. The words contain dictionary codes: code n is the n-th id in the file's
dictionary, which is sorted by descending frequency to keep codes small. Code 0 is the escape code
and refers to the block's next escaped id, so rare or large ids never increase a word's bit width.
Block offsets, measured in words, allow random access to any range of blocks. The document index
stores each document's token offsets, its doc_id and a null flag for the doc_id.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from filmfold.llm.common.arrays import lengths_to_offsets, concat_ranges
from filmfold.llm.tokens import simple8b

MAGIC = b"S8BTOK01"
# Dictionary entry count, block count and document count, followed by the magic bytes.
TRAILER = struct.Struct("<3Q8s")
BLOCK_IDS = 1_024
# Blocks are encoded in segments of this many ids. The dictionary is built from the first segment.
SEGMENT_IDS = 1_024 * BLOCK_IDS
ESCAPE = 0
# Codes use at most 15 bits, so four always fit in a word.
DICTIONARY_SIZE = (1 << 15) - 1
# Ids at or above this limit are always escaped, which bounds the size of the writer's lookup table.
CODED_IDS = 1 << 20


class ShardWriter:
    """Streams documents' token ids to a file, buffering one segment at a time."""

    def __init__(self, sink: BinaryIO) -> None:
        self._sink = sink
        self._waiting = np.zeros(0, np.uint32)
        self._dictionary = np.zeros(0, np.uint32)
        self._code_of: np.ndarray | None = None
        empty = np.zeros(0, np.int64)
        self._block_sizes = [empty]
        self._word_counts = [empty]
        self._lengths = [empty]
        self._doc_ids = [pa.array(empty)]

    def add(self, doc_ids: pa.Int64Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ``ids`` and per-document ``lengths``."""
        self._doc_ids.append(pa.array(doc_ids.to_pylist(), pa.int64()))
        self._lengths.append(lengths)
        self._waiting = np.concatenate([self._waiting, ids.astype(np.uint32)])
        while len(self._waiting) >= SEGMENT_IDS:
            self._write_segment()

    def finish(self) -> dict[str, int]:
        """Flush the remaining blocks, write the footer and return ``n_documents`` and ``n_ids``."""
        self._write_segment()
        doc_ids = pa.concat_arrays(self._doc_ids)
        doc_bounds = lengths_to_offsets(np.concatenate(self._lengths))
        word_counts = np.concatenate(self._word_counts)
        sections = (
            self._dictionary,
            lengths_to_offsets(np.concatenate(self._block_sizes)),
            word_counts,
            doc_bounds,
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        counts = len(self._dictionary), len(word_counts), len(doc_ids)
        self._sink.write(np.array(sections, _footer_dtype(*counts)).tobytes())
        self._sink.write(TRAILER.pack(*counts, MAGIC))
        return {"n_documents": len(doc_ids), "n_ids": int(doc_bounds[-1])}

    def _write_segment(self) -> None:
        ids, self._waiting = self._waiting[:SEGMENT_IDS], self._waiting[SEGMENT_IDS:]
        if self._code_of is None:
            self._choose_dictionary(ids)
        codes = self._code_of[np.minimum(ids, CODED_IDS)]
        words, word_offsets = simple8b.pack(codes, BLOCK_IDS)
        word_counts = np.diff(word_offsets)
        escape_positions, escape_counts = _find_escapes(codes, len(word_counts))

        block_sizes = word_counts + (escape_counts + 1) // 2
        starts = lengths_to_offsets(block_sizes)[:-1]
        segment = np.zeros(block_sizes.sum(), "<u8")
        segment[concat_ranges(starts, word_counts)] = words
        segment.view("<u4")[
            concat_ranges(2 * (starts + word_counts), escape_counts)
        ] = ids[escape_positions]
        self._sink.write(segment.tobytes())
        self._block_sizes.append(block_sizes)
        self._word_counts.append(word_counts)

    def _choose_dictionary(self, ids: np.ndarray) -> None:
        counts = np.bincount(ids[ids < CODED_IDS])
        repeated_ids = np.flatnonzero(counts > 1)
        self._dictionary = repeated_ids[
            np.argsort(-counts[repeated_ids], kind="stable")
        ][:DICTIONARY_SIZE]
        self._code_of = np.full(CODED_IDS + 1, ESCAPE, np.uint16)
        self._code_of[self._dictionary] = 1 + np.arange(len(self._dictionary))


class ShardReader:
    """Random-access shard reader. Document n spans [``doc_bounds[n]``, ``doc_bounds[n + 1]``)."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        trailer_offset = file.size() - TRAILER.size
        trailer = file.read_at(TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("This is not a complete file of token ids.")
        layout = _footer_dtype(*TRAILER.unpack(trailer)[:-1])
        footer = np.frombuffer(
            file.read_at(layout.itemsize, trailer_offset - layout.itemsize), layout
        )[0]
        self._id_of = np.insert(footer["dictionary"], ESCAPE, 0)
        self._offsets = footer["block_offsets"]
        self._word_counts = footer["word_counts"]
        self.doc_bounds = footer["doc_bounds"].copy()
        self.doc_ids = pa.array(footer["doc_ids"].copy(), mask=footer["is_null"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions [``start``, ``stop``), reading only the required blocks."""
        start_block = start // BLOCK_IDS
        stop_block = -(-stop // BLOCK_IDS)
        offsets = self._offsets[start_block : stop_block + 1]
        word_counts = self._word_counts[start_block:stop_block]
        content = self._file.read_at(
            8 * int(offsets[-1] - offsets[0]), 8 * int(offsets[0])
        )
        starts = offsets[:-1] - offsets[0]
        codes = simple8b.unpack(
            np.frombuffer(content, "<u8")[concat_ranges(starts, word_counts)]
        )
        ids = self._id_of[codes.view(np.int64)]
        escape_positions, escape_counts = _find_escapes(codes, len(word_counts))
        escaped_id_offsets = concat_ranges(2 * (starts + word_counts), escape_counts)
        ids[escape_positions] = np.frombuffer(content, "<u4")[escaped_id_offsets]
        return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def _find_escapes(codes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the escape codes and their count per block."""
    escape_positions = np.flatnonzero(codes == ESCAPE)
    return escape_positions, np.bincount(
        escape_positions // BLOCK_IDS, minlength=n_blocks
    )


def _footer_dtype(n_entries: int, n_blocks: int, n_documents: int) -> np.dtype:
    return np.dtype(
        [
            ("dictionary", "<u4", (n_entries,)),
            ("block_offsets", "<i8", (n_blocks + 1,)),
            ("word_counts", "<u2", (n_blocks,)),
            ("doc_bounds", "<i8", (n_documents + 1,)),
            ("doc_ids", "<i8", (n_documents,)),
            ("is_null", "?", (n_documents,)),
        ]
    )
