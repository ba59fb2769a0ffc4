"""Write a corpus as shards of token ids and read them back as a DataFrame."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmfold.llm.common.columns import sanitize_utf8
from filmfold.llm.common.files import Batches, open_file, read_manifest, write_parts
from filmfold.llm.common.texts import iter_slices
from filmfold.llm.tokens.encoding import TEXT_BATCH_BYTES, encoder
from filmfold.llm.tokens.shard_format import SEGMENT_IDS, ShardReader, ShardWriter
from filmfold.scale.limits import shuffle_partitions
from filmfold.scale.workers import distribute_library
from filmfold.sources.folders import qualify_path


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    by_word: bool = False,
    sort: bool = True,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into Simple-8b files in a new folder; return the manifest.

    Each text is encoded in full without added special tokens, then ``eos_token_id`` is appended.
    Null or empty text produces only that id. ``by_word`` produces the same ids several times faster
    for tokenizers that discard whitespace, and raises ValueError for other tokenizers.

    With ``sort``, documents are ordered by ascending doc_id, nulls last, with ties broken by a hash
    of the text. Otherwise there is no shuffle, and each partition is written to one file in its
    existing order. Duplicate rows are preserved and other columns are ignored. Empty input produces
    no shard files.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder(definition, by_word)
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def write_shard(batches: Batches, sink: pa.NativeFile) -> dict[str, int]:
        writer = ShardWriter(sink)
        encode = encoder(broadcast_definition.value, by_word).encode
        for batch in batches:
            for row_slice in iter_slices(batch["text"], TEXT_BATCH_BYTES):
                ids, lengths = encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_token_id)
                writer.add(batch["doc_id"][row_slice], ids_with_eos, lengths + 1)
        return writer.finish()

    input_df = docs.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
    if sort:
        sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
        input_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
    return write_parts(
        input_df, folder, ".s8b", write_shard, "n_documents long, n_ids long"
    )


def read_tokens(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read one row per stored document: doc_id, start (global token offset), n_tokens and ids.

    ``ids`` is an array or, with ``as_bytes``, packed little-endian unsigned 32-bit integers.
    """
    distribute_library(spark)
    # The manifest has only one row per file, so an unpartitioned window is safe.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_ids").over(preceding_window), F.lit(0))
    files = read_manifest(spark, folder).select("file", start.alias("start"))
    ids_type = "binary" if as_bytes else "array<long>"
    return files.repartition(shuffle_partitions(spark)).mapInArrow(
        partial(_read_shards, folder=qualify_path(spark, folder), as_bytes=as_bytes),
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all shards to doc_id, start, n_tokens and ``ids_crc32`` to verify or compare them."""
    tokens_df = read_tokens(spark, folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_shards(batches: Batches, folder: str, as_bytes: bool) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            yield from _read_document_batches(
                ShardReader(file), entry["start"], as_bytes
            )


def _read_document_batches(
    shard: ShardReader, shard_offset: int, as_bytes: bool
) -> Batches:
    start_doc = 0
    while start_doc < len(shard.doc_ids):
        stop_doc = int(
            np.searchsorted(
                shard.doc_bounds[:-1], shard.doc_bounds[start_doc] + SEGMENT_IDS
            )
        )
        bounds = shard.doc_bounds[start_doc : stop_doc + 1]
        ids = shard.ids(int(bounds[0]), int(bounds[-1]))
        offsets = (bounds - bounds[0]).astype(np.int32)
        if as_bytes:
            buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
            ids_column = pa.Array.from_buffers(
                pa.binary(), stop_doc - start_doc, buffers
            )
        else:
            ids_column = pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
        yield pa.record_batch(
            [
                shard.doc_ids[start_doc:stop_doc],
                shard_offset + bounds[:-1],
                np.diff(bounds),
                ids_column,
            ],
            ["doc_id", "start", "n_tokens", "ids"],
        )
        start_doc = stop_doc
