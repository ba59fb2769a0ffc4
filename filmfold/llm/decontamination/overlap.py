"""Measure and remove the overlap between a corpus and a benchmark.

Each task splits its documents into shards, builds a suffix array per shard, and searches it for
every suffix of every benchmark item. The corpus is not shuffled, and the benchmark is not
broadcast: tasks stream it from shared storage in batches, so it can be any size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.llm.common.files import Batches, open_file
from filmfold.llm.common.texts import map_slices, iter_slices
from filmfold.llm.common.workers import configure_text_workers
from filmfold.llm.decontamination.shard_search import IndexedShard
from filmfold.sources.folders import glob_paths, scratch_folder

WINDOW_WORDS = 13
SHARD_BYTES = 4 << 20
ITEMS_PER_BATCH = 2_048
OVERLAP_SCHEMA = "n_words long, n_hit long, item_ids array<string>, longest_match long, longest_match_at long"


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add an ``overlap`` struct comparing each ``text`` with the ``benchmark`` (item_id, text).

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A window is
    an n-gram of ``window_words`` words from an item, or the whole item if it is shorter.

    The struct has these fields:

    - ``n_words``: number of words in the text.
    - ``n_hit``: number of words covered by any matching window.
    - ``item_ids``: sorted string ids of the items with a matching window.
    - ``longest_match``: length of the longest word sequence shared with an item.
    - ``longest_match_at``: word offset at which that sequence starts.
    - ``contaminated``: true if ``n_hit`` is positive and at least ``min_percent`` of ``n_words``.

    Texts and items are never truncated, and nulls have no words. Rows are evaluated independently,
    so duplicates get the same result. Duplicate item ids are listed once, and items with a null id
    count toward hits but are not listed. With an empty benchmark nothing is contaminated. Other
    columns pass through, except that an existing ``overlap`` is replaced.
    """
    read_items = _stage_benchmark(benchmark)
    index_shard = partial(IndexedShard, window_words=window_words)

    @F.arrow_udf(OVERLAP_SCHEMA)
    def search_suffix_arrays(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda shard: index_shard(shard).overlaps(read_items()), texts, shard_bytes
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it at every use of its result.
    search_result = search_suffix_arrays.asNondeterministic()(
        F.col("text").cast("string")
    )
    overlap = F.col("overlap")
    is_contaminated = (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= min_percent * overlap["n_words"]
    )
    return docs.withColumn("overlap", search_result).withColumn(
        "overlap", overlap.withField("contaminated", is_contaminated)
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop the rows that ``with_overlap`` flags as contaminated, preserving all input columns."""
    overlap_df = with_overlap(
        docs.select("text", F.struct("*").alias("row")), benchmark, **options
    )
    return overlap_df.filter(~F.col("overlap.contaminated")).select("row.*")


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find the longest verbatim match in ``docs`` for each item id with at least one shared word.

    The columns are item_id, ``length`` in words, and one location: ``item_at``, doc_id, ``doc_at``.
    """
    read_items = _stage_benchmark(benchmark)

    def search(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_slices(batch["text"], shard_bytes):
                shard = IndexedShard(batch["text"][rows], WINDOW_WORDS)
                yield from (
                    shard.longest_matches(items, batch["doc_id"][rows])
                    for items in read_items()
                )

    shard_matches = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(
        search, "item_id string, length long, item_at long, doc_id long, doc_at long"
    )
    longest_match = F.max(F.struct("length", "item_at", "doc_id", "doc_at")).alias(
        "longest"
    )
    return (
        shard_matches.groupBy("item_id")
        .agg(longest_match)
        .select("item_id", "longest.*")
    )


def _stage_benchmark(benchmark: DataFrame) -> Callable[[], Batches]:
    """Write the benchmark to shared storage and return a function that streams it in batches."""
    spark = benchmark.sparkSession
    configure_text_workers(spark)
    folder = f"{scratch_folder(spark, 'benchmark')}/items"
    columns = (F.col(name).cast("string") for name in ("item_id", "text"))
    benchmark.select(*columns).write.parquet(folder)
    locations = glob_paths(spark, f"{folder}/part-*")

    def read_items() -> Batches:
        for location in locations:
            with open_file(location) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    ITEMS_PER_BATCH, use_threads=False
                )

    return read_items
