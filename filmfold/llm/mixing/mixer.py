"""Plan a data mix from document sizes alone, then shard the documents according to that plan.

Each source is treated as a word stream: its documents in seeded random order, repeated until the
target is reached. The stream is split into blocks, the splitting tree assigns the blocks to shards,
and each shard is shuffled independently. No step needs a global sort of a source or of the mix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.llm.common.columns import uniform
from filmfold.llm.mixing.targets import WeightFunction, with_targets
from filmfold.llm.mixing.tree import explode_draws_to_blocks, split_quotas
from filmfold.scale.joins import skew_join
from filmfold.scale.limits import rows_per_task, shuffle_partitions
from filmfold.scale.materialize import SizedFrame, checkpoint, measure

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = rf"\G[\x20\x09-\x0D]*+{WORD}"
SOURCES_PER_TREE = 512


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix."""

    # Word count of the mix, as a multiple of the corpus word count.
    volume: float = 1.5
    # Maximum number of passes over a source.
    max_epochs: float = 2.0
    # If true, the document that crosses a source's target is included in full if at least half of
    # it fits, and dropped otherwise. If false, it is truncated so every target is met exactly.
    whole_documents: bool = False
    block_words: int = 4_096
    shard_words: int = 32 << 20
    min_shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix, with their repetitions and shard assignments."""

    # One row per source: source_key, source, source_size, weight, target and quota.
    sources: SizedFrame
    # One row per distinct document: document, source_key, size and n_rows.
    documents: DataFrame
    # One row per sampled document and epoch: document, epoch, taken and shard.
    picks: DataFrame
    n_shards: int
    seed: int


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Build a deterministic mix plan for ``docs`` (doc_id, text, source).

    A document's size is its word count, with no upper limit. Null or blank texts have size zero and
    are never sampled. Null sources and ids are treated as ordinary values. Rows that are identical
    in all three columns each count, and are included or excluded together. Other columns are
    ignored, and empty input produces an empty plan.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    source_key = F.xxhash64("source").alias("source_key")
    doc_sizes = docs.select(_document_key(), source_key, word_count.alias("size"))
    total_words = F.sum(F.col("size") * F.col("n_rows"))
    documents = measure(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("n_rows")),
        n_words=total_words,
    )
    source_sizes = documents.frame.groupBy("source_key", "document.source").agg(
        total_words.alias("source_size")
    )
    word_budget = settings.volume * (documents.figures["n_words"] or 0)
    sources = with_targets(
        weight_fn(checkpoint(source_sizes)), word_budget, settings.max_epochs
    )
    sources = measure(
        sources.withColumn("quota", F.ceil(_rounded_target() / settings.block_words))
    )

    n_shards = max(settings.min_shards, math.ceil(word_budget / settings.shard_words))
    n_trees = max(1, math.ceil(sources.n_rows / SOURCES_PER_TREE))
    leaves = split_quotas(sources.frame, n_shards, settings.seed, n_trees)
    blocks = explode_draws_to_blocks(leaves, settings.seed)
    streams = skew_join(_with_offsets(documents, settings.seed), sources, "source_key")
    samples = _explode_epochs(streams, settings).join(
        blocks.hint("merge"), ["source_key", "block"]
    )
    samples = samples.select("document", "epoch", "taken", "size", "shard")
    return MixPlan(sources, documents.frame, samples, n_shards, settings.seed)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mix by emitting each row of ``docs`` once for every time the plan samples it.

    The output has the same columns as ``docs``, with one randomly ordered partition per shard.
    Partially sampled texts are truncated after the last included word.
    """
    keyed_docs = docs.select(_document_key(), F.struct("*").alias("row"))
    sample = F.struct("epoch", "taken", "size", "shard")
    samples_by_doc = plan.picks.groupBy("document").agg(
        F.collect_list(sample).alias("picks")
    )
    sampled_docs = skew_join(keyed_docs, samples_by_doc, "document").select(
        "document", "row", F.inline("picks")
    )

    words = F.regexp_extract_all("row.text", F.lit(SPACED_WORD), 0)
    truncated = F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")
    text = F.when(F.col("taken") < F.col("size"), truncated).otherwise(
        F.col("row.text")
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {"text": text}
    return (
        sampled_docs.repartitionById(plan.n_shards, "shard")
        .sortWithinPartitions(F.xxhash64(F.lit(plan.seed), "epoch", "document"))
        .select(*(column.alias(name) for name, column in columns.items()))
    )


def summarize_usage(plan: MixPlan) -> DataFrame:
    """Return the sampled word count and shard assignments for each input row of the plan.

    The output columns are doc_id, size, source_size, target, taken, source and shards.
    """
    usage = plan.picks.groupBy("document").agg(
        F.sum("taken").alias("taken"),
        F.array_sort(F.collect_list("shard")).alias("shards"),
    )
    documents = plan.documents.join(usage, "document", "left")
    exploded = documents.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
    return skew_join(exploded, plan.sources, "source_key").select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
        F.coalesce("shards", F.array()).alias("shards"),
    )


def _document_key() -> Column:
    """Build the document join key. It is null-safe because null struct fields compare equal."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )


def _rounded_target() -> Column:
    return F.round("target").cast("long")


def _with_offsets(documents: SizedFrame, seed: int) -> DataFrame:
    """Add ``offset``: the number of words preceding each document in its source's random order.

    Running totals are computed per range bucket (``lane``) to spread a large source across tasks.
    """
    spark = documents.frame.sparkSession
    n_buckets = max(
        shuffle_partitions(spark), math.ceil(documents.n_rows / rows_per_task(spark))
    )
    sort_key = uniform(F.lit(seed), "document")
    bucketed = documents.frame.filter(F.col("size") > 0).withColumns(
        {
            "place": sort_key,
            "lane": F.floor(sort_key * n_buckets),
            "words": F.col("size") * F.col("n_rows"),
        }
    )

    def sum_preceding_words(partition_cols: list[str], order_cols: list[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("words").over(cumulative_window) - F.col("words")

    bucket_cols = ["source_key", "lane"]
    buckets = bucketed.groupBy(*bucket_cols).agg(F.sum("words").alias("words"))
    buckets = buckets.select(
        *bucket_cols, sum_preceding_words(["source_key"], ["lane"]).alias("lane_offset")
    )
    offset = F.col("lane_offset") + sum_preceding_words(
        bucket_cols, ["place", "document"]
    )
    return bucketed.join(buckets, bucket_cols).withColumn("offset", offset)


def _explode_epochs(streams: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per sampled document and epoch, with the block where the document starts."""
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("target") / F.col("source_size")).cast("int")
    )
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    remaining_words = _rounded_target() - start
    if settings.whole_documents:
        sampled_words = F.when(2 * remaining_words >= F.col("words"), F.col("size"))
    else:
        sampled_words = F.least(
            "size", F.round(remaining_words / F.col("n_rows")).cast("long")
        )
    return (
        streams.withColumn("epoch", F.explode(epochs))
        .withColumns(
            {"taken": sampled_words, "block": F.floor(start / settings.block_words)}
        )
        .filter(F.col("taken") > 0)
    )
