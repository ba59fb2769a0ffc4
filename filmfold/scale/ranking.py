"""Ranking and median helpers that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.scale.joins import skew_join
from filmfold.scale.limits import rows_per_task, shuffle_partitions
from filmfold.scale.materialize import checkpoint, measure

# Up to this rank threshold, Spark applies the per-group limit map-side, before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# monotonically_increasing_id stores the row offset in these low bits and the partition ID above.
ROW_BITS = 33
RANKS_PER_CHUNK = 10_000

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. ``order`` must have no ties."""
    spark = df.sparkSession
    if k > int(spark.conf.get(GROUP_LIMIT_SETTING)):
        sized = measure(df)
        df = sized.frame
        if sized.n_rows > rows_per_task(spark):
            return _rank_large_groups(df, keys, order).filter(F.col("rank") <= k)
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("long")
    )


def rank_all(df: DataFrame, order: Order) -> DataFrame:
    """Add a global, 1-based row number as ``rank``. ``order`` must have no ties.

    Rows are range-partitioned and sorted. A row's rank is its position in its partition plus the
    sizes of the preceding partitions. Sampling the range boundaries costs an extra scan of ``df``.
    """
    indexed = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    ).withColumn("range", F.shiftright("place", ROW_BITS))
    # Safe to collect: one row per partition, regardless of data size.
    partition_sizes = dict(indexed.groupBy("range").count().collect())
    start_ranks = [1]
    for partition_id in range(max(partition_sizes, default=0)):
        start_ranks.append(start_ranks[-1] + partition_sizes.get(partition_id, 0))
    rank_sql = f"array({', '.join(map(str, start_ranks))})[int(range)] + place % {1 << ROW_BITS}"
    return indexed.select(*df.columns, F.expr(rank_sql).alias("rank"))


def with_lead_values(
    df: DataFrame, key: str, order: Order, value_col: str, n_leads: int = 1
) -> DataFrame:
    """Add ``following``, an array of ``value_col`` from the next ``n_leads`` rows of each ``key``.

    Entries past a key's last row are null. The sorted rows are split into chunks that overlap by
    ``n_leads``, which matches a window partitioned by key without sorting a whole key in one task.
    """
    own_chunk, first_chunk = (
        F.floor((F.col("rank") - n) / RANKS_PER_CHUNK) for n in (0, n_leads)
    )
    window = Window.partitionBy("chunk", key).orderBy("rank")
    leads = F.array(
        *(F.lead(value_col, offset).over(window) for offset in range(1, n_leads + 1))
    )
    return (
        rank_all(df, [key, *order])
        .withColumn("chunk", F.explode(F.sequence(first_chunk, own_chunk)))
        .withColumn("following", leads)
        .filter(F.col("chunk") == own_chunk)
        .drop("rank", "chunk")
    )


def explode_ranks(df: DataFrame, n_ranks: Column, max_ranks: int) -> DataFrame:
    """Explode each row into one per ``place`` from 1 to ``n_ranks``, for joining with ranked rows.

    If the upper bound ``max_ranks`` exceeds the chunk size, chunks are spread across tasks first.
    """
    first = F.col("first_place")
    last = F.col("last_place")
    chunks = (
        df.withColumn("last_place", n_ranks)
        .filter(last > 0)
        .withColumn(
            "first_place", F.explode(F.sequence(F.lit(1), last, F.lit(RANKS_PER_CHUNK)))
        )
    )
    if max_ranks > RANKS_PER_CHUNK:
        chunks = chunks.repartition(
            shuffle_partitions(df.sparkSession), *chunks.columns
        )
    ranks = F.sequence(first, F.least(first + RANKS_PER_CHUNK - 1, last))
    return chunks.select(*df.columns, F.explode(ranks).alias("place"))


def with_median_bounds(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add each group's lower and upper median to a histogram with one row per group and value.

    ``lower_middle`` and ``upper_middle`` hold the value in the rows containing the group's two
    middle observations, and are null elsewhere. The two coincide if the group size is odd.
    """
    window = Window.partitionBy(*keys)
    total = F.sum(weight_col).over(window)
    running_total = F.sum(weight_col).over(
        window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    with_totals = histogram.withColumns({"group_size": total, "through": running_total})
    size = F.col("group_size")
    end = 2 * F.col("through")
    start = end - 2 * F.col(weight_col)
    return with_totals.select(
        *histogram.columns,
        F.when((start < size) & (size <= end), F.col(value_col)).alias("lower_middle"),
        F.when((start <= size) & (size < end), F.col(value_col)).alias("upper_middle"),
    )


def median_from_bounds() -> Column:
    """Return an aggregate that computes a group's exact median after ``with_median_bounds``."""
    return (F.max("lower_middle").cast("double") + F.max("upper_middle")) / 2


def _rank_large_groups(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    ranked = rank_all(df, [*keys, *order])
    first_ranks = ranked.groupBy(*keys).agg(F.min("rank").alias("first_rank"))
    return skew_join(ranked, first_ranks, keys).select(
        *df.columns, (F.col("rank") - F.col("first_rank") + 1).alias("rank")
    )
