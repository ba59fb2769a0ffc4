"""Partitioning helpers that keep the rows per task bounded as the input grows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmfold.scale.joins import MAX_HOT_KEYS
from filmfold.scale.limits import rows_per_task
from filmfold.scale.materialize import measure

# An aggregation task holds about this many copies of its rows in hash tables and sort buffers.
COPIES_IN_MEMORY = 4
# Below this size, task startup overhead outweighs the gain in parallelism.
MIN_ROWS_IN_MEMORY = 5_000
SAMPLED_ROWS_PER_HOT_KEY = 200


def n_shares(spark: SparkSession, n_rows: float) -> int:
    """Return a partition count for ``n_rows`` rows such that each partition fits in task memory."""
    partition_size = max(rows_per_task(spark) // COPIES_IN_MEMORY, MIN_ROWS_IN_MEMORY)
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / MIN_ROWS_IN_MEMORY)
    )
    return max(math.ceil(n_rows / partition_size), parallelism, 1)


def repartition_to_fit_memory(df: DataFrame, n_rows: float, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` so that each partition fits in task memory.

    Aggregations and windows that include the keys then need no further shuffle. Spark itself sizes
    tasks by compressed bytes, which are a poor estimate of the memory that narrow rows use.
    """
    return df.repartition(n_shares(df.sparkSession, n_rows), *keys)


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with regular keys and those with hot keys, or None if no key is hot.

    A key is hot if it has too many rows for one task. Hot keys are detected by sampling, which
    costs an extra scan of ``df``. Every row belongs to exactly one of the two outputs.
    """
    max_rows = rows_per_task(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / max_rows)
    sample = df.select(F.xxhash64(key).alias("hot_key")).sample(fraction, seed=1)
    counts = (
        sample.groupBy("hot_key").count().filter(F.col("count") > max_rows * fraction)
    )
    hot_keys = measure(
        counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).select("hot_key")
    )
    if hot_keys.n_rows == 0:
        return df, None
    hot_keys_df = F.broadcast(hot_keys.frame)
    is_hot = F.xxhash64(key) == F.col("hot_key")
    return df.join(hot_keys_df, is_hot, "left_anti"), df.join(
        hot_keys_df, is_hot, "left_semi"
    )
