"""Session settings that tune broadcasting and partitioning. They never affect results."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.filmfold.broadcastBytes"
ROWS_PER_TASK = "spark.filmfold.rowsPerTask"
# Building a broadcast table takes several times its size in heap, and a few may be held at once.
HEAP_PER_BROADCAST_BYTE = 48


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in uncompressed bytes, at which a table is broadcast."""
    default = min(64 << 20, _heap_bytes(spark.sparkContext) // HEAP_PER_BROADCAST_BYTE)
    return int(spark.conf.get(BROADCAST_BYTES, str(default)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum input or output rows for one key before it is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for shuffles that Spark must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@lru_cache(maxsize=1)
def _heap_bytes(context: SparkContext) -> int:
    return context._jvm.Runtime.getRuntime().maxMemory()
