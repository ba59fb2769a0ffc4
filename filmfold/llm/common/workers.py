"""Session configuration for operators that pass full texts to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from filmfold.scale.workers import distribute_library

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly below the largest slice size used by an operator, so that a batch fits in one slice.
BATCH_BYTES = 3_750_000


def configure_text_workers(spark: SparkSession) -> None:
    """Distribute the library to executors and set an Arrow batch size limit if there is none.

    Spark's default batch of 10,000 texts is tens of megabytes, and each task holds several off-heap
    copies of it across the JVM and Python. The batch size does not affect results.
    """
    distribute_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
