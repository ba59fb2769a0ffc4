"""Deduplicate redelivered rows, regardless of how late they arrive.

A watermark would miss late duplicates, and without one Spark's state would grow without bound.
New rows are therefore checked against the stored rows instead. Duplicates are identical in all
columns, including ``day``, so only the days present in a batch are read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.functions.times import day_of
from filmfold.jobs.dated_table import DatedTable, checkpoint_with_days
from filmfold.operators.votes import is_valid
from filmfold.scale.joins import skew_join
from filmfold.scale.layout import repartition_to_fit_memory
from filmfold.scale.materialize import measure


def unseen(rows: DataFrame, key: str, *tables: DatedTable) -> DataFrame:
    """Return the deduplicated rows whose ``key`` is not in any of ``tables``.

    All inputs must have a ``day`` column. Only the keys and the few rows with duplicate keys are
    shuffled; the other rows keep their order.
    """
    batch = checkpoint_with_days(rows)
    keys = batch.frame.select(key, F.lit(False).alias("stored"))
    for table in tables:
        if table.exists():
            existing = table.on_days(batch).select(key, F.lit(True).alias("stored"))
            if batch.broadcastable:
                existing = skew_join(
                    existing, batch.derive(batch.frame.select(key)), key, "left_semi"
                )
            keys = keys.union(existing)
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(key).alias("repeated_key")
    duplicate_keys = measure(
        repartition_to_fit_memory(keys, batch.n_rows, key)
        .groupBy(key)
        .agg(F.count("*").alias("n_copies"), F.max("stored").alias("stored"))
        .filter("n_copies > 1")
        .select(join_key, (F.col("stored") & F.isnotnull(key)).alias("stored"))
    )
    flagged = skew_join(
        batch.frame.select("*", join_key), duplicate_keys, "repeated_key", "left"
    )
    unique_rows = flagged.filter("stored IS NULL").select(*rows.columns)
    return unique_rows.union(
        flagged.filter("NOT stored").select(*rows.columns).distinct()
    )


def admit(
    table: DatedTable, rows: DataFrame, key: str, time: str, label: str
) -> DataFrame:
    """Deduplicate and append new rows, adding ``day`` (from ``time``) and ``batch`` columns.

    Returns the rows as stored, so a retried batch sees the same rows as new.
    """
    new_rows = unseen(rows.withColumn("day", day_of(F.col(time))), key, table)
    return table.append(new_rows.withColumn("batch", F.lit(label)), label)


def admit_votes(
    table: DatedTable, feed: DataFrame, label: str, time: str = "received_at"
) -> DataFrame:
    """Append and return a batch's valid votes, deduplicated by ``vote_id``."""
    return admit(table, feed.filter(is_valid()), "vote_id", time, label)
