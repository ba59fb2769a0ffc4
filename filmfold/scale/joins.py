"""Equi-joins that broadcast tables measured to be small and otherwise salt hot keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.scale.limits import rows_per_task
from filmfold.scale.materialize import SizedFrame, checkpoint, measure, ensure_sized

# Only the hottest keys are salted. Any other key accounts for less than 1/MAX_HOT_KEYS of the
# work and is joined unsalted.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 4_096
SAMPLED_ROWS_PER_SALT = 20
INEXACT_TYPES = re.compile("float|double|array|map")


def skew_join(
    df: DataFrame,
    table: DataFrame | SizedFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with ``table`` on keys that may be heavily skewed.

    A small table is broadcast. Otherwise both sides are shuffled, and each hot key is salted to
    spread it across tasks. ``how`` is inner, left, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    table = ensure_sized(table)
    if table.derived and not table.broadcastable:
        table = measure(table.frame)
    if table.broadcastable:
        return df.join(F.broadcast(table.frame), keys, how)
    salt_counts = _hot_key_salt_counts(
        df, table.frame, keys, split_table=how == "inner"
    )
    if salt_counts.n_rows == 0:
        return df.join(table.frame.hint("merge"), keys, how)
    left = _add_salt(df, salt_counts.frame, keys, own="row_lane", other="table_lane")
    right = _add_salt(
        table.frame, salt_counts.frame, keys, own="table_lane", other="row_lane"
    )
    return _join_salted(left, right.hint("merge"), keys, how)


def prepare_for_skew_join(table: SizedFrame, df: DataFrame) -> DataFrame:
    """Checkpoint an expensive ``df`` if joining it with ``table`` will sample it for hot keys."""
    return df if table.broadcastable else checkpoint(df)


def _hot_key_salt_counts(
    df: DataFrame, table: DataFrame, keys: list[str], split_table: bool
) -> SizedFrame:
    """Return the number of salt buckets per join side for each key that would overload a task.

    Keys, including nulls, are identified by hash, and their frequencies are estimated from a
    sample. Both approximations affect only partitioning, not the join result.
    """
    max_rows = rows_per_task(df.sparkSession)
    rows_per_side = math.sqrt(max_rows)
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_side)

    def sample_key_hashes(frame: DataFrame, is_left: bool) -> DataFrame:
        hashed = frame.select(
            F.xxhash64(*keys).alias("key_hash"), F.lit(is_left).alias("is_row")
        )
        return hashed.sample(fraction, seed=1)

    def estimate_count(condition: Column) -> Column:
        return F.greatest(F.count_if(condition) / fraction, F.lit(1.0))

    def cap_buckets(n_buckets: Column) -> Column:
        return F.least(F.ceil(n_buckets), F.lit(MAX_SALT_BUCKETS)).cast("int")

    n_right = estimate_count(~F.col("is_row"))
    n_joined = estimate_count(F.col("is_row")) * n_right
    right_buckets = (
        cap_buckets(F.least(n_right / rows_per_side, n_joined / max_rows))
        if split_table
        else F.lit(1)
    )
    return measure(
        sample_key_hashes(df, True)
        .unionByName(sample_key_hashes(table, False))
        .groupBy("key_hash")
        .agg(
            n_joined.alias("work"),
            cap_buckets(n_joined / max_rows / right_buckets).alias("row_lanes"),
            right_buckets.alias("table_lanes"),
        )
        .filter(F.col("work") > max_rows)
        .orderBy(F.desc("work"))
        .limit(MAX_HOT_KEYS)
        .drop("work")
    )


def _add_salt(
    frame: DataFrame, salt_counts: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Assign each row one salt for its own side and replicate it for every salt of the other side.

    The salt is a hash of the row's values and its partition ID, so duplicates are spread out too.
    A retried task must produce the same salts, so columns containing floating-point numbers,
    arrays or maps, which may be nondeterministic, are excluded from the hash.
    """
    hash_cols = [
        name for name, dtype in frame.dtypes if not INEXACT_TYPES.search(dtype)
    ]
    own_buckets, other_buckets = (
        F.coalesce(f"{name}s", F.lit(1)) for name in (own, other)
    )
    hashed = frame.withColumn("key_hash", F.xxhash64(*keys))
    return hashed.join(F.broadcast(salt_counts), "key_hash", "left").select(
        *frame.columns,
        F.pmod(F.hash(*hash_cols, F.spark_partition_id()), own_buckets).alias(own),
        F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(other),
    )


def _join_salted(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return left.join(right, [*keys, "row_lane", "table_lane"], how).drop(
        "row_lane", "table_lane"
    )
