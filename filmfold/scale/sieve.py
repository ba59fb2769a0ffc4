"""A Bloom filter that drops non-matching rows before they are shuffled for a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Bloom filter has at most this many rows of two longs, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 19
BITS_PER_KEY = 3


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, hash_col: str) -> DataFrame:
    """Keep rows whose 64-bit hash in ``hash_col`` occurs in ``keys_df``, plus some false positives.

    Uses a blocked Bloom filter, in which each key sets a few bits of one word. With tens of
    millions of keys, the filter saturates and most rows pass.
    """
    word_index = F.pmod(
        F.shiftright(hash_col, 6 * BITS_PER_KEY), F.lit(BLOOM_FILTER_WORDS)
    )
    bit_positions = (
        f"int(shiftright({hash_col}, {6 * n}) & 63)" for n in range(BITS_PER_KEY)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    may_match = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) == mask
    )
    return df.join(F.broadcast(bloom), may_match, "left_semi")
