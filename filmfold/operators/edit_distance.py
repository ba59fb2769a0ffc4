"""Exact similarity join for small edit distances, implemented as equi-joins on string segments."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint, measure, ensure_parallelism
from filmfold.scale.sieve import apply_bloom_filter

BUCKET, REST = "bucket", "rest"
# Above this many candidate pairs per string, splitting a bucket is cheaper than comparing them all.
MAX_PAIRS_PER_TEXT = 30
# After this many splits a fifth of each string remains, and all pairs in a bucket are compared.
MAX_SPLIT_DEPTH = 4


def edit_distance_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_edits: int
) -> DataFrame:
    """Return the distinct string pairs at most ``max_edits`` apart, with their ``distance``.

    Any other columns must exist on both sides and are used as equi-join keys.

    If a right-side string is split into ``max_edits + 1`` segments, at least one is unchanged by
    the edits, so strings are bucketed by segment (Li, Deng, Wang and Feng, 2011). A skewed bucket,
    such as the one for "the la", is too large to compare pairwise. Removing the shared segment does
    not increase the edit distance, so the remainders are split recursively into smaller buckets.
    """
    join_keys = [name for name in left.columns if name != left_col]
    unshifted_alignments = [(0, segment, 0) for segment in range(max_edits + 1)]
    initial_bucket = F.xxhash64(F.lit(0), *join_keys)
    sized_left = measure(
        left.distinct().withColumns({BUCKET: initial_bucket, REST: F.col(left_col)})
    )
    sized_right = measure(
        right.distinct().withColumns({BUCKET: initial_bucket, REST: F.col(right_col)})
    )
    probes, segments, candidates = ensure_parallelism(sized_left), sized_right.frame, []
    for depth in range(1, MAX_SPLIT_DEPTH + 1):
        segments = _assign_buckets(segments, max_edits, unshifted_alignments)
        filtered_probes = measure(
            apply_bloom_filter(
                _assign_buckets(probes, max_edits, _alignments(max_edits)),
                segments,
                BUCKET,
            )
        )
        filtered_segments = measure(
            apply_bloom_filter(segments, filtered_probes.frame, BUCKET)
        )
        probes, segments = filtered_probes.frame, filtered_segments.frame
        skew_threshold = MAX_PAIRS_PER_TEXT if depth < MAX_SPLIT_DEPTH else math.inf
        skewed_buckets = measure(_find_skewed_buckets(probes, segments, skew_threshold))
        unskewed_probes, unskewed_segments = (
            skew_join(df.drop(REST), skewed_buckets, BUCKET, "left_anti")
            for df in (probes, segments)
        )
        pairs = skew_join(
            unskewed_probes,
            filtered_segments.derive(unskewed_segments),
            [BUCKET, *join_keys],
        )
        candidates.append(pairs.drop(BUCKET))
        if skewed_buckets.n_rows == 0:
            break
        probes = skew_join(probes, skewed_buckets, BUCKET, "left_semi")
        segments = skew_join(segments, skewed_buckets, BUCKET, "left_semi")
    distance = F.levenshtein(left_col, right_col, max_edits)
    matches = reduce(DataFrame.unionByName, candidates).filter(distance >= 0)
    return checkpoint(matches.distinct().withColumn("distance", distance))


def _alignments(max_edits: int) -> list[tuple[int, int, int]]:
    """List an unchanged segment's possible alignments as (length difference, segment, shift).

    At least one unchanged segment has no more edits than segments before it, and likewise after it.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _assign_buckets(
    df: DataFrame, max_edits: int, alignments: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Explode rows by alignment, assign each a sub-bucket, and remove the segment from ``rest``."""
    length_diff, segment, shift = (F.col("alignment")[index] for index in range(3))
    length = F.length(REST) - length_diff
    start, end = (
        F.floor(length * (segment + step) / (max_edits + 1)).cast("int")
        for step in (0, 1)
    )
    segment_text = F.substr(REST, start + shift + 1, end - start)
    remainder = F.concat(F.left(REST, start + shift), F.substr(REST, end + shift + 1))
    return (
        df.withColumn(
            "alignment", F.explode(F.lit([list(item) for item in alignments]))
        )
        .withColumns(
            {BUCKET: F.xxhash64(BUCKET, length, segment, segment_text), REST: remainder}
        )
        .drop("alignment")
    )


def _find_skewed_buckets(
    probes: DataFrame, segments: DataFrame, skew_threshold: float
) -> DataFrame:
    """Return the buckets with more than ``skew_threshold`` candidate pairs per string."""
    n_pairs = F.count_if("is_left").cast("double") * F.count_if(~F.col("is_left"))
    return (
        probes.select(BUCKET, F.lit(True).alias("is_left"))
        .union(segments.select(BUCKET, F.lit(False)))
        .groupBy(BUCKET)
        .agg((n_pairs > skew_threshold * F.count("*")).alias("is_crowded"))
        .filter("is_crowded")
        .select(BUCKET)
    )
