"""Verify candidates on their full shingle sets, emitting only the edges needed to connect them.

Each member of a candidate group (the ``circle`` column) is first compared with the group's pivot.
Matches are marked ``settled``: they are already connected and need no pairwise comparison, so a
group of close duplicates costs one comparison per member. The rest are compared with all members in
tiles of bounded size. Groups with many unmatched members are first split by rare shingles. No step
drops an edge that would merge two components.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.llm.common.arrays import lengths_to_offsets, concat_ranges, reduce_runs
from filmfold.llm.common.columns import uniform
from filmfold.llm.minhash.candidates import build_candidate_groups
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import SizedFrame, checkpoint, measure

# Fixed per-member cost added to the shingle count when sizing tiles.
MEMBER_OVERHEAD = 64


def verify_candidates(
    members: DataFrame,
    shingle_sets: SizedFrame,
    threshold: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Return verified edges (a, b) between candidate group ``members`` (pivot, node).

    ``shingle_sets`` has the columns node, halves and shingles. Each task holds about twice
    ``tile_shingles`` shingles in memory at a time.
    """
    shingles = shingle_sets.frame.select("node", "shingles")
    pivot_sets = shingle_sets.derive(shingles.toDF("pivot", "pivot_shingles"))
    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    size = F.size("shingles").cast("long")
    pivot_comparisons = checkpoint(
        skew_join(non_pivots, pivot_sets, "pivot")
        .join(shingles, "node")
        .select(
            F.col("pivot").alias("circle"),
            "node",
            size.alias("size"),
            _meets_jaccard_threshold(
                overlap, size + F.size("pivot_shingles"), threshold
            ).alias("settled"),
        )
    )
    pivot_edges = pivot_comparisons.filter("settled").selectExpr(
        "circle AS a", "node AS b"
    )

    unresolved = _get_unresolved_groups(pivot_comparisons, tile_shingles)
    if unresolved.figures["n_crowded"]:
        is_oversized = F.col("probe_blocks") > 1
        subgroups = _split_by_rare_shingles(
            unresolved.frame.filter(is_oversized), shingles, threshold
        )
        small_groups = unresolved.frame.filter(~is_oversized).select(*subgroups.columns)
        unresolved = _get_unresolved_groups(
            checkpoint(subgroups.unionByName(small_groups)), tile_shingles
        )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, threshold)

    tiles = _replicate_to_tiles(unresolved.frame.join(shingle_sets.frame, "node"))
    return pivot_edges.unionByName(
        tiles.groupBy("circle", "tile").applyInArrow(link_tile, "a long, b long")
    )


def _meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Check the Jaccard threshold using integer arithmetic. Accepts columns or arrays."""
    return threshold.denominator * overlap >= threshold.numerator * (size_sum - overlap)


def _get_unresolved_groups(members: DataFrame, tile_shingles: int) -> SizedFrame:
    """Return the members of groups with pairs left to compare, with each group's block counts."""
    member_cost = F.col("size") + MEMBER_OVERHEAD
    group_stats = (
        members.groupBy("circle")
        .agg(
            F.ceil(F.sum(F.when(~F.col("settled"), member_cost)) / tile_shingles).alias(
                "probe_blocks"
            ),
            F.ceil(F.sum(member_cost) / tile_shingles).alias("target_blocks"),
            F.min("size").alias("least_size"),
            F.count("*").alias("n_members"),
        )
        .filter((F.col("probe_blocks") > 0) & (F.col("n_members") > 1))
        .drop("n_members")
    )
    n_oversized = F.count_if(F.col("probe_blocks") > 1)
    return measure(skew_join(members, group_stats, "circle"), n_crowded=n_oversized)


def _split_by_rare_shingles(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split candidate groups by prefix filtering, preserving every pair that could match.

    A group's shingles are sorted by descending frequency. The last shingle two matching texts share
    is preceded by all their other shared shingles, so it falls in the rare suffix of both. Texts
    with only a passage in common share no such shingle and are separated here.
    """
    exploded = members.join(shingle_sets, "node").withColumn(
        "shingle", F.explode("shingles")
    )
    key = F.xxhash64("circle", "shingle").alias("key")
    exploded = exploded.select("circle", "node", "size", "settled", "least_size", key)
    frequencies = (
        exploded.groupBy("key")
        .agg(F.count("*").alias("n_texts"))
        .filter(F.col("n_texts") > 1)
    )
    frequency_window = Window.partitionBy("circle", "node").orderBy(
        F.desc("n_texts"), "key"
    )
    max_overlap = F.row_number().over(frequency_window).cast("long")
    min_other_size = F.greatest("most_shared", "least_size")
    rare_shingles = (
        skew_join(exploded, frequencies, "key")
        .withColumn("most_shared", max_overlap)
        .filter(
            _meets_jaccard_threshold(
                F.col("most_shared"), F.col("size") + min_other_size, threshold
            )
        )
        .select(
            "key",
            uniform("node").alias("standing"),
            "circle",
            "node",
            "size",
            "settled",
        )
    )
    return build_candidate_groups(checkpoint(rare_shingles)).select(
        F.xxhash64("circle", "pivot").alias("circle"), "node", "size", "settled"
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to a tile column as a target and, unless settled, a row as a probe."""
    n_rows = F.col("probe_blocks")
    n_columns = F.col("target_blocks")
    row, column = (
        F.pmod(F.xxhash64("node"), n_blocks) for n_blocks in (n_rows, n_columns)
    )

    def strided_range(start: Column, length: Column, step: Column) -> Column:
        return F.sequence(start, start + (length - 1) * step, step)

    target_tiles = strided_range(column, n_rows, n_columns)
    probe_tiles = strided_range(row * n_columns, n_columns, F.lit(1))
    tiles = F.when(F.col("settled"), target_tiles).otherwise(
        F.array_union(target_tiles, probe_tiles)
    )
    tile = F.col("tile")
    return members.withColumn("tile", F.explode(tiles)).select(
        "circle",
        "tile",
        "node",
        "settled",
        "halves",
        "shingles",
        (~F.col("settled") & (F.floor(tile / n_columns) == row)).alias("probe"),
        (tile % n_columns == column).alias("target"),
    )


def _find_spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges from probes to matching targets that share an LSH key and aren't yet connected."""
    nodes, is_settled, is_probe, is_target = (
        tile[name].to_numpy() for name in ("node", "settled", "probe", "target")
    )
    halves = (
        tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(nodes), 2, -1)
    )
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    _, shingle_ids, counts = np.unique(
        shingle_sets.flatten().to_numpy(), False, True, True
    )
    max_overlap = reduce_runs(np.add, counts[shingle_ids] > 1, offsets)

    components = np.where(is_settled, -1, np.arange(len(nodes)))
    in_probe = np.zeros(len(counts), bool)
    edges = []
    for probe in np.flatnonzero(
        is_probe & _meets_jaccard_threshold(max_overlap, sizes + max_overlap, threshold)
    ):
        can_match = _meets_jaccard_threshold(
            np.minimum(max_overlap[probe], max_overlap), sizes[probe] + sizes, threshold
        )
        needs_comparison = (
            is_target
            & (components != components[probe])
            & (is_settled | (nodes > nodes[probe]))
        )
        candidates = np.flatnonzero(can_match & needs_comparison)
        candidates = candidates[
            (halves[candidates] == halves[probe]).any(axis=2).all(axis=1)
        ]
        if not len(candidates):
            continue
        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        hits = in_probe[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe_shingles] = False
        overlap = reduce_runs(np.add, hits, lengths_to_offsets(sizes[candidates]))
        matches = candidates[
            _meets_jaccard_threshold(
                overlap, sizes[probe] + sizes[candidates], threshold
            )
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(nodes[probe], target) for target in nodes[matches[first_indices]]]
        components[np.isin(components, matched_components)] = components[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
