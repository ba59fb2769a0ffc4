"""Per-shard graph index construction and cross-shard search.

A search visits one shard at a time and counts only the matches that shard owns, to avoid double
counting. It then continues to every other shard that contains one of its matches. This finds a
whole near-duplicate cluster, even one spanning many shards, without materializing its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.llm.common.arrays import lengths_to_offsets, run_indices, concat_ranges
from filmfold.llm.embeddings.graph import GraphSettings, ShardGraph
from filmfold.llm.embeddings.sharding import explode_salts, assign_salt
from filmfold.llm.embeddings.vectors import to_scaled_matrix, paired_cosines
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import SizedFrame, checkpoint, measure

QUERIES_PER_SALT = 4_096
VISIT_SCHEMA = (
    "shard long, node long, n_matches long, linked array<long>, "
    "next_shards array<long>, hints array<long>"
)


def build_index(
    nodes: DataFrame, assignments: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return each assigned node with its vector, ``shards`` and ``neighbours`` across all shards."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        edges = ShardGraph(
            to_scaled_matrix(shard["vector"]), min_cosine, settings
        ).build()
        neighbours = _group_values_by_row(
            edges[:, 0], shard["node"].to_numpy()[edges[:, 1]], len(shard)
        )
        return shard.select(["node", "shard", "owner"]).append_column(
            "neighbours", neighbours
        )

    # Both joins select the same columns so that they reuse one shuffle of the vectors.
    vectors = nodes.select("node", "vector", "n_rows")
    adjacency = (
        assignments.join(vectors, "node")
        .groupBy("shard")
        .applyInArrow(
            build_shard_graph,
            "node long, shard long, owner boolean, neighbours array<long>",
        )
    )
    merged = adjacency.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.collect_list("shard").alias("shards"),
        F.max_by("shard", "owner").alias("home"),
    )
    return checkpoint(merged.join(vectors, "node"))


def search_all(
    index: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Query the index with each of its nodes and return one row per node and visited shard.

    ``n_matches`` counts the input rows represented by the other matching nodes that the shard owns.
    ``linked`` lists enough matching nodes to connect all matches.
    """

    def search_local(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("member")
        query_columns = shard.select(["visited", "member", "member", "member_vector"])
        local_queries = query_columns.rename_columns(
            ["shard", "node", "hint", "vector"]
        )
        return _search_shard(local_queries, shard, min_cosine, settings)

    members = index.withColumn("shard", F.explode("shards"))
    # The first pass queries each shard with its own members, so queries need no separate shuffle.
    local_visits = (
        _alias_member_columns(members)
        .groupBy("visited")
        .applyInArrow(search_local, VISIT_SCHEMA)
    )
    latest_visits = all_visits = checkpoint(local_visits)
    while (pending := measure(_get_pending_visits(latest_visits, all_visits))).n_rows:
        queries = skew_join(index.select("node", "vector"), pending, "node")
        latest_visits = checkpoint(
            _search_shards(
                queries,
                _compute_salt_counts(pending.frame),
                members,
                min_cosine,
                settings,
            )
        )
        all_visits = all_visits.union(latest_visits)
    return all_visits


def _get_pending_visits(latest_visits: DataFrame, all_visits: DataFrame) -> DataFrame:
    """Return the (shard, node, hint) visits requested by the latest pass and not yet completed."""
    return (
        latest_visits.select("node", F.inline(F.arrays_zip("next_shards", "hints")))
        .groupBy(F.col("next_shards").alias("shard"), "node")
        .agg(F.min("hints").alias("hint"))
        .join(all_visits, ["shard", "node"], "left_anti")
    )


def _compute_salt_counts(visits: DataFrame) -> SizedFrame:
    n_salts = F.ceil(F.count("*") / QUERIES_PER_SALT)
    return measure(visits.groupBy("shard").agg(n_salts.alias("n_lanes")))


def _search_shards(
    queries: DataFrame,
    salt_counts: SizedFrame,
    members: DataFrame,
    min_cosine: float,
    settings: GraphSettings,
) -> DataFrame:
    """Run queries against their target shards, replicating hot shards across salt values."""

    def search_group(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(
            query_batch.sort_by("node"), shard.sort_by("member"), min_cosine, settings
        )

    n_salts = F.col("n_lanes")
    salted_queries = skew_join(queries, salt_counts, "shard").withColumn(
        "lane", assign_salt(n_salts)
    )
    replicas = _alias_member_columns(
        skew_join(members, salt_counts, "shard"), explode_salts(n_salts).alias("copy")
    )
    cogrouped = salted_queries.groupBy("shard", "lane").cogroup(
        replicas.groupBy("visited", "copy")
    )
    return cogrouped.applyInArrow(search_group, VISIT_SCHEMA)


def _alias_member_columns(members: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the shard member columns, aliased to avoid collisions with the query columns."""
    return members.select(
        F.col("shard").alias("visited"),
        F.col("node").alias("member"),
        F.col("vector").alias("member_vector"),
        F.when(F.col("home") == F.col("shard"), F.col("n_rows"))
        .otherwise(0)
        .alias("n_owned"),
        "neighbours",
        "shards",
        *extra_columns,
    )


def _search_shard(
    query_batch: pa.Table, shard: pa.Table, min_cosine: float, settings: GraphSettings
) -> pa.Table:
    member_ids = shard["member"].to_numpy()
    n_owned = shard["n_owned"].to_numpy()
    query_ids = query_batch["node"].to_numpy()
    vectors = to_scaled_matrix(shard["member_vector"])
    queries = to_scaled_matrix(query_batch["vector"])
    n_shards = pc.list_value_length(shard["shards"]).to_numpy()
    shard_offsets = lengths_to_offsets(n_shards)
    shard_ids, shard_indices = np.unique(
        pc.list_flatten(shard["shards"]).to_numpy(), return_inverse=True
    )

    n_matches = np.zeros(len(query_batch), np.int64)
    forest = _SpanningForest(len(member_ids) + len(query_batch))
    hint_by_visit: dict[int, int] = {}
    hints = np.searchsorted(member_ids, query_batch["hint"].to_numpy())
    graph = ShardGraph(vectors, min_cosine, settings)
    for query, node in graph.range_search(_inner_edges(shard), queries, hints):
        is_match = paired_cosines(queries[query], vectors[node]) >= min_cosine
        is_match &= query_ids[query] != member_ids[node]
        query, node = query[is_match], node[is_match]
        np.add.at(n_matches, query, n_owned[node])
        forest.offer(len(member_ids) + query, node)
        match_shards = shard_indices[concat_ranges(shard_offsets[node], n_shards[node])]
        visit_keys = query.repeat(n_shards[node]) * len(shard_ids) + match_shards
        visit_keys, first_indices = np.unique(visit_keys, return_index=True)
        hint_by_visit.update(
            zip(
                visit_keys.tolist(), node.repeat(n_shards[node])[first_indices].tolist()
            )
        )

    edge_sources, edge_targets = (
        np.array(sorted(forest.edges), np.int64).reshape(-1, 2).T
    )
    visit_keys, next_hints = (
        np.array(sorted(hint_by_visit.items()), np.int64).reshape(-1, 2).T
    )
    query_rows, target_shards = np.divmod(visit_keys, len(shard_ids))
    return pa.table(
        {
            "shard": query_batch["shard"],
            "node": query_ids,
            "n_matches": n_matches,
            "linked": _group_values_by_row(
                edge_sources - len(member_ids),
                member_ids[edge_targets],
                len(query_batch),
            ),
            "next_shards": _group_values_by_row(
                query_rows, shard_ids[target_shards], len(query_batch)
            ),
            "hints": _group_values_by_row(
                query_rows, member_ids[next_hints], len(query_batch)
            ),
        }
    )


class _SpanningForest:
    """Incremental spanning forest that keeps only edges joining separate components."""

    def __init__(self, n_vertices: int) -> None:
        self._tree = np.arange(n_vertices)
        self.edges: list[tuple[int, int]] = []

    def offer(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disconnected := self._tree[left] != self._tree[right]).any():
            left = left[disconnected]
            right = right[disconnected]
            self.edges.append((left[0], right[0]))
            self._tree[self._tree == self._tree[left[0]]] = self._tree[right[0]]


def _inner_edges(shard: pa.Table) -> np.ndarray:
    """Return the merged graph's edges with both endpoints in the shard, as row index pairs."""
    sources = run_indices(pc.list_value_length(shard["neighbours"]).to_numpy())
    targets = pc.index_in(
        pc.list_flatten(shard["neighbours"]), shard["member"].combine_chunks()
    )
    edges = np.column_stack([sources, targets.fill_null(-1).to_numpy()])
    return edges[edges[:, 1] >= 0]


def _group_values_by_row(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists. The values must already be sorted by row index."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
