"""Group near-duplicate embeddings by cosine similarity and audit the recall of the search."""

from __future__ import annotations

import warnings
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from filmfold.llm.embeddings.graph import GraphSettings
from filmfold.llm.embeddings.index import build_index, search_all
from filmfold.llm.embeddings.sharding import assign_overlapping_shards
from filmfold.llm.embeddings.vectors import to_scaled_matrix, l2_normalize
from filmfold.scale.components import connected_components
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import checkpoint, measure
from filmfold.scale.ranking import rank_all
from filmfold.scale.workers import distribute_library

# Each audit task receives about this many vectors from each side and multiplies them in blocks.
AUDIT_TILE = 8_192
AUDIT_BLOCK = 256


@dataclass(frozen=True)
class IndexSettings:
    """Index sharding and recall audit settings. Only ``min_cosine`` defines what a link is."""

    min_cosine: float = 0.98
    shard_vectors: int = 2_048
    overlap: int = 2
    graph: GraphSettings = GraphSettings()
    # The audit runs a brute-force search for every vector whose id is divisible by this.
    audit_every: int = 20
    # It also samples this many distinct vectors by hash, so small tables are audited in full.
    audit_vectors: int = 2_000
    # If overall recall or mean per-vector recall falls below this threshold, the index is rebuilt
    # with more shard overlap and twice the beam width.
    min_recall: float = 0.9
    rebuilds: int = 2


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Map each row (vec_id, embedding, label) to (vec_id, n_links, component_id, kept, recall).

    Two rows are linked if their labels are equal, the graph search finds one from the other, and
    their double-precision cosine similarity is at least ``min_cosine``. ``n_links`` counts a row's
    links, ``component_id`` is the smallest id in its connected component, and ``kept`` is true if
    that is the row's own id. ``recall``, the same in every row, is the fraction of audited
    ground-truth links that were found, or null if the audit has no links between distinct vectors.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions do not link. Identical vectors are
    indexed once, but every row is counted, so duplicate rows link with each other. Null ids sort
    last. Other columns are ignored, and an empty input gives an empty result.
    """
    distribute_library(embeddings.sparkSession)
    hashed_df = _with_digests(embeddings)
    in_audit_sample = F.bool_or(
        (F.col("vec_id") % settings.audit_every).eqNullSafe(0)
    ).alias("chosen")
    distinct_vectors = (
        hashed_df.filter(F.col("digest").isNotNull())
        .groupBy("digest", "space", "vector")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("vec_id").alias("first_id"),
            in_audit_sample,
        )
    )
    # Ranking by digest gives the nodes a pseudorandom but deterministic order.
    nodes = rank_all(distinct_vectors, ["digest"]).withColumnRenamed("rank", "node")
    queries = nodes.filter(F.col("chosen") | (F.col("node") <= settings.audit_vectors))
    index_nodes = nodes.select("node", "space", "vector", "n_rows")
    true_links = checkpoint(
        _count_true_links(queries, index_nodes, settings.min_cosine)
    )
    search_results, recall = _search_with_recall_audit(
        index_nodes, true_links, settings
    )

    component_id = F.coalesce("component_id", "vec_id").cast("long")
    groups = _find_duplicate_groups(nodes, search_results)
    return skew_join(
        hashed_df.select("vec_id", "digest"), groups, "digest", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("recall"),
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add a ``space`` blocking key (label and dimension) and a ``digest`` for each valid vector."""
    # Adding zero normalizes -0.0 to 0.0, matching groupBy semantics.
    vector = F.transform("embedding", lambda x: x + F.abs(x * 0))
    label = F.col("label")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = label.isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), label, "vector").alias(salt) for salt in "ab")
    )
    flagged_df = embeddings.select(
        "vec_id", label, vector.alias("vector"), is_valid.alias("usable")
    )
    return flagged_df.select(
        "vec_id",
        "vector",
        F.xxhash64(label, F.size("vector")).alias("space"),
        F.when(F.col("usable"), digest).alias("digest"),
    )


def _search_with_recall_audit(
    nodes: DataFrame, true_links: DataFrame, settings: IndexSettings
) -> tuple[DataFrame, float | None]:
    for attempt in range(settings.rebuilds + 1):
        graph_settings = replace(settings.graph, beam=settings.graph.beam << attempt)
        assignments = assign_overlapping_shards(
            nodes, settings.shard_vectors, settings.overlap + attempt
        )
        index = build_index(nodes, assignments, settings.min_cosine, graph_settings)
        search_results = search_all(index, settings.min_cosine, graph_settings)
        micro_recall, macro_recall = _compute_recall(search_results, true_links)
        if (
            micro_recall is None
            or min(micro_recall, macro_recall) >= settings.min_recall
        ):
            break
    else:
        warnings.warn(
            f"The index finds {micro_recall:.0%} of the audited links, and {macro_recall:.0%} per vector.",
            stacklevel=3,
        )
    return search_results, micro_recall


def _compute_recall(
    search_results: DataFrame, true_links: DataFrame
) -> tuple[float | None, float | None]:
    """Return recall micro-averaged over links and macro-averaged over queries.

    The macro average keeps the many links of a large duplicate group from dominating the metric.
    """
    found_counts = search_results.groupBy("node").agg(
        F.sum("n_matches").alias("n_found")
    )
    audit_df = true_links.join(found_counts, "node", "left").fillna(0, ["n_found"])
    return tuple(
        audit_df.selectExpr(
            "sum(n_found) / sum(n_true)", "avg(n_found / n_true)"
        ).first()
    )


def _count_true_links(
    queries: DataFrame, nodes: DataFrame, min_cosine: float
) -> DataFrame:
    """Count ground-truth links by brute force, returning ``node`` and ``n_true`` per linked query.

    Queries and nodes are partitioned within each space. Each pair of partitions forms a tile that
    is processed by one task.
    """

    def count_partitions(df: DataFrame, part_col: str) -> DataFrame:
        return df.groupBy("space").agg(
            F.ceil(F.count("*") / AUDIT_TILE).alias(f"n_{part_col}s")
        )

    partition_counts = measure(
        count_partitions(queries, "query_part").join(
            count_partitions(nodes, "node_part"), "space"
        )
    )

    def group_by_tile(df: DataFrame, part_col: str, other_part_col: str) -> GroupedData:
        return (
            skew_join(df, partition_counts, "space")
            .select(
                # Both sides share a source DataFrame, so Spark needs aliases to disambiguate them.
                *(F.col(name).alias(name) for name in df.columns),
                F.pmod(F.xxhash64("node"), F.col(f"n_{part_col}s")).alias(part_col),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"n_{other_part_col}s") - 1)
                ).alias(other_part_col),
            )
            .groupBy("space", "query_part", "node_part")
        )

    def count_tile_links(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        n_true = np.zeros(len(tile_queries), np.int64)
        if len(tile_queries):
            query_vectors = l2_normalize(to_scaled_matrix(tile_queries["vector"]))
            for start in range(0, len(candidates), AUDIT_BLOCK):
                block = candidates[start : start + AUDIT_BLOCK]
                is_match = (
                    query_vectors @ l2_normalize(to_scaled_matrix(block["vector"])).T
                    >= min_cosine
                )
                is_match &= (
                    tile_queries["node"].to_numpy()[:, None] != block["node"].to_numpy()
                )
                n_true += is_match @ block["n_rows"].to_numpy()
        return pa.table({"node": tile_queries["node"], "n_true": n_true}).filter(
            n_true > 0
        )

    return (
        group_by_tile(
            queries.select("node", "space", "vector"), "query_part", "node_part"
        )
        .cogroup(group_by_tile(nodes, "node_part", "query_part"))
        .applyInArrow(count_tile_links, "node long, n_true long")
        .groupBy("node")
        .agg(F.sum("n_true").alias("n_true"))
    )


def _find_duplicate_groups(nodes: DataFrame, search_results: DataFrame) -> DataFrame:
    """Return the digest, n_links and component_id of every vector with at least one link."""
    links = search_results.select(
        F.col("node").alias("a"), F.explode("linked").alias("b")
    )
    match_counts = search_results.groupBy("node").agg(
        F.sum("n_matches").alias("n_matches")
    )
    node_stats = nodes.select("node", "digest", "first_id", "n_rows").join(
        match_counts, "node"
    )
    duplicate_nodes = checkpoint(
        skew_join(node_stats, connected_components(links), "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = duplicate_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(duplicate_nodes, component_ids, "component").select(
        "digest",
        (F.col("n_matches") + F.col("n_rows") - 1).alias("n_links"),
        "component_id",
    )
