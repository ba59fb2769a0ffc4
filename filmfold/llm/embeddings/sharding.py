"""Partitioning of vectors into overlapping clusters that each fit in a single task."""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmfold.llm.common.arrays import mix64
from filmfold.llm.common.columns import uniform
from filmfold.llm.embeddings.vectors import (
    fit_centroids,
    to_scaled_matrix,
    l2_normalize,
)
from filmfold.scale.joins import skew_join
from filmfold.scale.materialize import SizedFrame, checkpoint, measure

MAX_CLUSTERS = 256
# Approximate sample size used to fit the clusters for each split.
SAMPLED_VECTORS = 8_192
VECTORS_PER_SALT = 16_384
# A cluster above this fraction of the sample is too dense to split by direction, so it is
# partitioned randomly instead. This ensures that every split makes progress.
MAX_CLUSTER_SHARE = 0.6
RANDOM_PARTS = 4
ASSIGNMENT_SCHEMA = "shard long, node long, owner boolean"


def assign_overlapping_shards(
    nodes: DataFrame, capacity: int, overlap: int
) -> DataFrame:
    """Assign ``nodes`` (node, space, vector) to shards of at most ``capacity`` nodes.

    Each space starts as one shard. Oversized shards are split with k-means, and their nodes are
    assigned to the ``overlap`` nearest clusters. ``owner`` marks the one shard reached by following
    the nearest cluster at every level. Only that replica is replicated again, so a node's replica
    count grows linearly with split depth, not exponentially. Returns (shard, node, owner) rows.
    """
    owner = F.lit(True).alias("owner")
    with_vectors = nodes.select(F.col("space").alias("shard"), "node", owner, "vector")
    assignments = with_vectors.drop("vector")
    for level in count():
        oversized = measure(
            assignments.groupBy("shard").count().filter(F.col("count") > capacity)
        )
        if not oversized.n_rows:
            return assignments
        if level == 0:
            members = skew_join(with_vectors, oversized, "shard")
        else:
            to_reassign = skew_join(assignments, oversized, "shard")
            members = checkpoint(
                to_reassign.join(nodes.select("node", "vector"), "node")
            )
        clusters = _fit_clusters(members, level, capacity, overlap)
        reassigned = _assign_clusters(members, clusters, oversized, overlap)
        assignments = checkpoint(
            skew_join(assignments, oversized, "shard", "left_anti").unionByName(
                reassigned
            )
        )


def assign_salt(n_salts: Column) -> Column:
    """Hash the node ID to a salt value in ``[0, n_salts)``."""
    return F.pmod(F.xxhash64("node"), n_salts)


def explode_salts(n_salts: Column) -> Column:
    """Generate one row per salt value in ``[0, n_salts)``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))


def _fit_clusters(
    members: DataFrame, level: int, capacity: int, overlap: int
) -> DataFrame:
    def fit_shard(sample: pa.Table) -> pa.Table:
        points = l2_normalize(to_scaled_matrix(sample.sort_by("node")["vector"]))
        target_n_clusters = math.ceil(
            2 * overlap * sample["count"][0].as_py() / capacity
        )
        centroids = fit_centroids(
            points, min(max(target_n_clusters, 4 * overlap), MAX_CLUSTERS)
        )
        cluster_sizes = np.bincount(
            _find_nearest_centroids(points, centroids, overlap).ravel(),
            minlength=len(centroids),
        )
        return pa.table(
            {
                "shard": pa.repeat(sample["shard"][0], len(centroids)),
                "cluster": np.arange(len(centroids)),
                "centre": centroids.tolist(),
                "n_parts": np.where(
                    cluster_sizes > MAX_CLUSTER_SHARE * len(points), RANDOM_PARTS, 1
                ),
            }
        )

    sample = members.filter(
        uniform(F.lit(level), "node") * F.col("count") < SAMPLED_VECTORS
    )
    schema = "shard long, cluster long, centre array<double>, n_parts long"
    return checkpoint(sample.groupBy("shard").applyInArrow(fit_shard, schema))


def _assign_clusters(
    members: DataFrame, clusters: DataFrame, oversized: SizedFrame, overlap: int
) -> DataFrame:
    def assign_batch(batch: pa.Table, centroids: pa.Table) -> pa.Table:
        centroids = centroids.sort_by("cluster")
        nearest = _find_nearest_centroids(
            l2_normalize(to_scaled_matrix(batch["vector"])),
            l2_normalize(to_scaled_matrix(centroids["centre"])),
            overlap,
        )
        is_owner = batch["owner"].to_numpy()
        rows, ranks = np.nonzero(is_owner[:, None] | (np.arange(nearest.shape[1]) == 0))
        cluster = nearest[rows, ranks]
        node = batch["node"].to_numpy()[rows]
        child_hash = mix64(
            mix64(batch["shard"].to_numpy()[rows]) + cluster.view(np.uint64)
        )
        n_parts = centroids["n_parts"].to_numpy().view(np.uint64)
        part = mix64(child_hash ^ node.view(np.uint64)) % n_parts[cluster]
        shard = mix64(child_hash + part).view(np.int64)
        return pa.table(
            {"shard": shard, "node": node, "owner": is_owner[rows] & (ranks == 0)}
        )

    n_salts = F.ceil(F.col("count") / VECTORS_PER_SALT)
    salted_groups = members.withColumn("lane", assign_salt(n_salts)).groupBy(
        "shard", "lane"
    )
    replicas = skew_join(clusters, oversized, "shard").withColumn(
        "lane", explode_salts(n_salts)
    )
    return salted_groups.cogroup(replicas.groupBy("shard", "lane")).applyInArrow(
        assign_batch, ASSIGNMENT_SCHEMA
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    return np.argsort(-points @ centroids.T, axis=1, kind="stable")[:, :k]
