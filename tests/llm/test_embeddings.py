import numpy as np
import pytest

from filmfold.llm.embeddings import dedup
from filmfold.llm.embeddings.dedup import IndexSettings, find_near_duplicate_vectors
from filmfold.llm.embeddings.graph import GraphSettings, ShardGraph
from filmfold.llm.embeddings.sharding import assign_overlapping_shards
from filmfold.llm.embeddings.vectors import l2_normalize
from filmfold.llm.queries import embedding_duplicates
from filmfold.scale.workers import distribute_library
from tests.llm.support import (
    add_conflicting_columns,
    read_sample_rows,
    find_connected_components,
    table,
)
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_clusters(vectors, labels):
    unit_vectors = l2_normalize(np.array(vectors, np.float32).astype(float))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, adjacency[node].sum(), root, root == node)
        for node, root in roots.items()
    ]


def generate_clustered_vectors(n_background, cluster_sizes, seed=0):
    """Generate random vectors plus clusters with cosine similarities on both sides of the threshold."""
    rng = np.random.default_rng(seed)
    clusters = []
    for n in cluster_sizes:
        centroid = l2_normalize(rng.normal(size=(1, 48)))
        noise = rng.normal(size=(n, 48))
        clusters.append(centroid + noise * rng.uniform(0.005, 0.025, (n, 1)))
    return rng.permutation(np.vstack([rng.normal(size=(n_background, 48)), *clusters]))


def create_vector_df(spark, vectors, labels):
    return table(
        spark, zip(range(len(labels)), vectors.tolist(), labels), VECTOR_SCHEMA
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    _, vectors, labels = zip(
        *(row.values() for row in read_sample_rows(sample_dir, "embeddings"))
    )
    actual = rows(embedding_duplicates(spark, str(sample_dir)))
    assert [row[:4] for row in actual] == brute_force_clusters(vectors, labels)


@pytest.mark.usefixtures("either_layout")
def test_finds_clusters_larger_than_one_shard(spark):
    vectors = generate_clustered_vectors(900, [500, 30, 10, *[2] * 150])
    labels = [int(n % 10 == 0) for n in range(len(vectors))]
    settings = IndexSettings(shard_vectors=200, rebuilds=0)
    actual = rows(
        find_near_duplicate_vectors(create_vector_df(spark, vectors, labels), settings)
    )
    expected = brute_force_clusters(vectors, labels)
    for approx, exact in zip(actual, expected, strict=True):
        assert approx[1] <= exact[1] and expected[approx[2]][2] == exact[2]
    recall = sum(row[1] for row in actual) / sum(row[1] for row in expected)
    assert actual[0][4] == pytest.approx(recall) and recall > 0.99
    assert (
        np.mean([approx[2] == exact[2] for approx, exact in zip(actual, expected)])
        > 0.99
    )


def test_audit_warns_on_low_recall(spark):
    vectors = generate_clustered_vectors(0, [2] * 200)
    low_recall_settings = IndexSettings(
        graph=GraphSettings(degree=2, beam=1, n_medoids=1), rebuilds=1
    )
    with pytest.warns(UserWarning, match="audited links"):
        result = find_near_duplicate_vectors(
            create_vector_df(spark, vectors, [0] * 400), low_recall_settings
        )
    assert result.first().recall < 0.9


def test_audit_detects_missed_pairs_despite_large_cluster(spark, monkeypatch):
    search_all, beam_widths = dedup.search_all, []

    def search_and_drop_pairs(index, min_cosine, graph):
        beam_widths.append(graph.beam)
        return search_all(index, min_cosine, graph).replace(1, 0, ["n_matches"])

    monkeypatch.setattr(dedup, "search_all", search_and_drop_pairs)
    vectors = create_vector_df(
        spark, generate_clustered_vectors(0, [150, *[2] * 150]), [0] * 450
    )
    with pytest.warns(UserWarning, match="audited links"):
        result = find_near_duplicate_vectors(vectors, IndexSettings(rebuilds=1))
    assert result.first().recall > 0.9 and beam_widths[1] > beam_widths[0]


def test_audit_compares_every_twentieth_id_with_all_rows(spark, monkeypatch):
    search_all = dedup.search_all
    monkeypatch.setattr(
        dedup,
        "search_all",
        lambda *args: search_all(*args).replace(3, 1, ["n_matches"]),
    )
    monkeypatch.setattr(dedup, "AUDIT_TILE", 16, raising=False)
    vectors = generate_clustered_vectors(0, [4] * 100)
    labels = [0] * 400
    settings = IndexSettings(audit_vectors=0, min_recall=0)
    actual = rows(
        find_near_duplicate_vectors(create_vector_df(spark, vectors, labels), settings)
    )[::20]
    expected = brute_force_clusters(vectors, labels)[::20]
    recall = sum(row[1] for row in actual) / sum(row[1] for row in expected)
    assert actual[0][4] == pytest.approx(recall) and 0 < recall < 1


def test_recall_is_null_without_audited_pairs(spark):
    result = find_near_duplicate_vectors(
        create_vector_df(spark, generate_clustered_vectors(30, []), [0] * 30)
    )
    assert result.first().recall is None and dict(result.dtypes)["recall"] == "double"


def test_search_from_medoids_finds_neighbours_of_unindexed_queries():
    points = generate_clustered_vectors(1_000, [])
    graph = ShardGraph(points, 0.98, GraphSettings())
    edges = graph.build()
    assert np.bincount(edges[:, 0]).max() <= GraphSettings().degree
    queries = points + np.random.default_rng(1).normal(size=points.shape) * 0.05
    matches = graph.range_search(edges, queries, hints=np.zeros(1_000, int))
    assert sum(np.sum(query == node) for query, node in matches) > 950


def test_pruning_drops_edges_covered_by_closer_neighbour():
    angles = np.random.default_rng(0).permutation(300) * (2 * np.pi / 300)
    ring = np.column_stack([np.cos(angles), np.sin(angles)])
    strict_edges, relaxed_edges = (
        ShardGraph(ring, 1.0, GraphSettings(alpha=alpha)).build() for alpha in (1, 100)
    )
    assert len(strict_edges) < len(relaxed_edges) / 2


def test_shard_size_is_bounded_for_collinear_vectors(spark):
    distribute_library(spark)
    collinear_rows = [(n, 0, [float(n), 0.0]) for n in range(1, 301)]
    nodes = table(spark, collinear_rows, "node long, space long, vector array<double>")
    assignments = assign_overlapping_shards(nodes, capacity=100, overlap=2)
    assert (
        max(count for _, count in assignments.groupBy("shard").count().collect()) <= 100
    )
    assert rows(assignments.filter("owner"), "node") == [(n,) for n in range(1, 301)]


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]]
    vectors = [
        (None, [1.0, 0.0], 1),
        (1, [1.0, -0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, 1e30], 1),
    ]
    vectors += [
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0], 1),
    ]
    vectors += [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 7)]
    actual = rows(
        find_near_duplicate_vectors(
            add_conflicting_columns(table(spark, vectors, VECTOR_SCHEMA))
        ).drop("recall")
    )
    expected_duplicates = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
    assert actual == expected_duplicates + [(n, 0, n, True) for n in range(3, 19)]
    assert find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []
