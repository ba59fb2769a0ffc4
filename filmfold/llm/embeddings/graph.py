"""Batched construction and search of a per-shard Vamana graph (Subramanya et al., 2019).

Points are L2-normalized rows, and distances are squared Euclidean: 2 - 2 cos. Node lists are padded
with a sentinel ID equal to the number of points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from filmfold.llm.common.arrays import lengths_to_offsets, concat_ranges
from filmfold.llm.embeddings.vectors import fit_centroids, l2_normalize

BATCH_POINTS = 256
# Limits the size of the arrays allocated in each range expansion step.
PAIRS_PER_STEP = 8_192
# Each beam entry is packed into one integer so that a plain sort orders the beam. From the most
# significant bit down, the fields are distance, node ID and expanded flag.
DISTANCE_SHIFT = 32
EXPANDED_FLAG = 1


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for graph construction and search."""

    degree: int = 16
    beam: int = 24
    # An edge is pruned if an already selected neighbour is this many times closer to its target.
    alpha: float = 1.2
    n_medoids: int = 8
    # Range expansion also traverses nodes within this multiple of the search radius.
    leeway: float = 1.5


class ShardGraph:
    """Builds and searches a proximity graph for near-duplicates. Vectors must be in random order."""

    def __init__(
        self, vectors: np.ndarray, min_cosine: float, settings: GraphSettings
    ) -> None:
        points = l2_normalize(vectors).astype(np.float32)
        self._nowhere = len(points)
        self._points = np.vstack([points, np.zeros_like(points[:1])])
        self._medoids = np.unique(
            (fit_centroids(points, settings.n_medoids) @ points.T).argmax(axis=1)
        )
        # Add a tolerance for float32 rounding error.
        self._radius = 2 - 2 * min_cosine + 1e-5
        self._settings = settings

    def build(self) -> np.ndarray:
        """Insert the points in growing batches and return the edges as (source, target) rows."""
        adjacency = np.full((self._nowhere + 1, self._settings.degree), self._nowhere)
        start = 0
        while start < self._nowhere:
            new_nodes = np.arange(
                start, min(start + min(start + 1, BATCH_POINTS), self._nowhere)
            )
            visited, _ = self._greedy_search(adjacency, self._points[new_nodes])
            adjacency[new_nodes] = self._robust_prune(
                new_nodes, np.hstack([visited, adjacency[new_nodes]])
            )
            self._link_back(adjacency, new_nodes)
            start += len(new_nodes)
        sources, slots = np.nonzero(adjacency != self._nowhere)
        return np.column_stack([sources, adjacency[sources, slots]])

    def range_search(
        self, edges: np.ndarray, queries: np.ndarray, hints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield unique candidate pairs in or near the search radius as (query, node) arrays.

        A greedy search from the medoids finds each query's closest nodes. The search then expands
        from those in range, and from the query's hint node, until it finds no more nodes in range,
        so the number of results is unbounded. Edges are treated as undirected.
        """
        offsets, neighbours = self._undirected(edges)
        adjacency = self._padded(
            np.diff(offsets), neighbours, 2 * self._settings.degree
        )
        queries = l2_normalize(queries).astype(np.float32)
        for batch_start in range(0, len(queries), BATCH_POINTS):
            batch = queries[batch_start : batch_start + BATCH_POINTS]
            _, closest = self._greedy_search(adjacency, batch)
            reached = np.zeros((len(batch), self._nowhere + 1), bool)
            seeds = np.column_stack(
                [closest, hints[batch_start : batch_start + BATCH_POINTS]]
            )
            np.put_along_axis(reached, seeds, True, axis=1)
            evaluated = np.zeros_like(reached)
            evaluated[:, self._nowhere] = True
            while len(frontier := np.argwhere(reached & ~evaluated)):
                evaluated |= reached
                for start in range(0, len(frontier), PAIRS_PER_STEP):
                    query, node = frontier[start : start + PAIRS_PER_STEP].T
                    distances = 2 - 2 * np.vecdot(batch[query], self._points[node])
                    in_range = distances <= self._settings.leeway * self._radius
                    query, node = query[in_range], node[in_range]
                    yield batch_start + query, node
                    degrees = offsets[node + 1] - offsets[node]
                    reached[
                        query.repeat(degrees),
                        neighbours[concat_ranges(offsets[node], degrees)],
                    ] = True

    def _greedy_search(
        self, adjacency: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search best-first from the medoids and return each query's expanded nodes and final beam."""
        n_queries, width = len(queries), self._nowhere + 1
        seen = np.zeros(n_queries * width, bool)
        seen[self._nowhere :: width] = True
        empty_entry = _entries(np.float32(np.inf), self._nowhere) | EXPANDED_FLAG
        beams = np.full((n_queries, self._settings.beam), empty_entry)
        active = np.arange(n_queries)
        candidates = np.tile(self._medoids, (n_queries, 1))
        expanded = []
        while len(active):
            flat_indices = candidates + width * active[:, None]
            entries = _entries(
                _compute_distances(queries[active], self._points.take(candidates, 0)),
                candidates,
            )
            merged = np.hstack(
                [beams[active], np.where(seen.take(flat_indices), empty_entry, entries)]
            )
            seen[flat_indices.ravel()] = True
            merged.sort()
            beams[active] = best = merged[:, : self._settings.beam]

            slots = (best & EXPANDED_FLAG).argmin(axis=1)
            unfinished = beams[active, slots] & EXPANDED_FLAG == 0
            active = active[unfinished]
            slots = slots[unfinished]
            beams[active, slots] |= EXPANDED_FLAG
            expanded.append(np.full(n_queries, self._nowhere))
            expanded[-1][active] = nodes = _unpack_node_ids(beams[active, slots])
            candidates = adjacency.take(nodes, 0)
        return np.column_stack(expanded), _unpack_node_ids(beams)

    def _robust_prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Repeatedly select each node's nearest candidate and prune the candidates it occludes.

        Near-duplicates get at most half of the edges; otherwise a search could get stuck among them.
        """
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = self._nowhere
        candidates[candidates == nodes[:, None]] = self._nowhere
        points = self._points.take(candidates, 0)
        rows = np.arange(len(nodes))
        distances = _compute_distances(self._points[nodes], points)
        distances[candidates == self._nowhere] = np.inf
        # A selected candidate occludes another if their cosine exceeds the other's threshold.
        thresholds = np.where(
            distances > 0, 1 - distances / (2 * self._settings.alpha**2), np.inf
        )
        occludes = points @ np.ascontiguousarray(points.mT) > thresholds[:, None]
        selected = np.full((len(nodes), self._settings.degree), self._nowhere)
        for slot in range(self._settings.degree):
            if slot == self._settings.degree // 2:
                distances[distances <= self._radius] = np.inf
            nearest = distances.argmin(axis=1)
            found = np.isfinite(distances[rows, nearest])
            selected[found, slot] = candidates[rows, nearest][found]
            distances[rows, nearest] = np.inf
            np.putmask(distances, occludes[rows, nearest], np.inf)
        return selected

    def _link_back(self, adjacency: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes and prune lists that exceed the maximum degree."""
        rows, slots = np.nonzero(adjacency[new_nodes] != self._nowhere)
        neighbours = adjacency[new_nodes[rows], slots]
        targets, n_candidates = np.unique(neighbours, return_counts=True)
        candidates = self._nearest_first(neighbours, new_nodes[rows])
        degree = self._settings.degree
        merged = np.sort(
            np.hstack(
                [adjacency[targets], self._padded(n_candidates, candidates, degree)]
            )
        )
        adjacency[targets] = merged[:, :degree]
        overflow_rows = np.flatnonzero(merged[:, degree] != self._nowhere)
        for start in range(0, len(overflow_rows), BATCH_POINTS):
            batch = overflow_rows[start : start + BATCH_POINTS]
            adjacency[targets[batch]] = self._robust_prune(
                targets[batch], merged[batch]
            )

    def _undirected(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the undirected graph in CSR form (offsets, neighbours), nearest neighbour first."""
        symmetric_edges = np.vstack([edges, edges[:, ::-1]])
        sources, targets = np.divmod(
            np.unique(symmetric_edges @ [self._nowhere, 1]), self._nowhere
        )
        degrees = np.bincount(sources, minlength=self._nowhere + 1)
        return lengths_to_offsets(degrees), self._nearest_first(sources, targets)

    def _nearest_first(self, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
        similarities = np.zeros(len(targets), np.float32)
        for start in range(0, len(targets), PAIRS_PER_STEP):
            batch = slice(start, start + PAIRS_PER_STEP)
            similarities[batch] = np.vecdot(
                self._points[sources[batch]], self._points[targets[batch]]
            )
        return targets[np.lexsort([-similarities, sources])]

    def _padded(self, lengths: np.ndarray, nodes: np.ndarray, width: int) -> np.ndarray:
        """Split ``nodes`` into rows of the given lengths, padded or truncated to ``width``."""
        rows = np.full((len(lengths), width), self._nowhere)
        rows[np.arange(width) < lengths[:, None]] = nodes[
            concat_ranges(0, lengths) < width
        ]
        return rows


def _compute_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared distance from each query to each point in its row of ``points``."""
    return np.maximum(2 - 2 * np.matvec(points, queries), 0)


def _entries(distances: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    """Pack beam entries. The bit patterns of float32 distances preserve their sort order."""
    return distances.view(np.int32).astype(np.int64) << DISTANCE_SHIFT | nodes << 1


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & (1 << DISTANCE_SHIFT) - 1) >> 1
