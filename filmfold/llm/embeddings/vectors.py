"""Dense linear algebra on the vectors within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

KMEANS_ITERATIONS = 8


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, scaled exactly so squaring cannot overflow."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(matrix.dtype).tiny
    )


def paired_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between corresponding rows of ``left`` and ``right``."""
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )


def fit_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Fit centroids with spherical k-means. Rows must be L2-normalized and in random order."""
    centroids = points[:k].copy()
    for _ in range(KMEANS_ITERATIONS):
        labels = (points @ centroids.T).argmax(axis=1)
        sums = (labels == np.arange(len(centroids))[:, None]).astype(
            points.dtype
        ) @ points
        non_empty = sums.any(axis=1)
        centroids[non_empty] = l2_normalize(sums[non_empty])
    return centroids
