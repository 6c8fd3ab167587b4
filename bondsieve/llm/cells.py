"""Cluster vectors into cells by cosine similarity, so a search can select which shards to probe.

Centroids are fitted with spherical k-means on a bounded sample. A vector is assigned to the
centroid with the largest inner product, and a query probes cells by descending inner product.
"""

from __future__ import annotations

import numpy as np

_ITERATIONS = 8
_ROW_BATCH_SIZE = 1024


def fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit up to `count` unit-length centroids on the normalised, deduplicated sample."""
    unit_vectors = np.unique(_l2_normalise(sample), axis=0)
    centroids = np.random.default_rng(0).permutation(unit_vectors)[:count].copy()
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, assign_cells(unit_vectors, centroids), unit_vectors)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _l2_normalise(sums[is_nonzero])
    return centroids


def assign_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    cells = np.empty(len(vectors), np.int32)
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        batch_slice = slice(start, start + _ROW_BATCH_SIZE)
        cells[batch_slice] = (_l2_normalise(vectors[batch_slice]) @ centroids.T).argmax(
            axis=1
        )
    return cells


def compute_probe_ranks(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of every cell in each query's probe order."""
    return np.argsort(
        -_l2_normalise(queries) @ centroids.T, axis=1, kind="stable"
    ).argsort(axis=1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise non-zero vectors to unit length, rescaling first to avoid overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
