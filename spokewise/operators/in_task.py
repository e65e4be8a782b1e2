"""NumPy routines that run inside Spark tasks on inputs of bounded size."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED_TRIALS = 8
MAX_ITERATIONS = 100


def label_components_by_offsets(nodes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Label the sorted ``nodes`` with their component's minimum ID. IDs differing by one of ``offsets`` are adjacent."""
    candidates = nodes[:, None] + np.array(offsets, dtype=np.int64)
    indices = np.searchsorted(nodes, candidates).clip(max=len(nodes) - 1)
    has_edge = nodes[indices] == candidates
    return nodes[
        label_components_by_edges(
            len(nodes), np.nonzero(has_edge)[0], indices[has_edge]
        )
    ]


def label_components_by_edges(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(count)`` with its component's minimum ID, given edges between ``src`` and ``dst``."""
    parent = np.arange(count)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def iter_star_forests(
    edges: Iterator[np.ndarray], batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield non-root nodes and their component's minimum ID for each batch of about ``batch_size`` two-column ``edges``."""
    for first_chunk in edges:
        buffer = [first_chunk]
        while (
            sum(map(len, buffer)) < batch_size
            and (chunk := next(edges, None)) is not None
        ):
            buffer.append(chunk)
        nodes, endpoints = np.unique(np.concatenate(buffer), return_inverse=True)
        roots = nodes[
            label_components_by_edges(len(nodes), *endpoints.reshape(-1, 2).T)
        ]
        yield nodes[nodes != roots], roots[nodes != roots]


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, scales: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Fit k-means to a few thousand weighted points and return up to ``k`` centroids."""
    scaled = (points - points.mean(axis=0)) * scales
    labels = _squared_distances(
        scaled[_init_kmeans_plus_plus(scaled, weights, k, seed)], scaled
    ).argmin(axis=0)
    for _ in range(MAX_ITERATIONS):
        labels, prev_labels = (
            _squared_distances(
                _compute_centroids(scaled, weights, labels), scaled
            ).argmin(axis=0),
            labels,
        )
        if (labels == prev_labels).all():
            break
    return _compute_centroids(points, weights, labels)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[int]:
    """Pick initial centroid indices by greedy k-means++: sample candidates by cost and keep the one that reduces it most."""
    rng = np.random.default_rng(seed)
    centroid_indices = [weights.argmax()]
    min_sq_dist = _squared_distances(points[centroid_indices], points)[0]
    while len(centroid_indices) < k and (costs := weights * min_sq_dist).any():
        candidates = rng.choice(len(costs), size=SEED_TRIALS, p=costs / costs.sum())
        candidate_sq_dist = np.minimum(
            min_sq_dist, _squared_distances(points[candidates], points)
        )
        best = (candidate_sq_dist * weights).sum(axis=1).argmin()
        centroid_indices.append(candidates[best])
        min_sq_dist = candidate_sq_dist[best]
    return centroid_indices


def _squared_distances(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    return sum(
        (coords[None, :] - centroid_coords[:, None]) ** 2
        for coords, centroid_coords in zip(points.T, centroids.T)
    )


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    cluster_weights = np.bincount(labels, weights)
    weighted_sums = np.stack(
        [np.bincount(labels, weights * coords) for coords in points.T], axis=1
    )
    return (
        weighted_sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]
    )
