"""Learn a partitioning of a vector space from a sample.

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a softmax
classifier generalises the assignment to all vectors. See Dong, Indyk, Razenshteyn and Wagner,
"Learning space partitions for nearest neighbor search", ICLR 2020.
"""

import math
from dataclasses import dataclass

import numpy as np

from civiclake.llm.arrays import ranks_in_runs
from civiclake.llm.learning import minimise, softmax
from civiclake.llm.vectors import normalize_vectors, row_blocks, top_k_indices

# Maximum number of sample points in a partition, as a multiple of the average.
IMBALANCE = 1.1

_GRAPH_NEIGHBOURS = 10
_PASSES = 8


@dataclass(frozen=True)
class Router:
    """A classifier that predicts which partitions contain a vector's neighbours."""

    weights: np.ndarray
    bias: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return the logit (unnormalised log probability) for each vector and partition."""
        return normalize_vectors(vectors) @ self.weights + self.bias


def fit_router(sample: np.ndarray, parts: int, seed: int = 0) -> Router:
    """Partition the sample's k-NN graph and fit a router to predict neighbours' partitions."""
    points = normalize_vectors(sample).astype(np.float32)
    neighbours = build_neighbour_graph(points)
    mean = points.mean(axis=0)
    scale = max(float((points - mean).std()), 1e-6)
    inputs = (points - mean) / scale
    labels = partition_graph(neighbours, inputs, parts)
    targets = (
        _count_part_votes(labels[neighbours], parts) / neighbours.shape[1]
    ).astype(np.float32)

    rng = np.random.default_rng(seed)
    weights = np.zeros((inputs.shape[1], parts), np.float32)
    bias = np.zeros(parts, np.float32)

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(inputs), size=1_024)
        errors = (
            softmax(inputs[batch] @ weights + bias, axis=1) - targets[batch]
        ) / len(batch)
        return [inputs[batch].T @ errors, errors.sum(axis=0)]

    minimise([weights, bias], compute_gradients, steps=200, rate=0.05)
    return Router(weights / scale, bias - mean @ weights / scale)


def build_neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each unit vector's nearest neighbours, including itself."""
    cosines = (points[rows] @ points.T for rows in row_blocks(len(points), len(points)))
    return np.vstack([top_k_indices(block, _GRAPH_NEIGHBOURS + 1) for block in cosines])


def partition_graph(
    neighbours: np.ndarray, points: np.ndarray, parts: int
) -> np.ndarray:
    """Assign each point to a partition using size-constrained label propagation.

    Labels are initialised by balanced clustering. Each pass then moves points to the non-full
    partition they share the most edges with, breaking ties by similarity to its centroid.
    """
    capacity = math.ceil(IMBALANCE * len(points) / parts)
    point_idx = np.arange(len(points))
    labels = point_idx % parts
    for _ in range(_PASSES):
        centroids = np.eye(parts, dtype=points.dtype)[labels].T @ points
        similarity = points @ centroids.T / (np.linalg.norm(centroids, axis=1) + 1e-9)
        labels = _assign_with_capacity(similarity, capacity)
    tie_break = similarity / (4 * np.abs(similarity).max() + 1e-9)
    for _ in range(_PASSES):
        edge_counts = _count_part_votes(labels[neighbours], parts)
        np.add.at(edge_counts, (neighbours, labels[:, None]), 1)
        # Each point's self-loop was counted twice towards its current partition.
        edge_counts[point_idx, labels] -= 1
        labels = _assign_with_capacity(edge_counts + tie_break, capacity)
    return labels


def _count_part_votes(labels: np.ndarray, parts: int) -> np.ndarray:
    flat_idx = np.arange(len(labels))[:, None] * parts + labels
    return np.bincount(flat_idx.ravel(), minlength=len(labels) * parts).reshape(
        -1, parts
    )


def _assign_with_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each point to its best non-full partition, prioritising higher scores."""
    labels = np.full(len(scores), -1)
    remaining_capacity = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(
            remaining_capacity > 0, scores[unassigned], -np.inf
        ).argmax(axis=1)
        order = np.lexsort((-scores[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        is_accepted = ranks_in_runs(preferred) < remaining_capacity[preferred]
        labels[unassigned[is_accepted]] = preferred[is_accepted]
        remaining_capacity -= np.bincount(
            preferred[is_accepted], minlength=len(remaining_capacity)
        )
    return labels
