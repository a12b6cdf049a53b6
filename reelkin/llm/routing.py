"""Learned partitions of a vector space (Dong et al., "Learning Space Partitions for Nearest Neighbor Search").

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small classifier is then trained
to predict which partitions contain a vector's neighbours, which extends the partitioning to the whole space.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from reelkin.llm.logistic import softmax

GRAPH_NEIGHBOURS = 10
GRAPH_BLOCK = 256
SMOOTHING_STEPS = 20
REFINING_PASSES = 10
MAX_IMBALANCE = 1.05
TRAINING_STEPS = 60


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps vectors to partitions."""

    centre: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) @ self.weights + self.biases

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.scores(vectors), axis=1, kind="stable").astype(np.int32)


def train_router(sample: np.ndarray, n_partitions: int) -> Router:
    """Train a router with at most ``n_partitions`` partitions on the deduplicated sample."""
    sample = np.unique(sample, axis=0)
    n_partitions = min(n_partitions, len(sample))
    if n_partitions < 2:
        return Router(
            np.zeros(sample.shape[1]), np.zeros((sample.shape[1], 1)), np.zeros(1)
        )
    centre = np.median(sample, axis=0)
    scale = np.linalg.norm(sample - centre, axis=1).mean()
    points = ((sample - centre) / scale).astype(np.float32)
    neighbours = build_knn_graph(points)
    labels = partition_graph(points, neighbours, n_partitions)
    weights, biases = _fit_classifier(
        points, np.column_stack([labels, labels[neighbours]]), n_partitions
    )
    return Router(centre, weights / scale, biases)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, excluding the point itself."""
    k = min(GRAPH_NEIGHBOURS, len(points) - 1)
    sq_norms = np.square(points).sum(axis=1)
    neighbours = np.empty((len(points), k), np.intp)
    for start in range(0, len(points), GRAPH_BLOCK):
        distances = sq_norms - 2 * points[start : start + GRAPH_BLOCK] @ points.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbours[start : start + GRAPH_BLOCK] = np.argpartition(
            distances, k - 1, axis=1
        )[:, :k]
    return neighbours


def partition_graph(
    points: np.ndarray, neighbours: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign each point to a partition by recursive bisection, then refine the result with label propagation."""
    sources = np.repeat(np.arange(len(points)), neighbours.shape[1])
    edges = np.concatenate(
        [[sources, neighbours.ravel()], [neighbours.ravel(), sources]], axis=1
    )
    return _refine_partitions(
        _bisect_recursively(points, edges, n_partitions), edges, n_partitions
    )


def _bisect_recursively(
    points: np.ndarray, edges: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Project points onto their first principal component, smooth over the edges, and recurse on a balanced split."""
    if n_partitions == 1:
        return np.zeros(len(points), np.intp)
    centred = points - points.mean(axis=0)
    projection = centred[:, centred.var(axis=0).argmax()].astype(float)
    for _ in range(SMOOTHING_STEPS):
        projection = (
            centred @ (projection @ centred) / max(np.linalg.norm(projection), 1e-30)
        )
    degrees = np.bincount(edges[0], minlength=len(points)) + 1
    for _ in range(SMOOTHING_STEPS):
        projection = (
            projection + np.bincount(edges[0], projection[edges[1]], len(points))
        ) / degrees

    n_lower = n_partitions // 2
    is_lower = (
        np.argsort(np.argsort(projection, kind="stable"))
        < len(points) * n_lower // n_partitions
    )
    labels = np.empty(len(points), np.intp)
    for mask, first_label, n_labels in (
        (is_lower, 0, n_lower),
        (~is_lower, n_lower, n_partitions - n_lower),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = first_label + _bisect_recursively(
            points[mask], subgraph_edges, n_labels
        )
    return labels


def _refine_partitions(
    labels: np.ndarray, edges: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Run label propagation, keeping sizes within ``MAX_IMBALANCE`` of the mean. Each move reduces the edge cut."""
    sorted_edges = edges[:, np.argsort(edges[0], kind="stable")]
    adjacency = np.split(
        sorted_edges[1], np.searchsorted(sorted_edges[0], np.arange(1, len(labels)))
    )
    sizes = np.bincount(labels, minlength=n_partitions)
    mean_size = len(labels) / n_partitions
    min_size = max(math.floor(mean_size / MAX_IMBALANCE), 1)
    max_size = math.ceil(mean_size * MAX_IMBALANCE)
    for _ in range(REFINING_PASSES):
        for point, neighbours in enumerate(adjacency):
            if sizes[current := labels[point]] > min_size:
                edge_counts = np.bincount(labels[neighbours], minlength=n_partitions)
                best = (edge_counts * (sizes < max_size)).argmax()
                if edge_counts[best] > edge_counts[current] and sizes[best] < max_size:
                    labels[point] = best
                    sizes[current] -= 1
                    sizes[best] += 1
    return labels


def _fit_classifier(
    points: np.ndarray, knn_labels: np.ndarray, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit softmax regression with Adam. Each target is the label distribution over a point and its neighbours."""
    targets = np.zeros((len(points), n_partitions), np.float32)
    np.add.at(
        targets, (np.arange(len(points))[:, None], knn_labels), 1 / knn_labels.shape[1]
    )
    scale = np.float32(math.sqrt(points.shape[1]))
    features = np.column_stack([points * scale, np.ones(len(points), np.float32)])
    weights, moment1, moment2 = np.zeros(
        (3, features.shape[1], n_partitions), np.float32
    )
    for step in range(1, TRAINING_STEPS + 1):
        gradient = features.T @ (softmax(features @ weights) - targets) / len(points)
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        learning_rate = (1 - step / (TRAINING_STEPS + 1)) / scale
        weights -= (
            learning_rate
            * moment1
            / (1 - 0.8**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
    return weights[:-1].astype(float) * scale, weights[-1].astype(float)
