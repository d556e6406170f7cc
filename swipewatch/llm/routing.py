"""Learn a space partitioning for unit vectors from a sample (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier then extends
the partitioning to the whole space, predicting which partitions are likely to hold a vector's neighbours.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from swipewatch.llm.layers import Adam, Linear, softmax
from swipewatch.llm.texts import slice_by_size

GRAPH_NEIGHBOURS = 10
MAX_IMBALANCE = 0.1

_SAMPLE_ROWS_PER_PARTITION = 32
_REFINEMENT_PASSES = 6
_TRAINING_STEPS = 100
_ROWS_PER_BATCH = 512
_PROBABILITIES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Router:
    """Softmax classifier. ``weights`` has one row per partition: a weight per dimension, followed by the bias."""

    weights: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, max_partitions: int) -> "Router":
        """Fit up to ``max_partitions`` partitions, limited by the number of distinct vectors but at least one."""
        vectors = np.unique(vectors, axis=0)
        num_partitions = min(
            max_partitions, max(1, len(vectors) // _SAMPLE_ROWS_PER_PARTITION)
        )
        classifier = Linear(
            vectors.shape[1], num_partitions, np.random.default_rng(0), scale=0.0
        )
        if num_partitions > 1:
            graph = build_knn_graph(vectors, GRAPH_NEIGHBOURS)
            _train(
                classifier,
                vectors,
                graph,
                partition_graph(vectors, graph, num_partitions),
            )
        return cls(np.hstack([weight.value for weight in classifier.weights]))

    @property
    def partitions(self) -> int:
        return len(self.weights)

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the expected fraction of each vector's neighbours per partition, with shape (partitions, vectors)."""
        return softmax(self.weights[:, :-1] @ vectors.T + self.weights[:, -1:])


class RouterTree:
    """Two-level router. Each ``top`` region is one partition, unless an ``inner`` router subdivides it."""

    def __init__(self, top: Router, inner: Mapping[int, Router]):
        self._top, self._inner = top, inner
        self._sizes = np.array(
            [
                inner[region].partitions if region in inner else 1
                for region in range(top.partitions)
            ]
        )
        self._firsts = np.cumsum(self._sizes) - self._sizes
        self.partitions = int(self._sizes.sum())

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition within its most probable region."""
        regions = self._top.chances(vectors).argmax(axis=0)
        assignments = self._firsts[regions]
        for region in self._inner.keys() & set(regions.tolist()):
            assignments[regions == region] += (
                self._inner[region].chances(vectors[regions == region]).argmax(axis=0)
            )
        return assignments

    def rank(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """Return each vector's top ``most`` partitions across all regions, in descending order of probability."""
        ranked = np.empty((len(vectors), min(most, self.partitions)), np.int32)
        for chunk in slice_by_size(
            np.full(len(vectors), self.partitions), _PROBABILITIES_PER_BATCH
        ):
            probabilities = np.repeat(
                self._top.chances(vectors[chunk]), self._sizes, axis=0
            )
            for region, router in self._inner.items():
                offset = self._firsts[region]
                probabilities[offset : offset + router.partitions] *= router.chances(
                    vectors[chunk]
                )
            ranked[chunk] = np.argsort(-probabilities.T, kind="stable")[:, :most]
        return ranked


def _train(
    classifier: Linear, vectors: np.ndarray, graph: np.ndarray, assignments: np.ndarray
) -> None:
    """Train on soft labels: the distribution of each vector and its neighbours over the partitions."""
    neighbourhood_partitions = np.column_stack([assignments, assignments[graph]])
    targets = np.zeros((len(classifier.bias.value), len(vectors)), np.float32)
    np.add.at(
        targets,
        (neighbourhood_partitions, np.arange(len(vectors))[:, None]),
        1 / neighbourhood_partitions.shape[1],
    )
    inputs = np.ascontiguousarray(vectors.T, np.float32)
    optimiser = Adam(classifier.weights, 0.3, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        logits, backward = classifier(inputs)
        backward((softmax(logits) - targets) / len(vectors))
        optimiser.step()


def build_knn_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each unit vector's ``k`` nearest neighbours, excluding itself."""
    graph = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        rows = np.arange(start, min(start + _ROWS_PER_BATCH, len(vectors)))
        similarities = vectors[rows].astype(np.float32) @ vectors.T.astype(np.float32)
        similarities[rows - start, rows] = -np.inf
        graph[rows] = np.argpartition(similarities, -k)[:, -k:]
    return graph


def partition_graph(
    vectors: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Start from equal-sized partitions, then greedily move nodes to reduce the edge cut, within ``MAX_IMBALANCE``."""
    assignments = _bisect(vectors, num_partitions)
    sizes = np.bincount(assignments, minlength=num_partitions)
    min_size = (1 - MAX_IMBALANCE) * len(vectors) // num_partitions
    max_size = math.ceil((1 + MAX_IMBALANCE) * len(vectors) / num_partitions)
    edge_sources = np.argsort(graph, axis=None, kind="stable") // graph.shape[1]
    incoming = np.split(
        edge_sources, np.cumsum(np.bincount(graph.ravel(), minlength=len(vectors)))
    )
    adjacency = [
        np.concatenate(neighbour_lists) for neighbour_lists in zip(graph, incoming)
    ]
    for _ in range(_REFINEMENT_PASSES):
        for node, neighbours in enumerate(adjacency):
            current = assignments[node]
            edge_counts = np.bincount(assignments[neighbours], minlength=num_partitions)
            best = (edge_counts * (sizes < max_size)).argmax()
            if (
                sizes[best] < max_size
                and sizes[current] > min_size
                and edge_counts[best] > edge_counts[current]
            ):
                assignments[node] = best
                sizes[[current, best]] += (-1, 1)
    return assignments


def _bisect(vectors: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign vectors to equal-sized partitions by recursive bisection along the first principal component."""
    assignments = np.zeros(len(vectors), np.int64)
    if num_partitions > 1:
        centred = vectors - vectors.mean(axis=0)
        _, eigenvectors = np.linalg.eigh(centred.T @ centred)
        lower, upper = np.split(
            np.argsort(centred @ eigenvectors[:, -1]),
            [len(vectors) * (num_partitions // 2) // num_partitions],
        )
        assignments[lower] = _bisect(vectors[lower], num_partitions // 2)
        assignments[upper] = num_partitions // 2 + _bisect(
            vectors[upper], num_partitions - num_partitions // 2
        )
    return assignments
