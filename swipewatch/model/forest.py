"""Tree ensemble representation for vectorized batch inference on executors.

Features are first discretized into integer *bins*; bin 0 represents a missing or unknown value. A split
sends a row to the right if the bin of its ``feature`` passes the node's ``test`` against the node's ``bin``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipewatch.functions.scores import MIN_LIKELIHOOD

MAX_DEPTH = 16
MAX_BIN_INDEX = 2**16 - 1
# Small enough for the row bitsets to fit in the CPU cache.
_ROWS_PER_BATCH = 4096

# Split operators: the first two are for numeric features, the last for categorical features.
ABOVE, ABOVE_OR_MISSING, EQUAL = range(3)
SPLIT_FIELDS = ("feature", "test", "bin")

# Trees are zero-indexed. The root is node 1, and node n has children 2n and 2n + 1.
NODE_DTYPE = np.dtype(
    [
        ("tree", np.int64),
        ("number", np.int64),
        ("is_leaf", np.bool_),
        ("feature", np.uint16),
        ("test", np.uint16),
        ("bin", np.uint16),
        ("value", np.float64),
    ]
)


@dataclass(frozen=True)
class Binning:
    """Scaling parameters and sorted standardized bin edges for numeric features; vocabularies for categorical ones."""

    centers: Sequence[float]
    spreads: Sequence[float]
    edges: Sequence[np.ndarray]
    vocabularies: Sequence[Sequence[str]]

    @property
    def sizes(self) -> list[int]:
        """The number of bins for each feature."""
        return [len(edges) + 2 for edges in self.edges] + [
            len(vocabulary) + 1 for vocabulary in self.vocabularies
        ]

    def apply(self, features: Sequence[pa.Array]) -> np.ndarray:
        """Discretize feature columns, given in input order, into a [feature, row] array of bins."""
        bins = np.empty((len(features), len(features[0])), np.uint16)
        for index, (center, spread, edges) in enumerate(
            zip(self.centers, self.spreads, self.edges)
        ):
            standardized = (
                features[index].to_numpy(zero_copy_only=False) - center
            ) / spread
            bins[index] = np.where(
                np.isnan(standardized), 0, edges.searchsorted(standardized, "right") + 1
            )
        for index, vocabulary in enumerate(self.vocabularies, len(self.edges)):
            category_indices = pc.index_in(
                features[index], pa.array(vocabulary, features[index].type)
            )
            bins[index] = category_indices.fill_null(-1).to_numpy() + 1
        return bins


class _Level(NamedTuple):
    """The split nodes of all trees at one depth.

    For each split, ``sources`` indexes the previous level's children (all left, then all right) and ``questions``
    indexes the distinct predicates (``SPLIT_FIELDS`` rows). The splits of ``trees[i]`` start at ``tree_starts[i]``.
    """

    sources: np.ndarray
    questions: np.ndarray
    trees: np.ndarray
    tree_starts: np.ndarray


class Forest:
    """A tree ensemble backed by a ``NODE_DTYPE`` array of all its nodes, sorted by tree and node number."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.values = np.ascontiguousarray(nodes["value"])
        self.roots = np.flatnonzero(nodes["number"] == 1)
        self.depths = (2 ** np.arange(1, MAX_DEPTH + 1)).searchsorted(
            nodes["number"], "right"
        )
        tree_keys = nodes["tree"] << (MAX_DEPTH + 1)
        self.parents = (tree_keys + nodes["number"]).searchsorted(
            tree_keys + nodes["number"] // 2
        )

    def leaves(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the index in ``nodes`` of the leaf that each row reaches."""
        batches = np.split(
            bins, range(_ROWS_PER_BATCH, bins.shape[1], _ROWS_PER_BATCH), axis=1
        )
        return map(
            np.take,
            self._leaf_of_path,
            np.hstack([self._paths(batch) for batch in batches]),
        )

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values, in tree order so that the result is independent of batching."""
        margins = np.zeros(bins.shape[1])
        for leaves in self.leaves(bins):
            margins += self.values.take(leaves)
        return margins

    def contributions(self, bins: np.ndarray) -> np.ndarray:
        """Return [row, feature] contributions: node value changes along each row's paths, summed by split feature."""
        num_features, num_rows = bins.shape
        path_contributions = np.zeros((len(self.nodes), num_features))
        for depth in range(1, self.depths.max() + 1):
            nodes = np.flatnonzero(self.depths == depth)
            parents = self.parents[nodes]
            path_contributions[nodes] = path_contributions[parents]
            path_contributions[nodes, self.nodes["feature"][parents]] += (
                self.values[nodes] - self.values[parents]
            )
        contributions = np.zeros((num_rows, num_features))
        for leaves in self.leaves(bins):
            contributions += path_contributions.take(leaves, axis=0)
        return contributions

    def _paths(self, bins: np.ndarray) -> np.ndarray:
        """Return [tree, row] decision paths, encoded as one bit per level with 1 for the right branch.

        The rows at a node are stored as a bitset, so each word operation routes 64 rows through a split.
        """
        num_rows = bins.shape[1]
        predicates, levels = self._splits
        goes_right = _evaluate_splits(
            predicates, np.pad(bins, ((0, 0), (0, -num_rows % 64)))
        )
        num_words = goes_right.shape[1]

        paths = np.zeros((len(self.roots), num_rows), np.uint16)
        node_masks = ~np.zeros((1, num_words), np.uint64)
        for level in levels:
            split_masks = node_masks[level.sources]
            right_masks = split_masks & goes_right[level.questions]
            node_masks = np.concatenate([split_masks ^ right_masks, right_masks])
            tree_right_masks = np.zeros((len(self.roots), num_words), np.uint64)
            tree_right_masks[level.trees] = np.bitwise_or.reduceat(
                right_masks, level.tree_starts
            )
            paths += paths
            paths += np.unpackbits(
                tree_right_masks.view(np.uint8), axis=1, count=num_rows
            )
        return paths

    @cached_property
    def _splits(self) -> tuple[np.ndarray, list[_Level]]:
        """The sorted, distinct predicates (``SPLIT_FIELDS`` rows) and the per-level splits that use them."""
        internal_nodes = np.flatnonzero(~self.nodes["is_leaf"])
        predicates = np.column_stack(
            [self.nodes[name][internal_nodes] for name in SPLIT_FIELDS]
        )
        _, unique_indices, predicate_ids = np.unique(
            predicates @ [2**32, 2**16, 1], return_index=True, return_inverse=True
        )
        levels, prev_splits = [], internal_nodes[:0]
        for depth in range(self.depths.max(initial=0)):
            at_depth = self.depths[internal_nodes] == depth
            splits = internal_nodes[at_depth]
            sources = prev_splits.searchsorted(self.parents[splits]) + len(
                prev_splits
            ) * (self.nodes["number"][splits] % 2)
            trees, tree_starts = np.unique(
                self.roots.searchsorted(splits, "right") - 1, return_index=True
            )
            levels.append(_Level(sources, predicate_ids[at_depth], trees, tree_starts))
            prev_splits = splits
        return predicates[unique_indices], levels

    @cached_property
    def _leaf_of_path(self) -> np.ndarray:
        """A [tree, path] lookup table of the leaf index for each of the 2**depth decision paths."""
        leaves = np.flatnonzero(self.nodes["is_leaf"])
        depth = self.depths.max(initial=0)
        padding_bits = depth - self.depths[leaves]
        leaf_order = np.lexsort(
            (self.nodes["number"][leaves] << padding_bits, self.nodes["tree"][leaves])
        )
        return np.repeat(leaves[leaf_order], 1 << padding_bits[leaf_order]).reshape(
            -1, 1 << depth
        )


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function. Large negative margins return 0 without an overflow warning."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def log_losses(fraud_probabilities: np.ndarray, is_fraud: np.ndarray) -> np.ndarray:
    likelihoods = np.where(is_fraud, fraud_probabilities, 1 - fraud_probabilities)
    return -np.log(np.maximum(likelihoods, MIN_LIKELIHOOD))


def _evaluate_splits(predicates: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return a bitset of the rows that go right for each of the sorted predicates (``SPLIT_FIELDS`` rows)."""
    goes_right = np.empty((len(predicates), bins.shape[1] // 8), np.uint8)
    group_starts = np.flatnonzero(
        np.diff(predicates[:, :2], axis=0, prepend=-1).any(axis=1)
    )
    for start, end in pairwise([*group_starts, len(predicates)]):
        feature, operator, _ = predicates[start]
        values = (
            np.where(bins[feature] == 0, MAX_BIN_INDEX, bins[feature])
            if operator == ABOVE_OR_MISSING
            else bins[feature]
        )
        compare = np.equal if operator == EQUAL else np.greater
        goes_right[start:end] = np.packbits(
            compare(values, predicates[start:end, 2:]), axis=1
        )
    return goes_right.view(np.uint64)
