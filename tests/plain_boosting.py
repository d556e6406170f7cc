"""Row-by-row reference implementation of gradient boosting, used to verify the trainer."""

import math
from collections import defaultdict
from statistics import fmean

from swipewatch.operators.features_sql import TRAINING_FEATURES
from swipewatch.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.compare import run_sql
from tests.plain_trees import ReferenceTreeEnsemble, logistic


def compute_gradients_and_hessians(rows, margins):
    """Return a (gradient, hessian) pair for each row, using the default fraud class weight."""
    weighted_scores = [
        (10 if row["is_fraud"] else 1, logistic(margin), row["is_fraud"])
        for row, margin in zip(rows, margins)
    ]
    return [
        (weight * (score - label), weight * score * (1 - score))
        for weight, score, label in weighted_scores
    ]


def compute_leaf_value_and_gain(grad_pairs):
    """Return a leaf's value and gain (twice the loss reduction), using the default learning rate and regularization."""
    gradient = sum(grad_pair[0] for grad_pair in grad_pairs)
    hessian = sum(grad_pair[1] for grad_pair in grad_pairs)
    thresholded_gradient = math.copysign(max(abs(gradient) - 1, 0), gradient)
    return -0.2 * thresholded_gradient / (hessian + 10), thresholded_gradient**2 / (
        hessian + 10
    )


def replay_boosting(model, rows):
    """Map each tree node to the rows that reach it, each with its (gradient, hessian) after the preceding trees."""
    ensemble, margins, samples_by_node = (
        ReferenceTreeEnsemble(model),
        [0.0] * len(rows),
        defaultdict(list),
    )
    for tree in ensemble.trees:
        paths = [
            [(tree, node.node_no) for node in ensemble.path(row, tree)] for row in rows
        ]
        for row, grad_pair, path in zip(
            rows, compute_gradients_and_hessians(rows, margins), paths
        ):
            for node in path:
                samples_by_node[node].append((row, grad_pair))
        leaf_values = {
            leaf: compute_leaf_value_and_gain(
                [grad_pair for _, grad_pair in samples_by_node[leaf]]
            )[0]
            for leaf in {p[-1] for p in paths}
        }
        margins = [
            margin + leaf_values[path[-1]] for margin, path in zip(margins, paths)
        ]
    return samples_by_node


def enumerate_splits(samples):
    """Yield the (gradient, hessian) pairs on both sides of each candidate split of a node."""
    for name in NUMERIC_FEATURES + CATEGORICAL_FEATURES:
        values = sorted({row[name] for row, _ in samples} - {None})
        if name in CATEGORICAL_FEATURES:
            value_subsets = [{value} for value in values]
        else:
            value_subsets = [
                {*values[:count], *missing}
                for count in range(len(values))
                for missing in ([], [None])
            ]
        for subset in value_subsets:
            yield [
                [
                    grad_pair
                    for row, grad_pair in samples
                    if (row[name] in subset) == in_subset
                ]
                for in_subset in (True, False)
            ]


def load_labelled_rows(data_dir):
    return run_sql(
        data_dir, f"FROM ({TRAINING_FEATURES}) WHERE is_fraud IN (0, 1)"
    ).to_pylist()


def mean_log_loss(model, rows):
    ensemble = ReferenceTreeEnsemble(model)
    return fmean(
        -math.log(logistic(ensemble.margin(row) * (1 if row["is_fraud"] else -1)))
        for row in rows
    )
