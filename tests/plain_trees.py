"""Reference implementation of saved model inference that traverses the trees one row at a time."""

import math
from collections.abc import Mapping

from swipewatch.model.saved import Model
from swipewatch.schemas import NUMERIC_FEATURES


class ReferenceTreeEnsemble:
    def __init__(self, model: Model):
        self.inputs = {
            input_spec.slot: input_spec for input_spec in model.inputs.itertuples()
        }
        self.nodes = {
            (node.tree_no, node.node_no): node for node in model.nodes.itertuples()
        }
        self.trees = sorted({tree for tree, _ in self.nodes})

    def path(self, row: Mapping, tree: int) -> list:
        """Return the nodes on the row's decision path, from root to leaf."""
        path = [self.nodes[tree, 1]]
        while not path[-1].is_leaf:
            node = path[-1]
            value = self._input(row, node.slot)
            goes_left = node.missing_left if value is None else value < node.threshold
            path.append(self.nodes[tree, 2 * node.node_no + (not goes_left)])
        return path

    def margin(self, row: Mapping) -> float:
        return sum(self.path(row, tree)[-1].node_value for tree in self.trees)

    def _input(self, row: Mapping, slot: int) -> float | None:
        input_spec = self.inputs[slot]
        value = row[input_spec.feature]
        if input_spec.feature not in NUMERIC_FEATURES:
            return float(value == input_spec.category_value)
        return (
            None if value is None else (value - input_spec.center) / input_spec.spread
        )


def logistic(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))
