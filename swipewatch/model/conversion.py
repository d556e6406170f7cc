"""Convert between a saved ``Model`` (threshold splits) and a ``Forest`` (bin splits)."""

import numpy as np
import pandas as pd

from swipewatch.model.forest import (
    ABOVE,
    ABOVE_OR_MISSING,
    EQUAL,
    MAX_BIN_INDEX,
    NODE_DTYPE,
    Binning,
)
from swipewatch.model.saved import Model, require_valid_model
from swipewatch.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

# A one-hot input is 0 or 1, so any threshold between the two separates them.
_ONE_HOT_THRESHOLD = 0.5


def build_binning(inputs: pd.DataFrame, edges: list[np.ndarray]) -> Binning:
    """Build the binning for a model's inputs from the bin edges of each numeric feature."""
    numeric_inputs = (
        inputs[inputs["feature"].isin(NUMERIC_FEATURES)]
        .set_index("feature")
        .reindex(NUMERIC_FEATURES)
    )
    sorted_inputs = inputs.sort_values("slot")
    return Binning(
        centers=numeric_inputs["center"].fillna(0).tolist(),
        spreads=numeric_inputs["spread"].fillna(1).tolist(),
        edges=edges,
        vocabularies=[
            sorted_inputs["category_value"][sorted_inputs["feature"] == name].tolist()
            for name in CATEGORICAL_FEATURES
        ],
    )


def to_bins(model: Model) -> tuple[Binning, np.ndarray]:
    """Convert a model losslessly to a binning and ``NODE_DTYPE`` rows, using its thresholds as bin edges."""
    saved_nodes = model.sorted_nodes()
    threshold = saved_nodes["threshold"].to_numpy()
    missing_left = saved_nodes["missing_left"].to_numpy()
    split_inputs = model.inputs.set_index("slot").reindex(saved_nodes["slot"])
    feature = np.where(
        saved_nodes["is_leaf"],
        -1,
        pd.Index(FEATURES).get_indexer(split_inputs["feature"]),
    )
    all_edges = [
        np.unique(threshold[feature == index]) for index in range(len(NUMERIC_FEATURES))
    ]
    binning = build_binning(model.inputs, all_edges)
    require_valid_model(
        max(binning.sizes) <= MAX_BIN_INDEX,
        "a feature has too many different thresholds",
    )

    nodes = np.zeros(len(saved_nodes), NODE_DTYPE)
    nodes["tree"] = model.tree_numbers.searchsorted(saved_nodes["tree_no"])
    nodes["number"], nodes["is_leaf"] = saved_nodes["node_no"], saved_nodes["is_leaf"]
    nodes["feature"], nodes["value"] = feature.clip(0), saved_nodes["node_value"]
    for index, edges in enumerate(binning.edges):
        mask = feature == index
        nodes["test"][mask] = np.where(missing_left[mask], ABOVE, ABOVE_OR_MISSING)
        nodes["bin"][mask] = edges.searchsorted(threshold[mask]) + 1
    for index, vocabulary in enumerate(binning.vocabularies, len(NUMERIC_FEATURES)):
        mask = feature == index
        category_bin = (
            pd.Index(vocabulary).get_indexer(split_inputs["category_value"][mask]) + 1
        )
        # Normally only the matching category goes right; a threshold outside (0, 1] sends all rows the same way.
        degenerate_masks = [threshold[mask] <= 0, threshold[mask] > 1]
        nodes["test"][mask] = np.select(
            degenerate_masks, [ABOVE_OR_MISSING, ABOVE], EQUAL
        )
        nodes["bin"][mask] = np.select(
            degenerate_masks, [0, MAX_BIN_INDEX], category_bin
        )
    return binning, nodes


def from_bins(inputs: pd.DataFrame, binning: Binning, nodes: np.ndarray) -> Model:
    """Build a model from ``NODE_DTYPE`` rows trained with the ``build_binning`` result for ``inputs``."""
    slot = np.zeros(len(nodes), np.int64)
    threshold = np.zeros(len(nodes))
    for index in np.unique(nodes["feature"][~nodes["is_leaf"]]):
        mask = ~nodes["is_leaf"] & (nodes["feature"] == index)
        feature_slots = np.sort(inputs["slot"][inputs["feature"] == FEATURES[index]])
        position = nodes["bin"][mask] - 1
        if index < len(NUMERIC_FEATURES):
            slot[mask], threshold[mask] = (
                feature_slots[0],
                binning.edges[index][position],
            )
        else:
            slot[mask], threshold[mask] = feature_slots[position], _ONE_HOT_THRESHOLD
    node_columns = {
        "tree_no": nodes["tree"] + 1,
        "node_no": nodes["number"],
        "is_leaf": nodes["is_leaf"],
        "slot": slot,
        "threshold": threshold,
        "missing_left": nodes["test"] != ABOVE_OR_MISSING,
        "node_value": nodes["value"],
    }
    return Model(inputs, pd.DataFrame(node_columns))
