"""Export a saved model, including preprocessing, as a single ONNX file for serving in other runtimes."""

import numpy as np
import pandas as pd

from swipewatch.model.conversion import build_binning
from swipewatch.model.onnx_graph import DOUBLE, ML_DOMAIN, STRING, Attribute, Graph
from swipewatch.model.saved import Model
from swipewatch.schemas import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES


def to_onnx(model: Model) -> bytes:
    """Serialize the model to ONNX, with one input per feature and the fraud probability as output.

    ONNX has no nulls, so pass missing numeric values as NaN and missing categories as the empty string.
    """
    graph = Graph(
        "fraud",
        dict.fromkeys(NUMERIC_FEATURES, DOUBLE)
        | dict.fromkeys(CATEGORICAL_FEATURES, STRING),
    )
    scaling = build_binning(model.inputs, [])
    columns = []
    for name, center, spread in zip(NUMERIC_FEATURES, scaling.centers, scaling.spreads):
        columns.append(
            graph.apply(
                "Div",
                graph.apply("Sub", name, graph.constant(center)),
                graph.constant(spread),
            )
        )

    # Label-encode categorical features instead of one-hot encoding them; 0 means unknown or missing.
    inputs = model.inputs.assign(code=np.arange(1, len(model.inputs) + 1))
    for name in CATEGORICAL_FEATURES:
        categories = inputs[inputs["feature"] == name]
        codes = dict(zip(categories["category_value"], categories["code"])) | {"": 0}
        encoder_attrs = {
            "keys_strings": list(codes),
            "values_int64s": list(codes.values()),
            "default_int64": 0,
        }
        columns.append(
            graph.apply(
                "Cast",
                graph.apply("LabelEncoder", name, domain=ML_DOMAIN, **encoder_attrs),
                to=DOUBLE,
            )
        )

    features = graph.apply("Concat", *columns, axis=1)
    tree_attrs = _trees(model.sorted_nodes(), inputs)
    margin = graph.apply(
        "TreeEnsembleRegressor", features, domain=ML_DOMAIN, n_targets=1, **tree_attrs
    )
    return graph.to_file(
        graph.apply("Sigmoid", graph.apply("Cast", margin, to=DOUBLE)), DOUBLE
    )


def _trees(nodes: pd.DataFrame, inputs: pd.DataFrame) -> dict[str, Attribute]:
    """Build the ``TreeEnsembleRegressor`` attributes, with the left child as the true branch."""
    is_leaf, node_no, threshold = (
        nodes[name].to_numpy() for name in ("is_leaf", "node_no", "threshold")
    )
    split_inputs = inputs.set_index("slot").reindex(nodes["slot"])
    is_categorical = split_inputs["feature"].isin(CATEGORICAL_FEATURES).to_numpy()
    # A one-hot input is 0 or 1, so a threshold outside (0, 1] sends all rows the same way.
    is_equality_split = is_categorical & (threshold > 0) & (threshold <= 1)
    degenerate_threshold = np.where(threshold > 1, np.inf, -np.inf)

    tree_ids = pd.factorize(nodes["tree_no"])[0]
    node_index = pd.MultiIndex.from_arrays([tree_ids, node_no])
    root_offsets = np.flatnonzero(node_no == 1)[tree_ids]

    def get_child_ids(side: int) -> list[int]:
        return np.where(
            is_leaf,
            0,
            node_index.get_indexer(list(zip(tree_ids, 2 * node_no + side)))
            - root_offsets,
        ).tolist()

    node_ids = np.arange(len(nodes)) - root_offsets
    return {
        "nodes_treeids": tree_ids.tolist(),
        "nodes_nodeids": node_ids.tolist(),
        "nodes_modes": np.select(
            [is_leaf, is_equality_split], ["LEAF", "BRANCH_NEQ"], "BRANCH_LT"
        ).tolist(),
        "nodes_featureids": pd.Index(FEATURES)
        .get_indexer(split_inputs["feature"])
        .clip(0)
        .tolist(),
        "nodes_values_as_tensor": np.select(
            [is_equality_split, is_categorical],
            [split_inputs["code"], degenerate_threshold],
            threshold,
        ),
        "nodes_missing_value_tracks_true": nodes["missing_left"].astype(int).tolist(),
        "nodes_truenodeids": get_child_ids(0),
        "nodes_falsenodeids": get_child_ids(1),
        "target_treeids": tree_ids[is_leaf].tolist(),
        "target_nodeids": node_ids[is_leaf].tolist(),
        "target_ids": [0] * is_leaf.sum(),
        "target_weights_as_tensor": nodes["node_value"].to_numpy()[is_leaf],
    }
