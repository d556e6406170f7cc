"""Model persistence. The input layout and tree nodes are stored as two small Parquet tables in one directory.

A numeric input is ``(feature - center) / spread``, or missing. A categorical input is 1 if the feature
equals ``category_value``, else 0. At a node a row goes left if input ``slot`` is below ``threshold``, or
is missing and ``missing_left`` is set. The probability is the sigmoid of the sum of the row's leaf values.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from swipewatch.filesystem import FileSystem
from swipewatch.model.forest import MAX_DEPTH
from swipewatch.operators.frames import from_pandas
from swipewatch.schemas import CATEGORICAL_FEATURES, FEATURES, MODEL_INPUT, MODEL_NODE
from swipewatch.sources.tables import TABLES, read_table, table_path
from swipewatch.threads import run_concurrently

LIVE_MODEL = "live"
CANDIDATE_MODEL = "candidate"
TRAINED_MODEL = "trained"
# Registry subdirectory whose latest file holds the version path and model name that LIVE_MODEL resolves to.
DEPLOYMENTS = "deployments"

# Models are broadcast to every executor, so size limits are enforced on load and on construction.
MAX_INPUTS = 50_000
MAX_INPUT_CHARACTERS = 16 << 20
MAX_NODES = 2_000_000
MAX_PATHS = 2**24


class ModelError(ValueError):
    """Raised when a model is missing, incomplete or too large."""


@dataclass(frozen=True, eq=False)
class Model:
    """Preprocessing (``MODEL_INPUT`` rows) and trees (``MODEL_NODE`` rows), validated on construction."""

    inputs: pd.DataFrame
    nodes: pd.DataFrame

    def __post_init__(self):
        check_inputs(self.inputs)
        _check_nodes(self.nodes, self.inputs)

    @property
    def tree_numbers(self) -> np.ndarray:
        return np.unique(self.nodes["tree_no"])

    def first_trees(self, count: int) -> "Model":
        """Return the model truncated to its first ``count`` boosting rounds."""
        return Model(
            self.inputs,
            self.nodes[self.nodes["tree_no"].isin(self.tree_numbers[:count])],
        )

    def sorted_nodes(self) -> pd.DataFrame:
        """Return the nodes sorted by tree and node number, as ``Forest`` expects."""
        return self.nodes.sort_values(["tree_no", "node_no"], ignore_index=True)

    def scores_like(self, other: "Model") -> bool:
        """Return whether both models have exactly equal inputs and nodes, and therefore identical scores."""

        def to_sorted_rows(model: Model) -> list[list]:
            tables = (
                model.inputs.sort_values("slot")[list(MODEL_INPUT)],
                model.sorted_nodes()[list(MODEL_NODE)],
            )
            return [table.to_numpy().tolist() for table in tables]

        return to_sorted_rows(self) == to_sorted_rows(other)


def load_model(spark: SparkSession, folder: str, name: str) -> Model:
    """Load and validate the model ``name``. Fail fast with ``ModelError`` if it is missing or invalid."""
    fs = FileSystem(spark, folder)
    if name == LIVE_MODEL and (deployments := fs.names(f"{folder}/{DEPLOYMENTS}")):
        version, name = (
            fs.read_bytes(f"{folder}/{DEPLOYMENTS}/{deployments[-1]}")
            .decode()
            .split("\n")
        )
        folder = f"{folder}/{version}"

    def read_model_table(table: str, max_rows: int) -> pd.DataFrame:
        path = table_path(folder, table)
        if not fs.exists(path):
            raise ModelError(f"{folder} holds no model: {table} is missing.")
        df = (
            read_table(spark, folder, table)
            .where(F.col("model_name") == name)
            .drop("model_name")
        )
        return df.limit(max_rows + 1).toArrow().to_pandas()

    inputs, nodes = run_concurrently(
        spark,
        partial(read_model_table, "model_inputs", MAX_INPUTS),
        partial(read_model_table, "model_nodes", MAX_NODES),
    )
    if inputs.empty or nodes.empty:
        raise ModelError(f"{folder} holds no model named {name!r}.")
    return Model(inputs, nodes)


def save_model(
    spark: SparkSession,
    model: Model,
    folder: str,
    name: str,
    notes: Mapping[str, object],
) -> None:
    """Atomically write the model and its training metadata (``notes``) to a new directory."""
    tables = {"model_inputs": model.inputs, "model_nodes": model.nodes}
    fs = FileSystem(spark, folder)
    with fs.atomic(folder) as staging_path:
        for table, pdf in tables.items():
            from_pandas(
                spark, pdf.assign(model_name=name), TABLES[table]
            ).write.parquet(table_path(staging_path, table))
        fs.keep_text(f"{staging_path}/notes.json", json.dumps(notes, indent=2))


def require_valid_model(condition: bool, reason: str) -> None:
    if not condition:
        raise ModelError(f"The model is unusable: {reason}.")


def check_inputs(inputs: pd.DataFrame) -> None:
    """Raise ``ModelError`` unless the ``MODEL_INPUT`` rows are valid and small enough to broadcast."""
    require_valid_model(
        len(inputs) <= MAX_INPUTS, f"it has more than {MAX_INPUTS} inputs"
    )
    require_valid_model(inputs.notna().all(axis=None), "an input has a null")
    require_valid_model(
        inputs["category_value"].str.len().sum() <= MAX_INPUT_CHARACTERS,
        "its category values are too long",
    )
    require_valid_model(
        inputs["feature"].isin(FEATURES).all(), "an input names an unknown feature"
    )
    require_valid_model((inputs["spread"] > 0).all(), "an input has no positive spread")
    category_value = inputs["category_value"].where(
        inputs["feature"].isin(CATEGORICAL_FEATURES), ""
    )
    is_duplicate = (
        inputs.assign(value=category_value).duplicated(["feature", "value"])
        | inputs["slot"].duplicated()
    )
    require_valid_model(not is_duplicate.any(), "an input occurs twice")


def _check_nodes(nodes: pd.DataFrame, inputs: pd.DataFrame) -> None:
    require_valid_model(
        0 < len(nodes) <= MAX_NODES, f"it must have from 1 to {MAX_NODES} nodes"
    )
    require_valid_model(
        nodes.notna().all(axis=None) and np.isfinite(nodes["node_value"]).all(),
        "a node lacks a number",
    )
    require_valid_model(
        nodes["node_no"].between(1, 2 ** (MAX_DEPTH + 1) - 1).all(),
        f"a tree is deeper than {MAX_DEPTH}",
    )
    trees, tree_index = np.unique(nodes["tree_no"], return_inverse=True)
    depth = int(nodes["node_no"].max()).bit_length() - 1
    require_valid_model(
        len(trees) << depth <= MAX_PATHS, "it has too many trees for their depth"
    )

    is_split = ~nodes["is_leaf"].to_numpy()
    node_no = nodes["node_no"].to_numpy()
    require_valid_model(
        nodes["slot"][is_split].isin(inputs["slot"]).all(),
        "a node tests an unknown input",
    )
    tree_key = tree_index << (MAX_DEPTH + 2)
    roots = np.unique(tree_key) + 1
    left_children = (tree_key + 2 * node_no)[is_split]
    expected_keys = np.sort(np.concatenate([roots, left_children, left_children + 1]))
    require_valid_model(
        np.array_equal(expected_keys, np.sort(tree_key + node_no)),
        "a node is missing, repeated or unreachable",
    )
