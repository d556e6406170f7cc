import json

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from swipewatch.model import foreign, saved
from swipewatch.model.foreign import load_external_scorer
from swipewatch.model.saved import Model, ModelError, load_model, save_model
from swipewatch.model.scoring import TreeScorer
from swipewatch.schemas import FEATURES
from tests.compare import assert_same_rows, collect_column
from tests.made_up import make_features_df, make_random_features, make_random_model
from tests.plain_trees import ReferenceTreeEnsemble, logistic


@pytest.mark.parametrize(("trees", "depth"), [(1, 1), (30, 3), (4, 12)])
def test_scores_match_reference_tree_traversal(spark, trees, depth):
    model = make_random_model(depth, trees, depth)
    rows = make_random_features(seed=3, count=300)
    rows.append(dict.fromkeys(FEATURES) | {"idx": -1})
    reference = ReferenceTreeEnsemble(model)
    result = (
        TreeScorer(spark, model)
        .score(make_features_df(spark, rows))
        .select("idx", "fraud_probability")
    )
    assert_same_rows(
        result, [(row["idx"], logistic(reference.margin(row))) for row in rows]
    )


def test_scores_are_independent_of_arrow_batch_size(spark, configure, scorer):
    features_df = make_features_df(
        spark, make_random_features(seed=4, count=5000)
    ).coalesce(1)
    baseline_scores = collect_column(scorer.score(features_df), "fraud_probability")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 65)
    assert (
        collect_column(scorer.score(features_df), "fraud_probability")
        == baseline_scores
    )


def test_input_equal_to_split_threshold_takes_right_branch(spark):
    inputs = pd.DataFrame(
        {
            "slot": [4],
            "feature": "hour",
            "category_value": "",
            "center": 10.0,
            "spread": 4.0,
        }
    )
    nodes = pd.DataFrame(
        {
            "node_no": [1, 2, 3],
            "is_leaf": [False, True, True],
            "node_value": [0.0, -9.0, 9.0],
        }
    )
    model = Model(
        inputs, nodes.assign(tree_no=1, slot=4, threshold=0.5, missing_left=False)
    )
    scored_df = TreeScorer(spark, model).score(
        make_features_df(spark, [{"hour": 11}, {"hour": 12}, {"hour": None}])
    )
    assert collect_column(scored_df, "fraud_prediction") == [0, 1, 1]


def test_contributions_and_root_values_sum_to_margin(spark):
    model = make_random_model(seed=5, trees=6)
    rows = make_random_features(seed=5, count=40)
    reference = ReferenceTreeEnsemble(model)
    base_margin = model.nodes.query("node_no == 1")["node_value"].sum()
    contributions_df = TreeScorer(spark, model).explain(make_features_df(spark, rows))
    expected = [
        (row["idx"], float(reference.margin(row) - base_margin)) for row in rows
    ]
    assert_same_rows(contributions_df.groupBy("idx").sum("contribution"), expected)


def test_saved_model_round_trips_exactly_and_cannot_be_overwritten(spark, tmp_path):
    model = make_random_model(seed=6, trees=5)
    model_dir = f"{tmp_path}/model"
    save_model(spark, model, model_dir, "first", {"trees": 5})
    with pytest.raises(FileExistsError):
        save_model(spark, model.first_trees(2), model_dir, "first", {})

    assert load_model(spark, model_dir, "first").scores_like(model)
    assert not model.first_trees(4).scores_like(model)
    assert json.loads((tmp_path / "model" / "notes.json").read_text()) == {"trees": 5}


def test_load_model_raises_when_model_is_missing(spark, empty_data, tmp_path):
    with pytest.raises(ModelError, match="holds no model named 'other'"):
        load_model(spark, empty_data, "other")
    with pytest.raises(ModelError, match="model_inputs is missing"):
        load_model(spark, str(tmp_path), "live")


@pytest.mark.parametrize(
    ("damage", "problem"),
    [
        (
            lambda inputs, nodes: (inputs, nodes.iloc[:-1]),
            "missing, repeated or unreachable",
        ),
        (
            lambda inputs, nodes: (inputs, pd.concat([nodes, nodes.tail(1)])),
            "missing, repeated or unreachable",
        ),
        (
            lambda inputs, nodes: (inputs, nodes.assign(is_leaf=True)),
            "missing, repeated or unreachable",
        ),
        (
            lambda inputs, nodes: (inputs, nodes.assign(node_value=np.inf)),
            "lacks a number",
        ),
        (lambda inputs, nodes: (inputs, nodes.assign(slot=999)), "unknown input"),
        (lambda inputs, nodes: (inputs.assign(spread=0.0), nodes), "positive spread"),
        (
            lambda inputs, nodes: (inputs.replace("age", "shoe_size"), nodes),
            "unknown feature",
        ),
        (
            lambda inputs, nodes: (
                pd.concat([inputs, inputs.tail(1)], ignore_index=True),
                nodes,
            ),
            "occurs twice",
        ),
    ],
)
def test_invalid_model_is_rejected(damage, problem):
    valid_model = make_random_model(seed=7, trees=3)
    with pytest.raises(ModelError, match=problem):
        Model(*damage(valid_model.inputs, valid_model.nodes))


def test_model_too_large_to_broadcast_is_rejected(spark, empty_data, monkeypatch):
    monkeypatch.setattr(saved, "MAX_NODES", 20)
    with pytest.raises(ModelError, match="from 1 to 20 nodes"):
        load_model(spark, empty_data, "live")


def write_stub_estimator(path, probability_fn):
    """Pickle a stub of a third-party classifier and return its path."""

    class Estimator:
        def predict_proba(self, features):
            fraud_probability = probability_fn(features)
            return np.column_stack([1 - fraud_probability, fraud_probability])

    path.write_bytes(cloudpickle.dumps(Estimator()))
    return str(path)


def test_pickled_estimator_receives_named_features_with_nulls_as_nan(spark, tmp_path):
    path = write_stub_estimator(
        tmp_path / "model.pkl",
        lambda pdf: pdf.hour.fillna(1) / 100 + (pdf.job == "x") / 2,
    )
    features_df = make_features_df(
        spark, [{"hour": 20, "job": "x"}, {"hour": 20}, {"job": "y"}]
    )
    result = load_external_scorer(spark, path, threshold=0.2).score(features_df)
    assert_same_rows(
        result.select("fraud_probability", "fraud_prediction"),
        [(0.7, 1), (0.2, 1), (0.01, 0)],
    )


def test_scoring_fails_when_estimator_returns_invalid_probabilities(spark, tmp_path):
    scorer = load_external_scorer(
        spark, write_stub_estimator(tmp_path / "model.pkl", lambda pdf: pdf["hour"])
    )
    with pytest.raises(PythonException, match="other than probabilities"):
        scorer.score(make_features_df(spark, [{"hour": 20}])).collect()


def test_missing_corrupt_or_oversized_model_file_fails_fast(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "model.pkl"
    with pytest.raises(ModelError, match="no model file"):
        load_external_scorer(spark, str(path))
    path.write_bytes(b"made up for the test, and no pickle")
    with pytest.raises(ModelError, match="not a usable model"):
        load_external_scorer(spark, str(path))
    monkeypatch.setattr(foreign, "MAX_FILE_BYTES", 10)
    with pytest.raises(ModelError, match="too large"):
        load_external_scorer(spark, str(path))
