"""Tests for model retraining, calibration, export and deployment."""

from dataclasses import replace

import numpy as np
import pytest

from swipewatch.filesystem import FileSystem
from swipewatch.model.foreign import load_external_scorer
from swipewatch.model.onnx_export import to_onnx
from swipewatch.model.registry import ModelRegistry
from swipewatch.model.saved import LIVE_MODEL, load_model
from tests.compare import collect_column
from tests.made_up import make_features_df, make_random_features, make_random_model
from tests.plain_trees import ReferenceTreeEnsemble, logistic


def pool_adjacent_violators(scores, labels):
    """Fit an isotonic regression and return the distinct scores and their fitted values."""
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    blocks = []
    for block in zip(
        np.bincount(score_indices, labels),
        np.bincount(score_indices),
        np.ones(len(unique_scores)),
    ):
        blocks.append(np.array(block))
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]
        ):
            blocks.append(blocks.pop() + blocks.pop())
    return unique_scores, [
        fraud_count / row_count
        for fraud_count, row_count, length in blocks
        for _ in range(int(length))
    ]


def test_onnx_export_scores_match_original_model(spark, tmp_path):
    model = make_random_model(seed=3, trees=30)
    rows = make_random_features(seed=2, count=300)
    (tmp_path / "model.onnx").write_bytes(to_onnx(model))
    scored_df = (
        load_external_scorer(spark, f"{tmp_path}/model.onnx")
        .score(make_features_df(spark, rows))
        .orderBy("idx")
    )
    expected = [
        logistic(margin) for margin in map(ReferenceTreeEnsemble(model).margin, rows)
    ]
    assert collect_column(scored_df, "fraud_probability") == pytest.approx(
        expected, abs=1e-6
    )


def test_interrupted_deployment_keeps_previous_model_live(spark, tmp_path, monkeypatch):
    def failing_rename(*args):
        raise OSError("Made to fail by the test.")

    registry = ModelRegistry(spark, str(tmp_path))
    models = [make_random_model(seed, trees=2) for seed in (1, 2)]
    old_version, new_version = (registry.add(model, "any", {}) for model in models)
    registry.deploy(old_version, "any")
    monkeypatch.setattr(FileSystem, "rename", failing_rename)
    with pytest.raises(OSError, match="Made to fail"):
        registry.deploy(new_version, "any")
    assert load_model(spark, str(tmp_path), LIVE_MODEL).scores_like(models[0])
