"""Score with a saved model on the executors. Only the 14 features are sent to Python workers, as Arrow batches."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.scores import ALERT_THRESHOLD, prediction
from swipewatch.model.conversion import to_bins
from swipewatch.model.forest import (
    Binning,
    Forest,
    log_losses,
    margins_to_probabilities,
)
from swipewatch.model.saved import LIVE_MODEL, Model, load_model
from swipewatch.schemas import FEATURES, ddl

_TREE_METRICS_SCHEMA = {
    "tree_no": "bigint",
    "loss": "double",
    "size": "bigint",
    "flagged": "bigint",
    "caught": "bigint",
}


class Scorer:
    """Scores transactions using a fraud probability column expression and a decision threshold."""

    def __init__(self, probability: Column, threshold: float = ALERT_THRESHOLD):
        self.probability = probability
        self.threshold = threshold

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` and ``fraud_prediction``."""
        scored_df = features_df.withColumn("fraud_probability", self.probability)
        return scored_df.withColumn(
            "fraud_prediction", prediction(threshold=self.threshold)
        )


class TreeScorer(Scorer):
    """A boosted-tree scorer with feature contributions and per-tree metrics. The model is broadcast once."""

    def __init__(
        self, spark: SparkSession, model: Model, threshold: float = ALERT_THRESHOLD
    ):
        binning, nodes = to_bins(model)
        self._tree_numbers = model.tree_numbers
        self._shared = spark.sparkContext.broadcast((vars(binning), nodes))
        super().__init__(
            _apply_model_udf(self._shared, _predict_probabilities, "double"), threshold
        )

    def margin(self) -> Column:
        """Return the raw margin: the sum of a row's leaf values before the sigmoid is applied."""
        return _apply_model_udf(
            self._shared, lambda forest, bins: pa.array(forest.margins(bins)), "double"
        )

    def explain(self, features_df: DataFrame) -> DataFrame:
        """Return one row per input row and ``feature``, with the feature's ``contribution`` to the margin.

        Each change in node value from parent to child is attributed to the parent's split feature.
        """
        contributions_df = features_df.withColumn(
            "_credits",
            _apply_model_udf(self._shared, _compute_contributions, "array<double>"),
        )
        exploded_df = contributions_df.select(
            "*", F.posexplode("_credits").alias("feature", "contribution")
        )
        return exploded_df.withColumn(
            "feature", F.get(F.lit(list(FEATURES)), "feature")
        ).drop("_credits")

    def quality_by_tree(self, labelled_df: DataFrame) -> DataFrame:
        """Compute ``log_loss``, ``flagged`` and ``true_positives`` after each boosting round (``tree_no``).

        Metrics are pre-aggregated per partition before the shuffle, which avoids exploding rows by tree.
        """
        aggregate_partition = partial(
            _aggregate_tree_metrics, self._shared, self._tree_numbers, self.threshold
        )
        partial_sums = labelled_df.select(*FEATURES, "is_fraud").mapInArrow(
            aggregate_partition, ddl(_TREE_METRICS_SCHEMA)
        )
        return partial_sums.groupBy("tree_no").agg(
            (F.sum("loss") / F.sum("size")).alias("log_loss"),
            F.sum("flagged").alias("flagged"),
            F.sum("caught").alias("true_positives"),
        )


def load_scorer(
    spark: SparkSession,
    folder: str,
    name: str = LIVE_MODEL,
    threshold: float = ALERT_THRESHOLD,
) -> TreeScorer:
    """Load a scorer for the model ``name`` in ``folder``. Raise ``ModelError`` if it is missing or invalid."""
    return TreeScorer(spark, load_model(spark, folder, name), threshold)


def _load_broadcast_model(shared: Broadcast) -> tuple[Binning, Forest]:
    binning_params, nodes = shared.value
    return Binning(**binning_params), Forest(nodes)


def _apply_model_udf(
    shared: Broadcast,
    evaluate: Callable[[Forest, np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        binning, forest = _load_broadcast_model(shared)
        for features in batches:
            yield evaluate(forest, binning.apply(features.flatten()))

    # Scoring is deterministic. The UDF is marked otherwise only so that a downstream filter does not re-evaluate it.
    return F.arrow_udf(apply_model, return_type).asNondeterministic()(
        F.struct(*FEATURES)
    )


def _predict_probabilities(forest: Forest, bins: np.ndarray) -> pa.Array:
    return pa.array(margins_to_probabilities(forest.margins(bins)))


def _compute_contributions(forest: Forest, bins: np.ndarray) -> pa.Array:
    num_features, num_rows = bins.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_features,
        forest.contributions(bins).ravel(),
    )


def _aggregate_tree_metrics(
    shared: Broadcast,
    tree_numbers: np.ndarray,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    binning, forest = _load_broadcast_model(shared)
    losses = np.zeros(len(tree_numbers))
    counts = np.zeros((len(tree_numbers), 3), np.int64)
    for batch in batches:
        is_fraud = batch["is_fraud"].to_numpy() == 1
        margins = np.zeros(len(batch))
        for tree_index, leaves in enumerate(
            forest.leaves(binning.apply(batch.select(FEATURES).columns))
        ):
            margins += forest.values.take(leaves)
            scores = margins_to_probabilities(margins)
            is_flagged = scores >= threshold
            losses[tree_index] += log_losses(scores, is_fraud).sum()
            counts[tree_index] += (
                len(batch),
                np.count_nonzero(is_flagged),
                np.count_nonzero(is_flagged & is_fraud),
            )
    if counts.any():
        yield pa.record_batch(
            [tree_numbers, losses, *counts.T], list(_TREE_METRICS_SCHEMA)
        )
