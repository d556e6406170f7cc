"""Production monitoring: topic health, topic-to-store reconciliation and model drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.model import drift
from swipewatch.model.saved import LIVE_MODEL
from swipewatch.model.scoring import load_scorer
from swipewatch.operators import delivery
from swipewatch.operators.validation import valid_messages
from swipewatch.plans.inputs import labelled_split
from swipewatch.sources.tables import read_store, read_table


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-partition issues the scorer does not surface: missing offsets, invalid messages and late payments."""
    return delivery.partition_health(_topic(spark, data_dir))


def reconcile_topic_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the store to find transactions that are lost, pending or duplicated by the scorer."""
    return delivery.reconcile(_topic(spark, data_dir), read_store(spark, data_dir))


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles from first send to first insert, per ten-minute window of send time."""
    return delivery.latency_percentiles(
        _topic(spark, data_dir), read_store(spark, data_dir)
    )


def production_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored predictions by hour against the labels in the source messages, which the scorer drops."""
    return delivery.hourly_accuracy(
        _topic(spark, data_dir), read_store(spark, data_dir)
    )


def train_serve_skew(
    spark: SparkSession, data_dir: str, model: str = LIVE_MODEL
) -> DataFrame:
    """Compare scores computed from per-batch card history (serving) and from full card history (training)."""
    return drift.compute_history_skew(
        valid_messages(_topic(spark, data_dir)), load_scorer(spark, data_dir, model)
    )


def unseen_categories(
    spark: SparkSession, data_dir: str, model: str = LIVE_MODEL
) -> DataFrame:
    """Find category values in live traffic that were not seen in training, which the model silently ignores."""
    model_inputs_df = read_table(spark, data_dir, "model_inputs").filter(
        F.col("model_name") == model
    )
    return drift.find_unseen_categories(
        valid_messages(_topic(spark, data_dir)), model_inputs_df
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of each serving-time feature relative to the training data."""
    return drift.monthly_drift(
        valid_messages(_topic(spark, data_dir)),
        labelled_split(spark, data_dir, "train"),
    )


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")
