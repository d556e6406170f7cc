"""Measure feature drift and training-serving skew. ``messages`` must be parsed and valid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import floor_div
from swipewatch.functions.scores import prediction
from swipewatch.functions.times import month_key
from swipewatch.model.layout import profile_features
from swipewatch.model.scoring import Scorer
from swipewatch.operators.features import with_batch_features
from swipewatch.operators.history import MESSAGE_ORDER, CardHistory
from swipewatch.operators.lookup import null_safe_join
from swipewatch.schemas import CATEGORICAL_FEATURES, FEATURES, MESSAGE_ID
from swipewatch.workspace import materialize

_INPUT_KEY = ["feature", "category_value"]


def compute_history_skew(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Compare each message's history features and score under per-batch (serving) and full (training) history."""
    serving_df = materialize(
        with_batch_features(messages).select(
            *MESSAGE_ORDER.columns, "cc_num", "amt", *FEATURES
        )
    )
    skew_df = CardHistory(
        serving_df.withColumnsRenamed(_get_history_aliases("batch")), MESSAGE_ORDER
    ).features()
    skew_df = skew_df.withColumn(
        "full_probability", scorer.probability
    ).withColumnsRenamed(_get_history_aliases("full"))
    skew_df = skew_df.withColumns(
        {
            feature: F.col(alias)
            for feature, alias in _get_history_aliases("batch").items()
        }
    )
    batch_prediction, full_prediction = (
        prediction(f"{scope}_probability", scorer.threshold)
        for scope in ("batch", "full")
    )
    return skew_df.withColumn("batch_probability", scorer.probability).select(
        *MESSAGE_ID,
        "batch_tx_count",
        "full_tx_count",
        "batch_amt_mean",
        "full_amt_mean",
        "batch_probability",
        "full_probability",
        (batch_prediction != full_prediction).alias("flipped"),
    )


def find_unseen_categories(messages: DataFrame, model_inputs: DataFrame) -> DataFrame:
    """Return category values absent from ``model_inputs``, with their message share and first-seen timestamp."""
    category_counts = materialize(
        messages.unpivot("sent_at", list(CATEGORICAL_FEATURES), *_INPUT_KEY)
        .groupBy(*_INPUT_KEY)
        .agg(F.count("*").alias("messages"), F.min("sent_at").alias("first_sent_at"))
    )
    total_messages = category_counts.agg(
        F.sum("messages") / len(CATEGORICAL_FEATURES)
    ).scalar()
    return (
        category_counts.filter(F.isnotnull("category_value"))
        .join(model_inputs, _INPUT_KEY, "left_anti")
        .select(
            *_INPUT_KEY,
            "messages",
            (F.col("messages") / total_messages).alias("message_share"),
            "first_sent_at",
        )
    )


def monthly_drift(messages: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compute the drift of each serving feature from ``training_df``, by transaction month.

    Numeric drift is the mean shift in training standard deviations. Categorical drift is the total variation
    distance, computed as the sum of the increases in category share.
    """
    row_count = floor_div(F.sum("total"), len(FEATURES))
    training_profile = materialize(profile_features(training_df))
    baseline = training_profile.select(
        *_INPUT_KEY,
        F.col("total").alias("train_total"),
        F.col("center").alias("train_center"),
        "spread",
    )
    serving_df = with_batch_features(messages).withColumn(
        "month_key", month_key("trans_date_trans_time")
    )
    serving_profile = materialize(
        profile_features(serving_df, ["month_key"]).drop("spread")
    )
    # Safe to broadcast: four-digit years allow at most 120,000 months.
    monthly_counts = F.broadcast(
        serving_profile.groupBy("month_key").agg(row_count.alias("messages"))
    )

    share_delta = (
        F.col("total") / F.col("messages")
        - F.zeroifnull("train_total") / training_profile.agg(row_count).scalar()
    )
    mean_shift = (F.col("center") - F.col("train_center")) / F.col("spread")
    drift = (
        F.when(~F.col("feature").isin(*CATEGORICAL_FEATURES), mean_shift)
        .when(share_delta < 0, 0)
        .otherwise(share_delta)
    )
    return (
        null_safe_join(
            serving_profile.join(monthly_counts, "month_key"),
            baseline,
            _INPUT_KEY,
            "left",
        )
        .withColumn("drift", drift)
        .groupBy("month_key", "feature")
        .agg(
            F.sum("total").alias("messages"),
            F.sum(F.col("total") - F.col("filled")).alias("null_values"),
            F.sum("drift").alias("drift"),
        )
    )


def _get_history_aliases(scope: str) -> dict[str, str]:
    return {"tx_count_user": f"{scope}_tx_count", "amt_mean_user": f"{scope}_amt_mean"}
