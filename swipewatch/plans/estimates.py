"""Approximate reports that accept a small, documented error to run in a single pass without sorting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swipewatch.functions.numbers import finite
from swipewatch.operators import sketches
from swipewatch.sources.tables import read_store, read_table

ALERT_BUDGETS_PER_MILLE = (5, 10, 20, 50, 100)
AMOUNT_PERCENTILES = (10, 25, 50, 75, 90, 99)
RECALL_PERCENTS = range(1, 101)


def approx_alert_budget_thresholds(
    spark: SparkSession, data_dir: str, budgets: Sequence[int] = ALERT_BUDGETS_PER_MILLE
) -> DataFrame:
    """Estimate the score threshold that keeps the alert rate within each analyst review budget (per mille)."""
    scores = read_store(spark, data_dir).withColumnRenamed(
        "fraud_probability", "threshold"
    )
    quantiles = {budget: 1 - budget / 1000 for budget in budgets}
    return sketches.approx_quantiles(
        scores, [], "threshold", "budget_per_mille", quantiles
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = AMOUNT_PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per merchant category and prediction, for checking the fixed histogram bucket edges."""
    payments = (
        read_store(spark, data_dir)
        .withColumn("amount", finite("amt"))
        .dropna(subset="amount")
    )
    quantiles = {percentile: percentile / 100 for percentile in percentiles}
    return sketches.approx_quantiles(
        payments, ["category", "fraud_prediction"], "amount", "percentile_no", quantiles
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active and flagged cards per day, per month and overall."""
    return sketches.active_cards(read_store(spark, data_dir))


def approx_precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compact curve for plotting, with exact precision and recall at thresholds about 1% of recall apart."""
    return sketches.approx_pr_curve(
        read_table(spark, data_dir, "evaluation_scores"), RECALL_PERCENTS
    )
