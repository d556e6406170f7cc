"""Cost analysis of fraud predictions. Inputs are scored payments with ``amt`` and a label."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.columns import explode_records
from swipewatch.functions.numbers import finite, finite_sum
from swipewatch.functions.scores import is_flagged
from swipewatch.functions.times import micros_between, timedelta_to_micros
from swipewatch.operators.frames import deduplicate_by_key
from swipewatch.operators.history import TABLE_ORDER
from swipewatch.operators.pieces import compute_range_chunks
from swipewatch.operators.running import RunningAggregate, with_running_aggregates
from swipewatch.workspace import materialize


def find_min_cost_thresholds(
    scored_df: DataFrame, review_costs: Sequence[float]
) -> DataFrame:
    """Find the score threshold that minimizes review plus missed-fraud cost per ``data_split`` and ``review_cost``.

    Each alert costs one review, and each missed fraud costs its amount, if positive. Ties go to the higher threshold.
    The threshold is infinite if raising no alerts is cheapest.
    """
    fraud_loss = F.when(
        F.col("is_fraud") == 1, F.greatest(finite("amt"), F.lit(0.0))
    ).otherwise(0.0)
    score_record = {
        "threshold": "fraud_probability",
        "rows_here": F.lit(1),
        "at_stake": fraud_loss,
    }
    no_alerts_record = {
        "threshold": F.lit(math.inf),
        "rows_here": F.lit(0),
        "at_stake": F.lit(0.0),
    }
    keys, order_cols = ["data_split"], ["threshold"]
    threshold_totals = materialize(
        scored_df.select(*keys, explode_records([score_record, no_alerts_record]))
        .groupBy(*keys, *order_cols)
        .agg(F.sum("rows_here").alias("rows_here"), F.sum("at_stake").alias("at_stake"))
    )
    cumulative_df = with_running_aggregates(
        threshold_totals,
        keys,
        order_cols,
        compute_range_chunks(threshold_totals, keys, order_cols, order_cols).number,
        passed=RunningAggregate(F.sum, "rows_here", "before"),
        all_rows=RunningAggregate(F.sum, "rows_here", "all"),
        missed=RunningAggregate(F.sum, "at_stake", "before"),
    )
    candidates = cumulative_df.select(
        "data_split",
        F.explode(F.lit([float(cost) for cost in review_costs])).alias("review_cost"),
        "threshold",
        (F.col("all_rows") - F.zeroifnull("passed")).alias("flagged"),
        F.zeroifnull("missed").alias("missed_amount"),
    ).withColumn(
        "total_cost", F.col("review_cost") * F.col("flagged") + F.col("missed_amount")
    )
    return deduplicate_by_key(
        candidates,
        ["data_split", "review_cost"],
        F.min_by,
        F.struct("total_cost", -F.col("threshold")),
    )


def fraud_bursts(scored_frauds: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize each card's frauds by ``max_gap`` and summarize each burst, including losses before its first alert."""
    paid_at = F.col("trans_date_trans_time")
    keys = ["cc_num"]
    order_cols = TABLE_ORDER.columns
    frauds = materialize(
        scored_frauds.select(*keys, *order_cols, "amt", "fraud_prediction")
    )
    chunk_id = compute_range_chunks(frauds, keys, order_cols, TABLE_ORDER.row_id).number
    alert_at = F.when(is_flagged(), paid_at)

    lookback_aggregates = {
        "previous_at": RunningAggregate(F.max, paid_at, "before"),
        "last_alert_at": RunningAggregate(F.max, alert_at),
    }
    frauds = with_running_aggregates(
        frauds, keys, order_cols, chunk_id, **lookback_aggregates
    )
    starts_burst = F.isnull("previous_at") | (
        micros_between("previous_at", paid_at) > timedelta_to_micros(max_gap)
    )
    frauds = with_running_aggregates(
        frauds,
        keys,
        order_cols,
        chunk_id,
        started_at=RunningAggregate(F.max, F.when(starts_burst, paid_at)),
    )

    is_before_alert = F.isnull("last_alert_at") | (
        F.col("last_alert_at") < F.col("started_at")
    )
    return frauds.groupBy(*keys, "started_at").agg(
        F.max(paid_at).alias("ended_at"),
        F.count("*").alias("frauds"),
        finite_sum("amt").alias("amount"),
        F.min(alert_at).alias("first_alert_at"),
        F.count_if(is_before_alert).alias("frauds_before_alert"),
        finite_sum(F.when(is_before_alert, F.col("amt"))).alias("amount_before_alert"),
    )
