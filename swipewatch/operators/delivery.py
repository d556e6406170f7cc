"""Completeness and latency checks for a message topic and the score store it feeds.

The topic and store are matched on ``trans_num`` with a union and an aggregation rather than a join, so
heavily duplicated transactions are partially aggregated before the shuffle and cause no join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.numbers import floor_div
from swipewatch.functions.scores import is_labelled
from swipewatch.functions.times import HOUR_SECONDS, bucket_start, micros_between
from swipewatch.operators.frames import union_by_name
from swipewatch.operators.metrics import outcome_counts, with_precision_and_recall
from swipewatch.operators.running import RunningAggregate, with_running_aggregates
from swipewatch.operators.validation import validate_messages, valid_messages
from swipewatch.schemas import MESSAGE_ID
from swipewatch.workspace import materialize

LATENCY_BUCKET_SECONDS = 600
LATENCY_PERCENTILES = (50, 95, 99)

# Offsets are unique per partition and aggregated latencies are unique per bucket, so this caps the rows per chunk.
_VALUES_PER_CHUNK = 10_000


def partition_health(messages: DataFrame) -> DataFrame:
    """Summarize offset gaps, invalid messages and out-of-order payments for each topic partition."""
    offset = F.col("msg_offset")
    event_time = F.col("paid")
    max_prior_event_time = F.col("newest_before")
    valid_event_time = F.when(F.isnull("reason"), F.unix_seconds("paid_at"))
    windowed_df = with_running_aggregates(
        materialize(
            validate_messages(messages).select(
                *MESSAGE_ID, valid_event_time.alias("paid")
            )
        ),
        ["partition_id"],
        ["msg_offset"],
        floor_div(offset, _VALUES_PER_CHUNK),
        previous_offset=RunningAggregate(F.max, offset, "before"),
        newest_before=RunningAggregate(F.max, event_time, "before"),
    )
    return windowed_df.groupBy("partition_id").agg(
        F.count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) - (F.count("*") - 1)).alias("missing_offsets"),
        F.count_if(offset - F.col("previous_offset") > 1).alias("gaps"),
        F.count_if(event_time.isNull()).alias("invalid_messages"),
        F.count_if(event_time < max_prior_event_time).alias("late_messages"),
        F.greatest(F.max(max_prior_event_time - event_time), F.lit(0)).alias(
            "max_late_seconds"
        ),
    )


def reconcile(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Return the message count, stored row count and delivery ``status`` of each transaction.

    A transaction found only in the store is ``expired``. One found only in the topic is ``lost`` if it was sent at
    or before the store's latest write, and ``pending`` otherwise. One stored more often than sent is ``doubled``.
    """
    sent_count = F.col("messages")
    stored_count = F.col("stored_rows")
    last_write_at = store.agg(F.max("inserted_at")).scalar()
    status = (
        F.when(sent_count == 0, "expired")
        .when((stored_count == 0) & (F.col("sent_at") <= last_write_at), "lost")
        .when(stored_count == 0, "pending")
        .when(stored_count > sent_count, "doubled")
        .otherwise("ok")
    )
    return _summarize_deliveries(messages, store).select(
        "trans_num", sent_count, stored_count, status.alias("status")
    )


def latency_percentiles(
    messages: DataFrame,
    store: DataFrame,
    bucket_seconds: int = LATENCY_BUCKET_SECONDS,
    percentiles: Sequence[int] = LATENCY_PERCENTILES,
) -> DataFrame:
    """Compute exact latency percentiles per send-time bucket, in milliseconds from first send to first write."""
    latency_counts = (
        _summarize_deliveries(messages, store)
        .filter((F.col("messages") > 0) & (F.col("stored_rows") > 0))
        .groupBy(
            bucket_start("sent_at", bucket_seconds).alias("bucket_start"),
            floor_div(micros_between("sent_at", "inserted_at"), 1000).alias("latency"),
        )
        .count()
    )
    cumulative_counts = with_running_aggregates(
        latency_counts,
        ["bucket_start"],
        ["latency"],
        floor_div("latency", _VALUES_PER_CHUNK),
        reached=RunningAggregate(F.sum, "count"),
        total=RunningAggregate(F.sum, "count", "all"),
    )
    percentile_cols = (
        F.min(
            F.when(100 * F.col("reached") >= percent * F.col("total"), F.col("latency"))
        ).alias(f"p{percent}_ms")
        for percent in percentiles
    )
    return cumulative_counts.groupBy("bucket_start").agg(
        F.sum("count").alias("transactions"),
        *percentile_cols,
        F.max("latency").alias("max_ms"),
    )


def hourly_accuracy(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Evaluate each transaction's first stored prediction against its message label, grouped by insertion hour."""
    labels = (
        valid_messages(messages).filter(is_labelled()).select("trans_num", "is_fraud")
    )
    prediction_sort_key = F.struct(
        "inserted_at", -F.col("fraud_probability"), "fraud_prediction"
    )
    predictions = store.select("trans_num", prediction_sort_key.alias("decision"))
    hourly_counts = (
        union_by_name(labels, predictions)
        .filter(F.isnotnull("trans_num"))
        .groupBy("trans_num")
        .agg(F.max("is_fraud").alias("is_fraud"), F.min("decision").alias("decision"))
        .filter(F.isnotnull("decision"))
        .select("is_fraud", "decision.inserted_at", "decision.fraud_prediction")
        .groupBy(bucket_start("inserted_at", HOUR_SECONDS).alias("hour_start"))
        .agg(F.count_if(F.isnull("is_fraud")).alias("unlabelled"), *outcome_counts())
    )
    return with_precision_and_recall(hourly_counts)


def _summarize_deliveries(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Return the sent and stored counts and the earliest send and insert times of each transaction."""
    return (
        union_by_name(
            valid_messages(messages).select("trans_num", "sent_at"),
            store.select("trans_num", "inserted_at"),
        )
        .filter(F.isnotnull("trans_num"))
        .groupBy("trans_num")
        .agg(
            F.count("sent_at").alias("messages"),
            F.count("inserted_at").alias("stored_rows"),
            F.min("sent_at").alias("sent_at"),
            F.min("inserted_at").alias("inserted_at"),
        )
    )
