"""Tests for the score evaluation and message delivery operators, using hand-computed expected values."""

import math
from datetime import timedelta

import pytest

from swipewatch.operators import delivery, losses
from swipewatch.schemas import LABELLED_SCORE, MESSAGE, STORED_PAYMENT
from swipewatch.sources.tables import with_prediction
from tests.compare import assert_same_rows
from tests.made_up import (
    timestamp_at,
    make_df,
    message,
    make_raw_message,
    make_stored_payment,
)


@pytest.fixture
def scores(spark):
    """Scores for two fraud rows, three legitimate rows and one unlabelled row, with a cross-class tie at 0.5."""
    schema = LABELLED_SCORE | {"amt": "double"}
    rows = [
        (1, 0.9, 100.0),
        (1, 0.5, 8.0),
        (0, 0.5, 1.0),
        (0, 0.3, 1.0),
        (0, 0.1, 1.0),
        (None, 0.7, 1.0),
    ]
    return make_df(
        spark,
        schema,
        [dict(zip(schema, (idx, "test", *row))) for idx, row in enumerate(rows)],
    )


def test_higher_review_cost_raises_min_cost_threshold(scores):
    result = losses.find_min_cost_thresholds(scores.dropna(), [1, 4, 5]).drop(
        "data_split"
    )
    assert_same_rows(
        result,
        [(1.0, 0.5, 3, 0.0, 3.0), (4.0, 0.9, 1, 8.0, 12.0), (5.0, 0.9, 1, 8.0, 13.0)],
    )


def test_alert_does_not_carry_over_to_next_fraud_burst(spark):
    probabilities = {0: 0.1, 60: 0.9, 120: 0.1, 181: 0.1}
    frauds = [
        make_stored_payment(
            seconds, 0, score, trans_date_trans_time=timestamp_at(seconds)
        )
        for seconds, score in probabilities.items()
    ]
    result = losses.fraud_bursts(
        with_prediction(make_df(spark, STORED_PAYMENT, frauds)), timedelta(minutes=1)
    )
    expected = [
        (timestamp_at(0), timestamp_at(120), 3, 60.0, timestamp_at(60), 1, 20.0),
        (timestamp_at(181), timestamp_at(181), 1, 20.0, None, 1, 20.0),
    ]
    assert_same_rows(result.drop("cc_num"), expected)


def test_reconcile_assigns_each_delivery_status(spark):
    messages = [
        message(1, 0),
        message(2, 0),
        message(3, 50),
        message(4, 51),
        message(5, 0, dob="unknown"),
    ]
    stored_payments = [
        make_stored_payment(1, 5),
        make_stored_payment(2, 5),
        make_stored_payment(2, 50),
        make_stored_payment(5, 5),
    ]
    result = delivery.reconcile(
        make_df(spark, MESSAGE, messages),
        make_df(spark, STORED_PAYMENT, stored_payments),
    )
    expected = {
        "t1": "ok",
        "t2": "doubled",
        "t3": "lost",
        "t4": "pending",
        "t5": "expired",
    }
    assert_same_rows(result.select("trans_num", "status"), expected.items())


def test_partition_health_detects_gaps_and_late_events_across_distant_offsets(spark):
    messages = [
        message(10, 0, trans_date_trans_time="2024-06-01 12:00:00"),
        make_raw_message(11, 0, None),
        message(13, 0, trans_date_trans_time="2024-06-01 12:00:00"),
        message(1_000_010, 0, trans_date_trans_time="2024-06-01 11:58:00"),
    ]
    expected = [(0, 4, 10, 1_000_010, 999_997, 2, 1, 1, 120)]
    assert_same_rows(
        delivery.partition_health(make_df(spark, MESSAGE, messages)), expected
    )
