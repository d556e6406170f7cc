"""Tests for fraud pattern detection, using synthetic payments and hand-computed expected values."""

from datetime import timedelta
from math import nan, pi

import pytest

from swipewatch.operators.patterns import (
    detect_impossible_travel,
    recent_payment_counts,
    count_exposed_cards_by_merchant,
)
from swipewatch.operators.pieces import PIECE_ROWS_SETTING
from swipewatch.operators.validation import valid_transactions
from swipewatch.schemas import RAW_TRANSACTION
from tests.compare import assert_same_rows
from tests.made_up import timestamp_at, make_df, make_transaction

KM_PER_DEGREE = 6371 * pi / 180


def make_payments_df(spark, extra_columns, rows):
    """Build a DataFrame of valid payments from (card, seconds after midnight, *extra column values) tuples."""
    raw_transactions = (
        make_transaction(
            idx,
            cc_num=card,
            trans_date_trans_time=f"{timestamp_at(seconds):%F %T}",
            **dict(zip(extra_columns, values)),
        )
        for idx, (card, seconds, *values) in enumerate(rows)
    )
    return valid_transactions(make_df(spark, RAW_TRANSACTION, raw_transactions))


@pytest.mark.parametrize("piece_rows", [1, 1000])
def test_recent_payment_counts_exclude_window_start_and_break_ties_by_idx(
    spark, configure, piece_rows
):
    configure(PIECE_ROWS_SETTING, piece_rows)
    rows = [("A", 0), ("A", 0), ("A", 59), ("A", 60), ("A", 3600), (None, 5), (None, 4)]
    lookback_windows = {"minute": timedelta(minutes=1), "hour": timedelta(hours=1)}
    expected = [
        (0, 0, 0),
        (1, 1, 1),
        (2, 2, 2),
        (3, 1, 3),
        (4, 0, 2),
        (5, 1, 1),
        (6, 0, 0),
    ]
    assert_same_rows(
        recent_payment_counts(make_payments_df(spark, [], rows), lookback_windows),
        expected,
    )


@pytest.mark.parametrize("piece_rows", [1, 1000])
def test_impossible_travel_ignores_missing_locations_short_distances_and_other_cards(
    spark, configure, piece_rows
):
    configure(PIECE_ROWS_SETTING, piece_rows)
    rows = [
        ("A", 0, 0.0),
        ("A", 10, nan),
        ("A", 3600, 10.0),
        ("A", 7200, 18.0),
        ("A", 7200, 18.1),
        ("A", 7200, 19.1),
    ]
    result = detect_impossible_travel(
        make_payments_df(spark, ["merch_lat"], [*rows, ("B", 1, 80.0)]), 900, 50
    )
    assert_same_rows(
        result, [("A", 2, 0, 3600, 10 * KM_PER_DEGREE), ("A", 5, 4, 0, KM_PER_DEGREE)]
    )


def test_card_exposure_counts_only_legitimate_payments_in_window_before_first_fraud(
    spark,
):
    through_first_fraud = [
        ("A", 0, "old", 0),
        ("A", 40, "leaky", 0),
        ("A", 50, "leaky", 0),
        ("A", 100, "fence", 1),
    ]
    after_first_fraud = [("A", 110, "old", 0), ("A", 120, "fence", 1)]
    other_card_rows = [
        ("B", 0, "leaky", 0),
        ("B", 1, "old", 0),
        ("B", 2, "unlabelled", None),
    ]
    payments_df = make_payments_df(
        spark,
        ["merchant", "is_fraud"],
        through_first_fraud + after_first_fraud + other_card_rows,
    )
    assert_same_rows(
        count_exposed_cards_by_merchant(payments_df, timedelta(minutes=1)),
        [("leaky", 2, 1, 2.0), ("old", 2, 0, 0.0)],
    )
