import math
from collections import Counter
from datetime import timedelta

import pytest
from swipewatch.operators import series
from swipewatch.operators.panels import TimeRange
from swipewatch.plans import dashboard
from swipewatch.schemas import STORED_PAYMENT
from swipewatch.sources.tables import with_prediction
from tests.compare import assert_same_rows, collect_rows, collect_column
from tests.made_up import MIDNIGHT, timestamp_at, make_df, make_stored_payment


def make_store_df(spark, *rows):
    return with_prediction(make_df(spark, STORED_PAYMENT, rows))


@pytest.mark.parametrize("now", [MIDNIGHT, MIDNIGHT.replace(tzinfo=None)])
def test_time_range_bounds_are_inclusive(spark, now):
    store_df = make_store_df(
        spark,
        *(make_stored_payment(second, second) for second in (-10_801, -10_800, 0, 1)),
    )
    assert collect_column(store_df.filter(TimeRange(now).holds()), "idx") == [
        -10_800,
        0,
    ]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (dashboard.alert_list, "inserted_at"),
        (dashboard.transactions_over_time, "t"),
        (dashboard.flagged_over_time, "t"),
        (dashboard.flagged_per_hour, "hour_start"),
    ],
)
def test_lists_and_series_are_sorted_by_time(spark, odd_data, job, column):
    times = job(spark, odd_data).toArrow()[column].to_pylist()
    assert len(set(times)) > 3
    assert times == sorted(times)


def test_last_values_distinguishes_last_from_last_non_null_fraud_count(spark):
    store_df = make_store_df(
        spark,
        make_stored_payment(1, 0, 0.9),
        make_stored_payment(2, 29, 0.9),
        make_stored_payment(3, 30, 0.1),
    )
    start_ms = int(MIDNIGHT.timestamp()) * 1000
    assert collect_rows(series.last_values(series.time_series(store_df), [])) == [
        (start_ms + 30_000, 1, None, start_ms, 2)
    ]


def test_time_buckets_support_non_divisible_intervals_and_range_filter(spark):
    store_df = make_store_df(
        spark, *(make_stored_payment(second=second) for second in range(-5, 70))
    )
    actual_df = series.count_by_time_buckets(
        store_df,
        "inserted_at",
        [4, 6],
        TimeRange(timestamp_at(60), timedelta(minutes=1)),
    )
    epochs = [int(timestamp_at(second).timestamp()) for second in range(61)]
    expected = Counter(
        (interval, epoch // interval * interval * 1000)
        for epoch in epochs
        for interval in (4, 6)
    )
    assert_same_rows(
        actual_df, [(*bucket, count) for bucket, count in expected.items()]
    )


@pytest.mark.parametrize(("length", "every"), [(60, 10), (25, 10), (4, 10), (0, 5)])
def test_sliding_totals_match_brute_force_window_counts(spark, length, every):
    flagged = [0, 3, 59.5, 300]
    unflagged = [0, 0, 10, 11, 61, 128, 299]
    store_df = make_store_df(
        spark,
        *(make_stored_payment(0, second, 0.9) for second in flagged),
        *(make_stored_payment(0, second, 0.1) for second in unflagged),
    )

    def count_in_window(seconds, window_end):
        return sum(window_end - length <= second <= window_end for second in seconds)

    totals = [
        (
            timestamp_at(end),
            count_in_window(flagged + unflagged, end),
            count_in_window(flagged, end),
        )
        for end in range(0, 400, every)
    ]
    assert_same_rows(
        series.sliding_totals(store_df, timedelta(seconds=length), every),
        [row for row in totals if row[1]],
    )
