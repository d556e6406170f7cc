import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from swipewatch.functions import numbers, times
from swipewatch.functions.columns import count_below
from swipewatch.functions.geo import great_circle_km
from swipewatch.functions.scores import is_labelled, prediction
from tests.compare import collect_column
from tests.made_up import make_df, utc


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to inputs of a given SQL type and collects the results."""

    def evaluate(column_fn, sql_type, inputs):
        df = make_df(spark, {"x": sql_type}, [{"x": value} for value in inputs])
        return collect_column(df.select(column_fn("x").alias("y")), "y")

    return evaluate


def test_finite_nulls_nan_and_infinity(apply):
    inputs = [-1.5, 1e308, math.nan, math.inf, -math.inf, None]
    assert apply(numbers.finite, "double", inputs) == [
        -1.5,
        1e308,
        None,
        None,
        None,
        None,
    ]


def test_parse_double_accepts_only_decimal_notation(apply):
    assert apply(numbers.parse_double, "string", ["2.5", "-.5", "1e3", "7"]) == [
        2.5,
        -0.5,
        1000,
        7,
    ]
    assert set(
        apply(
            numbers.parse_double,
            "string",
            ["1d", "2F", "0x1p3", "1,5", "n/a", "", None],
        )
    ) == {None}


def test_floor_div_rounds_down_and_is_exact_at_bigint_limits(apply):
    inputs = [0, 2999, 3000, -1, -3000, -3001, 2**63 - 1, -(2**63)]
    assert apply(lambda x: numbers.floor_div(x, 3000), "bigint", inputs) == [
        value // 3000 for value in inputs
    ]


def test_parse_time_uses_utc_even_in_session_dst_gap(apply):
    inputs = ["2024-03-10 02:30:00", "2024-02-29 23:59:59", "1582-10-10 00:00:00"]
    assert apply(times.parse_time, "string", inputs) == [utc(text) for text in inputs]


def test_parse_time_returns_null_for_invalid_or_malformed_input(apply):
    out_of_range = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2024-1-01 10:00:00",
        "2024-01-01T10:00:00",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00\n",
        "",
    ]
    assert set(apply(times.parse_time, "string", out_of_range + malformed)) == {None}


def test_parse_date_returns_null_for_invalid_or_malformed_input(apply):
    inputs = [
        "1968-03-19",
        "1968-02-30",
        "1968-3-19",
        "1968-03-19 00:00:00",
        "19.03.1968",
    ]
    assert apply(times.parse_date, "string", inputs) == [
        date(1968, 3, 19),
        None,
        None,
        None,
        None,
    ]


def test_time_buckets_and_date_parts_handle_pre_epoch_timestamps(apply):
    timestamps = [utc("1969-12-31 23:59:59.5"), utc("2025-01-01 00:00:30")]
    assert apply(lambda x: times.bucket_millis(x, 30), "timestamp", timestamps) == [
        -30_000,
        1_735_689_630_000,
    ]
    assert apply(times.month_key, "timestamp", timestamps) == [196912, 202501]
    assert apply(times.utc_hour, "timestamp", timestamps) == [23, 0]


def test_timestamp_ntz_is_interpreted_as_utc(apply):
    inputs = ["2024-03-10 02:30:00.000001", "1969-12-31 23:59:59.999999"]
    assert apply(
        times.wall_clock_as_utc, "timestamp_ntz", map(datetime.fromisoformat, inputs)
    ) == list(map(utc, inputs))


def test_great_circle_km_handles_identical_antipodal_and_invalid_points(apply):
    def distance(coords):
        return great_circle_km(
            (F.get(coords, 0), F.get(coords, 1)), (F.get(coords, 2), F.get(coords, 3))
        )

    valid_coords = [[12.5, 7, 12.5, 7], [30.1, 10.3, -30.1, -169.7], [0, 0, 0, 1]]
    assert apply(distance, "array<double>", valid_coords) == pytest.approx(
        [0, 20015.087, 111.195], abs=1e-3
    )
    assert set(
        apply(
            distance,
            "array<double>",
            [[None, 0, 0, 0], [0, math.nan, 0, 0], [0, 0, 0, math.inf]],
        )
    ) == {None}


def test_prediction_threshold_is_inclusive(apply):
    assert apply(prediction, "double", [math.nextafter(0.3, 0), 0.3, 1.0]) == [0, 1, 1]


def test_is_labelled_returns_false_for_null_label(spark):
    df = make_df(
        spark, {"is_fraud": "int"}, [{"is_fraud": label} for label in (0, 1, -1, None)]
    )
    assert collect_column(df.select(is_labelled().alias("y")), "y") == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("ascending", [[], [5], [1, 3, 3, 8], [1, 2, 3, 4, 5, 6, 7]])
def test_count_below_counts_strictly_smaller_elements(apply, ascending):
    array = F.lit(ascending).cast("array<int>")
    counts = apply(
        lambda x: count_below(array, len(ascending), F.col(x)), "int", range(10)
    )
    assert counts == [
        sum(element < value for element in ascending) for value in range(10)
    ]
