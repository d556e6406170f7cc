import math
import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from swipewatch.operators.features import with_row_features
from swipewatch.operators.history import CardHistory
from swipewatch.operators.pieces import PIECE_ROWS_SETTING
from swipewatch.operators.validation import valid_transactions
from swipewatch.plans.features import IncrementalCardHistory, feature_matrix
from swipewatch.schemas import RAW_TRANSACTION, ROW_FEATURES
from swipewatch.sources.tables import read_splits
from tests.compare import assert_same_rows
from tests.made_up import timestamp_at, make_df, make_transaction

PAYMENT_SCHEMA = {
    "idx": "bigint",
    "trans_date_trans_time": "timestamp",
    "cc_num": "string",
    "amt": "double",
}
HISTORY_COLUMNS = ("idx", "tx_count_user", "amt_mean_user")


def collect_row_features(spark, *overrides):
    df = make_df(
        spark, RAW_TRANSACTION, [make_transaction(**fields) for fields in overrides]
    )
    return with_row_features(valid_transactions(df)).select(*ROW_FEATURES).collect()


def make_random_payments(
    first_idx=0, count=150, cards=("busy", "busy", "a", "b", None, "")
):
    """Generate payments with many tied timestamps and runs of missing amounts."""
    rng = random.Random(first_idx)
    return [
        {
            "idx": idx,
            "trans_date_trans_time": timestamp_at(rng.randrange(12)),
            "cc_num": rng.choice(cards),
            "amt": rng.choice([rng.uniform(-5, 500), None, None, math.nan, math.inf]),
        }
        for idx in range(first_idx, first_idx + count)
    ]


def brute_force_history_features(*periods):
    """Compute the expected history features per payment and final state per card in plain Python."""
    amounts_by_card, features = defaultdict(list), []
    for period in periods:
        for row in sorted(
            period, key=lambda row: (row["trans_date_trans_time"], row["idx"])
        ):
            history = amounts_by_card[row["cc_num"]]
            history.append(
                row["amt"]
                if row["amt"] is not None and math.isfinite(row["amt"])
                else None
            )
            valid_amounts = [amount for amount in history[-10:] if amount is not None]
            features.append(
                (
                    row["idx"],
                    len(history) - 1,
                    fmean(valid_amounts) if valid_amounts else None,
                )
            )
    return features, [
        (card, len(history), history[-10:]) for card, history in amounts_by_card.items()
    ]


def test_row_features_for_sunday_noon_transaction(spark):
    (row,) = collect_row_features(spark, {})
    distance = 12.107
    assert row == pytest.approx(
        (52, 12, 6, 0, 1, distance, math.log(21), math.log(1001), math.log1p(distance)),
        1e-4,
    )


def test_is_night_starts_at_22_and_ends_at_6(spark):
    times = ["05:59:59", "06:00:00", "21:59:59", "22:00:00"]
    rows = collect_row_features(
        spark, *({"trans_date_trans_time": f"2024-06-21 {time}"} for time in times)
    )
    assert [row.is_night for row in rows] == [1, 0, 0, 1]


def test_day_of_week_starts_on_monday_in_utc(spark):
    timestamps = ["2024-06-21 23:59:59", "2024-06-22 00:00:00", "2024-06-24 00:00:00"]
    rows = collect_row_features(
        spark, *({"trans_date_trans_time": timestamp} for timestamp in timestamps)
    )
    assert [(row.day_of_week, row.is_weekend) for row in rows] == [
        (4, 0),
        (5, 1),
        (0, 0),
    ]


def test_age_uses_365_day_years_and_floors_negative_values(spark):
    rows = collect_row_features(
        spark, {"dob": "2023-06-24"}, {"dob": "2023-06-25"}, {"dob": "2024-06-24"}
    )
    assert [row.age for row in rows] == [1, 0, -1]


def test_invalid_input_nulls_only_dependent_features(spark):
    rows = collect_row_features(
        spark,
        {"amt": -1.0},
        {"amt": math.inf},
        {"city_pop": -3},
        {"merch_lat": math.nan},
    )
    assert [[name for name in ROW_FEATURES if row[name] is None] for row in rows] == [
        ["log_amt"],
        ["log_amt"],
        ["log_city_pop"],
        ["distance_user_to_merch", "log_distance"],
    ]


@pytest.mark.parametrize("piece_rows", [1, 4, 15, 10**9])
def test_card_history_is_independent_of_chunk_size(spark, configure, piece_rows):
    configure(PIECE_ROWS_SETTING, piece_rows)
    payments = make_random_payments()
    expected_features, expected_states = brute_force_history_features(payments)
    history = CardHistory(make_df(spark, PAYMENT_SCHEMA, payments))
    assert_same_rows(history.features().select(*HISTORY_COLUMNS), expected_features)
    assert_same_rows(
        history.states().select("cc_num", "tx_count", "last_amounts"), expected_states
    )
    time_aggs = [F.min("trans_date_trans_time"), F.max("trans_date_trans_time")]
    time_ranges_df = (
        make_df(spark, PAYMENT_SCHEMA, payments).groupBy("cc_num").agg(*time_aggs)
    )
    assert_same_rows(
        history.states().select("cc_num", "first_at", "last_at"), time_ranges_df
    )


def test_incremental_load_resumes_from_saved_state_and_is_idempotent(
    spark, configure, tmp_path
):
    configure(PIECE_ROWS_SETTING, 8)
    periods = [
        make_random_payments(0, 60),
        make_random_payments(100, 40, ["busy", "new"]),
        make_random_payments(200, 9),
    ]
    history = IncrementalCardHistory(spark, str(tmp_path))
    for period in 0, 1, 1, 2, 0:
        history.load(make_df(spark, PAYMENT_SCHEMA, periods[period]), period)

    expected_features, expected_states = brute_force_history_features(*periods)
    assert_same_rows(
        history.features.read().select(*HISTORY_COLUMNS), expected_features
    )
    assert_same_rows(
        history.states.read().select("cc_num", "tx_count", "last_amounts"),
        expected_states,
    )
    with pytest.raises(ValueError, match="Period 3 must be loaded before period 4"):
        history.load(make_df(spark, PAYMENT_SCHEMA, []), 4)


def test_each_row_is_either_in_feature_matrix_or_rejected(spark, odd_data, tmp_path):
    matrix_df = feature_matrix(spark, odd_data, output=str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/set_aside")
    for split, split_df in read_splits(spark, odd_data).items():
        valid_ids, rejected_ids = (
            df.filter(F.col("data_split") == split).select("idx")
            for df in (matrix_df, rejected_df)
        )
        assert_same_rows(valid_ids.union(rejected_ids), split_df.select("idx"))
    assert {row.reason for row in rejected_df.collect()} == {
        "bad_time",
        "bad_dob",
        "bad_label",
    }
