"""Rule-based fraud detection over each card's payment history. Inputs must be validated payments.

Payments with a null card number are treated as one card. Results are exact, and hot card keys are split across tasks.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.columns import explode_records
from swipewatch.functions.geo import great_circle_km, is_valid_position
from swipewatch.functions.numbers import ratio
from swipewatch.functions.times import HOUR_SECONDS, micros_between, timedelta_to_micros
from swipewatch.operators.features import PLACE_OF_PAYMENT
from swipewatch.operators.history import TABLE_ORDER
from swipewatch.operators.lookup import look_up
from swipewatch.operators.pieces import compute_range_chunks
from swipewatch.operators.running import RunningAggregate, with_running_aggregates
from swipewatch.workspace import materialize

_CARD_KEY = ["cc_num"]
_PAID_AT = "trans_date_trans_time"


def recent_payment_counts(
    payments: DataFrame, windows: Mapping[str, timedelta]
) -> DataFrame:
    """Return each ``idx`` with one column per named lookback window, counting the card's earlier payments in it.

    Each payment adds 1 to a running sum when it occurs and subtracts 1 when it expires from the window, so the
    cost is independent of the number of payments per window.
    """
    paid_at_micros = F.unix_micros(_PAID_AT)
    payment_event = {"at": paid_at_micros, "is_payment": F.lit(1)} | dict.fromkeys(
        windows, F.lit(1)
    )
    expiry_events = (
        {"at": paid_at_micros + timedelta_to_micros(duration), "is_payment": F.lit(0)}
        | {name: F.lit(-(name == window_name)) for name in windows}
        for window_name, duration in windows.items()
    )
    deltas = payments.select(
        *_CARD_KEY, "idx", explode_records([payment_event, *expiry_events])
    )
    order = ["at", "is_payment", "idx"]
    running_sums = {name: RunningAggregate(F.sum, name, "before") for name in windows}
    running_counts = with_running_aggregates(
        deltas,
        _CARD_KEY,
        order,
        compute_range_chunks(deltas, _CARD_KEY, order, ["idx"]).number,
        **running_sums,
    )
    return running_counts.filter("is_payment = 1").select(
        "idx", *(F.zeroifnull(name).alias(name) for name in windows)
    )


def detect_impossible_travel(
    payments: DataFrame, max_speed_kmh: float, min_distance_km: float
) -> DataFrame:
    """Return payments at least ``min_distance_km`` from the card's last location that imply a speed above ``max_speed_kmh``."""
    order = TABLE_ORDER.columns
    geolocated = payments.filter(is_valid_position(PLACE_OF_PAYMENT)).select(
        *_CARD_KEY, *order, *PLACE_OF_PAYMENT
    )
    chunk_number = compute_range_chunks(
        geolocated, _CARD_KEY, order, TABLE_ORDER.row_id
    ).number
    previous = RunningAggregate(F.max, F.struct(*order, *PLACE_OF_PAYMENT), "before")
    trips = with_running_aggregates(
        geolocated, _CARD_KEY, order, chunk_number, previous=previous
    ).select(
        *_CARD_KEY,
        "idx",
        F.col("previous.idx").alias("previous_idx"),
        (F.unix_seconds(_PAID_AT) - F.unix_seconds(f"previous.{_PAID_AT}")).alias(
            "seconds"
        ),
        great_circle_km(
            ("previous.merch_lat", "previous.merch_long"), PLACE_OF_PAYMENT
        ).alias("distance_km"),
    )
    max_travel_km = max_speed_kmh * F.col("seconds") / HOUR_SECONDS
    return trips.filter(
        (F.col("distance_km") >= min_distance_km)
        & (F.col("distance_km") > max_travel_km)
    )


def count_exposed_cards_by_merchant(
    payments: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count, per ``merchant``, the ``cards`` with a legitimate payment and the ``exposed_cards`` that made one within
    ``lookback`` before their first fraud. ``lift`` is the merchant's exposure rate divided by the overall rate.
    """
    first_frauds = (
        payments.filter(F.col("is_fraud") == 1)
        .groupBy(*_CARD_KEY)
        .agg(F.min(_PAID_AT).alias("first_fraud_at"))
    )
    legitimate_payments = payments.filter(F.col("is_fraud") == 0).select(
        *_CARD_KEY, "idx", "merchant", _PAID_AT
    )
    is_exposed = micros_between(_PAID_AT, "first_fraud_at").between(
        1, timedelta_to_micros(lookback)
    )
    by_merchant_card = look_up(
        legitimate_payments, first_frauds, _CARD_KEY, ["idx"], "left"
    ).groupBy("merchant", *_CARD_KEY)
    merchant_counts = materialize(
        by_merchant_card.agg(F.bool_or(is_exposed).alias("is_exposed"))
        .groupBy("merchant")
        .agg(
            F.count("*").alias("cards"), F.count_if("is_exposed").alias("exposed_cards")
        )
    )
    baseline_rate = merchant_counts.agg(
        ratio(F.sum("exposed_cards"), F.sum("cards"))
    ).first()[0]
    return merchant_counts.withColumn(
        "lift", ratio("exposed_cards", baseline_rate * F.col("cards"))
    )
