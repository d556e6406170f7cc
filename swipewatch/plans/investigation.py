"""Fraud investigation signals that the model's features do not capture."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import patterns
from swipewatch.plans.inputs import read_valid_split

VELOCITY_SPANS = {
    "last_hour": timedelta(hours=1),
    "last_day": timedelta(days=1),
    "last_week": timedelta(weeks=1),
}
AIRLINER_KMH = 900


def card_velocity(
    spark: SparkSession, data_dir: str, spans: Mapping[str, timedelta] = VELOCITY_SPANS
) -> DataFrame:
    """Count same-card payments in the hour, day and week before each test payment. High velocity suggests theft."""
    return patterns.recent_payment_counts(
        read_valid_split(spark, data_dir, "test"), spans
    )


def impossible_travel(
    spark: SparkSession,
    data_dir: str,
    top_speed_kmh: float = AIRLINER_KMH,
    least_km: float = 50,
) -> DataFrame:
    """Find test payments that imply impossible travel since the card's previous payment, indicating a cloned card."""
    return patterns.detect_impossible_travel(
        read_valid_split(spark, data_dir, "test"), top_speed_kmh, least_km
    )


def common_points_of_purchase(
    spark: SparkSession, data_dir: str, look_back: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count the cards used at each merchant shortly before their first fraud, to find possible points of compromise."""
    return patterns.count_exposed_cards_by_merchant(
        read_valid_split(spark, data_dir, "train"), look_back
    )
