"""Model feature definitions shared by training, batch scoring and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.columns import built_once
from swipewatch.functions.geo import great_circle_km
from swipewatch.functions.numbers import finite
from swipewatch.functions.scores import is_labelled
from swipewatch.functions.times import bucket_start, utc_date, utc_hour
from swipewatch.operators.history import (
    MESSAGE_ORDER,
    TABLE_ORDER,
    CardHistory,
    Ordering,
)
from swipewatch.schemas import FEATURES

HOME = ("lat", "lon")
PLACE_OF_PAYMENT = ("merch_lat", "merch_long")

# Calendar conventions that saved models were trained with. Weekdays are numbered from Monday = 0.
DAYS_PER_YEAR = 365
NIGHT_STARTS, NIGHT_ENDS = 22, 6
SATURDAY = 5

# At scoring time, card history is limited to the messages sent in the same batch interval.
BATCH_SECONDS = 10


def with_row_features(payments: DataFrame) -> DataFrame:
    """Add row-level features. An invalid input nulls only the features that depend on it."""
    return payments.withColumns(_base_feature_columns()).withColumns(
        _derived_feature_columns()
    )


def with_features(
    payments: DataFrame, ordering: Ordering = TABLE_ORDER, scope: Sequence[str] = ()
) -> DataFrame:
    """Add all features to valid payments. See ``CardHistory`` for ``ordering`` and ``scope``."""
    return with_row_features(CardHistory(payments, ordering, scope).features())


def with_batch_features(
    messages: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Add all features to valid messages, resetting card history every batch interval to match the scorer."""
    batched_df = messages.withColumn("_batch", bucket_start("sent_at", batch_seconds))
    return with_features(batched_df, MESSAGE_ORDER, ["_batch"]).drop("_batch")


def labelled_features(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``idx``, features and label for labelled payments. Unlabelled ones still contribute to card history."""
    return (
        with_features(payments)
        .filter(is_labelled())
        .select("idx", *FEATURES, "is_fraud", *extra_cols)
    )


@built_once
def _base_feature_columns() -> dict[str, Column]:
    payment_date = utc_date("trans_date_trans_time")
    return {
        "age": F.floor(F.datediff(payment_date, "dob") / DAYS_PER_YEAR),
        "hour": utc_hour("trans_date_trans_time"),
        "day_of_week": F.weekday(payment_date),
        "distance_user_to_merch": great_circle_km(HOME, PLACE_OF_PAYMENT),
    }


@built_once
def _derived_feature_columns() -> dict[str, Column]:
    return {
        "is_night": (
            (F.col("hour") < NIGHT_ENDS) | (F.col("hour") >= NIGHT_STARTS)
        ).cast("int"),
        "is_weekend": (F.col("day_of_week") >= SATURDAY).cast("int"),
        "log_amt": F.log1p(finite("amt")),
        "log_city_pop": F.log1p("city_pop"),
        "log_distance": F.log1p("distance_user_to_merch"),
    }
