"""DuckDB SQL for the model features, using a single window partition per card."""

from swipewatch.operators.parsing_sql import (
    VALID_MESSAGES,
    VALID_TEST_ROWS,
    VALID_TRAINING_ROWS,
    finite_or_null,
)

ARRIVAL_ORDER = "sent_at, partition_id, msg_offset"
PAYMENT_ORDER = "trans_date_trans_time, idx"


def build_features_query(
    valid_query: str, order_by: str = PAYMENT_ORDER, card: str = "cc_num"
) -> str:
    """Build SQL adding all features to ``valid_query``, with history partitioned by ``card`` and sorted by ``order_by``."""
    lat, lon, merch_lat, merch_lon = (
        f"radians({finite_or_null(name)})"
        for name in ("lat", "lon", "merch_lat", "merch_long")
    )
    lat_term = f"sin(({merch_lat} - {lat}) / 2) ** 2"
    lon_term = f"sin(({merch_lon} - {lon}) / 2) ** 2"
    haversine = f"{lat_term} + cos({lat}) * cos({merch_lat}) * {lon_term}"
    return f"""
    SELECT * EXCLUDE (haversine),
           floor(date_diff('day', dob, trans_date_trans_time::DATE) / 365)::BIGINT AS age,
           hour(trans_date_trans_time) AS "hour",
           (isodow(trans_date_trans_time) - 1)::INTEGER AS day_of_week,
           (hour(trans_date_trans_time) NOT BETWEEN 6 AND 21)::INTEGER AS is_night,
           (isodow(trans_date_trans_time) >= 6)::INTEGER AS is_weekend,
           2 * 6371 * asin(sqrt(CASE WHEN haversine > 1 THEN 1 WHEN haversine < 0 THEN 0 ELSE haversine END))
               AS distance_user_to_merch,
           CASE WHEN isfinite(amt) AND amt > -1 THEN ln(1 + amt) END AS log_amt,
           CASE WHEN city_pop > -1 THEN ln(1 + city_pop::DOUBLE) END AS log_city_pop,
           ln(1 + distance_user_to_merch) AS log_distance,
           cc_num AS user_id,
           row_number() OVER history - 1 AS tx_count_user,
           avg({finite_or_null("amt")}) OVER (history ROWS 9 PRECEDING) AS amt_mean_user
    FROM (SELECT *, {haversine} AS haversine FROM ({valid_query}))
    WINDOW history AS (PARTITION BY {card} ORDER BY {order_by})
    """


TRAINING_FEATURES = build_features_query(VALID_TRAINING_ROWS)
TEST_FEATURES = build_features_query(VALID_TEST_ROWS)
LABELLED_FEATURES = f"""
SELECT 'train' AS data_split, * FROM ({TRAINING_FEATURES}) WHERE is_fraud IN (0, 1)
UNION ALL
SELECT 'test', * FROM ({TEST_FEATURES}) WHERE is_fraud IN (0, 1)
"""
TOPIC_FEATURES = build_features_query(
    VALID_MESSAGES, f"{PAYMENT_ORDER}, {ARRIVAL_ORDER}"
)
BATCH_FEATURES = build_features_query(
    VALID_MESSAGES,
    f"{PAYMENT_ORDER}, {ARRIVAL_ORDER}",
    "cc_num, floor(epoch(sent_at) / 10)",
)
