"""DuckDB SQL equivalents of the ``impact`` plans."""

from swipewatch.model.scoring_sql import scored
from swipewatch.operators.features_sql import PAYMENT_ORDER, TEST_FEATURES

CHEAPEST_THRESHOLD = f"""
SELECT review_cost, threshold, flagged, missed_amount, review_cost * flagged + missed_amount AS total_cost
FROM (
    SELECT unnest([1, 5, 25, 100])::DOUBLE AS review_cost, fraud_probability AS threshold,
           count(is_fraud) OVER (ORDER BY fraud_probability DESC) AS flagged,
           coalesce(sum(amt) FILTER (is_fraud = 1 AND isfinite(amt) AND amt > 0) OVER below, 0) AS missed_amount
    FROM (
        SELECT fraud_probability, is_fraud, amt FROM ({scored(TEST_FEATURES)}) WHERE is_fraud IN (0, 1)
        UNION ALL
        SELECT DISTINCT 'infinity'::DOUBLE, NULL, NULL FROM ({TEST_FEATURES}) WHERE is_fraud IN (0, 1)
    )
    WINDOW below AS (ORDER BY fraud_probability RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
QUALIFY row_number() OVER (PARTITION BY review_cost ORDER BY total_cost, threshold DESC) = 1
"""

FRAUD_BURST_DETECTION = f"""
WITH pauses AS (
    SELECT *, trans_date_trans_time - lag(trans_date_trans_time) OVER card > INTERVAL 2 DAY AS follows_pause
    FROM ({scored(TEST_FEATURES)}) WHERE is_fraud = 1
    WINDOW card AS (PARTITION BY cc_num ORDER BY {PAYMENT_ORDER})
),
bursts AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY cc_num ORDER BY {PAYMENT_ORDER}) AS burst FROM pauses
),
noticed AS (
    SELECT *, sum(fraud_prediction) OVER (PARTITION BY cc_num, burst ORDER BY {PAYMENT_ORDER}) AS alerts FROM bursts
)
SELECT cc_num, min(trans_date_trans_time) AS started_at, max(trans_date_trans_time) AS ended_at, count(*) AS frauds,
       coalesce(sum(amt) FILTER (isfinite(amt)), 0) AS amount,
       min(trans_date_trans_time) FILTER (alerts > 0) AS first_alert_at,
       count(*) FILTER (alerts = 0) AS frauds_before_alert,
       coalesce(sum(amt) FILTER (isfinite(amt) AND alerts = 0), 0) AS amount_before_alert
FROM noticed GROUP BY cc_num, burst
"""
