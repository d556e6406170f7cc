"""DuckDB SQL equivalents of the ``investigation`` plans."""

from swipewatch.operators.features_sql import PAYMENT_ORDER
from swipewatch.operators.parsing_sql import VALID_TEST_ROWS, VALID_TRAINING_ROWS

CARD_VELOCITY = f"""
WITH payments AS (SELECT cc_num, idx, epoch(trans_date_trans_time) AS paid FROM ({VALID_TEST_ROWS}))
SELECT own.idx,
       count(*) FILTER (own.paid - earlier.paid < 3600) AS last_hour,
       count(*) FILTER (own.paid - earlier.paid < 24 * 3600) AS last_day,
       count(*) FILTER (own.paid - earlier.paid < 7 * 24 * 3600) AS last_week
FROM payments own LEFT JOIN payments earlier
    ON own.cc_num IS NOT DISTINCT FROM earlier.cc_num AND (earlier.paid, earlier.idx) < (own.paid, own.idx)
GROUP BY own.idx
"""

IMPOSSIBLE_TRAVEL = f"""
WITH steps AS (
    SELECT cc_num, idx, lag(idx) OVER card AS previous_idx,
           date_diff('second', lag(trans_date_trans_time) OVER card, trans_date_trans_time) AS "seconds",
           sin(radians(merch_lat - lag(merch_lat) OVER card) / 2) ** 2
               + cos(radians(merch_lat)) * cos(radians(lag(merch_lat) OVER card))
               * sin(radians(merch_long - lag(merch_long) OVER card) / 2) ** 2 AS haversine
    FROM ({VALID_TEST_ROWS}) WHERE isfinite(merch_lat) AND isfinite(merch_long)
    WINDOW card AS (PARTITION BY cc_num ORDER BY {PAYMENT_ORDER})
)
SELECT * EXCLUDE (haversine), 2 * 6371 * asin(sqrt(least(1, greatest(0, haversine)))) AS distance_km
FROM steps WHERE distance_km >= 50 AND distance_km > 900 * "seconds" / 3600
"""

COMMON_POINTS_OF_PURCHASE = f"""
WITH payments AS (
    SELECT *, min(trans_date_trans_time) FILTER (is_fraud = 1) OVER (PARTITION BY cc_num) - trans_date_trans_time AS gap
    FROM ({VALID_TRAINING_ROWS})
),
shops AS (
    SELECT merchant, count(DISTINCT [cc_num]) AS cards,
           count(DISTINCT [cc_num]) FILTER (gap > INTERVAL 0 DAY AND gap <= INTERVAL 30 DAY) AS exposed_cards
    FROM payments WHERE is_fraud = 0 GROUP BY merchant
)
SELECT *, coalesce(exposed_cards / cards * sum(cards) OVER () / nullif(sum(exposed_cards) OVER (), 0), 0) AS lift
FROM shops
"""
