"""DuckDB reference queries for ``dashboard``."""

from swipewatch.sources.tables_sql import STORE

AMOUNT_RANGE = """CASE WHEN amt < 10 THEN '0-10' WHEN amt < 50 THEN '10-50' WHEN amt < 100 THEN '50-100'
                       WHEN amt < 250 THEN '100-250' WHEN amt < 500 THEN '250-1k' ELSE '1k+' END"""
FLAGGED_AMOUNT_RANGE = """CASE WHEN amt < 100 THEN '0-100' WHEN amt < 250 THEN '100-250' WHEN amt < 500 THEN '250-500'
                               WHEN amt < 750 THEN '500-750' WHEN amt < 1000 THEN '750-1k' ELSE '1k+' END"""
STEP_START = "floor(epoch(inserted_at) / 30)::BIGINT * 30000"

_IN_RANGE = "inserted_at BETWEEN TIMESTAMP '2025-04-07 23:00:00' AND TIMESTAMP '2025-04-08 02:00:00'"
_RECENT = f"(FROM ({STORE}) WHERE {_IN_RANGE})"
_ALERTS = f"(FROM {_RECENT} WHERE fraud_prediction = 1)"
_HISTOGRAM_COLUMNS = "count(*) AS transactions, row_number() OVER (ORDER BY min(amt) NULLS LAST)::INTEGER AS bar_no"

TOTAL_TRANSACTIONS = f"SELECT TIMESTAMP '2025-04-08 02:00:00' AS t, count(*) AS transactions FROM {_RECENT}"

DETECTED_FRAUDS = f"SELECT count(*) AS frauds FROM {_ALERTS}"

ALL_TIME_COUNTS = f"SELECT count(*) AS transactions, count(*) FILTER (fraud_prediction = 1) AS frauds FROM ({STORE})"

AMOUNT_HISTOGRAM = f"SELECT {AMOUNT_RANGE} AS log_range, {_HISTOGRAM_COLUMNS} FROM {_RECENT} GROUP BY 1"

FLAGGED_AMOUNT_HISTOGRAM = f"SELECT {FLAGGED_AMOUNT_RANGE} AS log_range, {_HISTOGRAM_COLUMNS} FROM {_ALERTS} GROUP BY 1"

TRANSACTIONS_OVER_TIME = f"SELECT {STEP_START} AS t, count(*) AS transactions FROM {_RECENT} GROUP BY t ORDER BY t"

FLAGGED_OVER_TIME = (
    f"SELECT {STEP_START} AS t, count(*) AS frauds FROM {_ALERTS} GROUP BY t ORDER BY t"
)

REFRESH_DASHBOARD = f"""
SELECT 'total' AS panel, 'all' AS bucket, transactions FROM ({TOTAL_TRANSACTIONS})
UNION ALL SELECT 'detected', 'all', frauds FROM ({DETECTED_FRAUDS})
UNION ALL SELECT 'over_time', t::VARCHAR, transactions FROM ({TRANSACTIONS_OVER_TIME})
UNION ALL SELECT 'flagged_over_time', t::VARCHAR, frauds FROM ({FLAGGED_OVER_TIME})
UNION ALL SELECT 'amounts', log_range, transactions FROM ({AMOUNT_HISTOGRAM})
UNION ALL SELECT 'flagged_amounts', log_range, transactions FROM ({FLAGGED_AMOUNT_HISTOGRAM})
"""

FLAGGED_PER_HOUR = f"""
SELECT date_trunc('hour', trans_date_trans_time) AS hour_start, count(*) AS frauds
FROM ({STORE}) WHERE fraud_prediction = 1 GROUP BY 1 ORDER BY 1
"""

FLAGGED_MAP_POINTS = f"SELECT * EXCLUDE (inserted_at), inserted_at FROM {_ALERTS}"

FLAGGED_HEAT_MAP = f"""
SELECT floor(2 * lat)::INTEGER AS cell_lat, floor(2 * lon)::INTEGER AS cell_lon,
       sum(fraud_prediction)::BIGINT AS frauds, count(*) AS transactions, avg(fraud_prediction) AS flagged_share
FROM {_RECENT} WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY 1, 2 HAVING frauds > 0
"""

ALERT_LIST = f"""
SELECT inserted_at, trans_date_trans_time AS "timestamp", trans_num, first_name, last_name, state,
       amt AS amount, fraud_probability
FROM {_ALERTS} ORDER BY inserted_at
"""

ALERTS_BY_CARD = f"""
SELECT alerted.*, card_transactions, usual_amount
FROM (
    SELECT cc_num, count(*) AS alerts, coalesce(sum(amt) FILTER (isfinite(amt)), 0) AS alert_amount,
           max(fraud_probability) AS max_probability,
           min(trans_date_trans_time) AS first_time, max(trans_date_trans_time) AS last_time
    FROM {_ALERTS} GROUP BY 1
) alerted
JOIN (
    SELECT cc_num, count(*) AS card_transactions,
           avg(amt) FILTER (isfinite(amt) AND fraud_prediction = 0) AS usual_amount
    FROM ({STORE}) GROUP BY 1
) usual ON alerted.cc_num IS NOT DISTINCT FROM usual.cc_num
"""

LATEST_SERIES_VALUES = f"""
SELECT category, max(t) AS last_t, last(transactions ORDER BY t) AS last_transactions,
       last(frauds ORDER BY t) AS last_frauds, max(t) FILTER (frauds IS NOT NULL) AS last_flagged_t,
       last(frauds ORDER BY t) FILTER (frauds IS NOT NULL) AS last_not_null_frauds
FROM (
    SELECT category, {STEP_START} AS t, count(*) AS transactions, nullif(sum(fraud_prediction), 0)::BIGINT AS frauds
    FROM {_RECENT} GROUP BY 1, 2
)
GROUP BY 1
"""

SLIDING_RANGE_TOTALS = f"""
SELECT refresh_at, count(*) AS transactions, sum(fraud_prediction)::BIGINT AS frauds
FROM (
    SELECT inserted_at, fraud_prediction,
           time_bucket(INTERVAL 10 SECOND, inserted_at) + to_seconds(10 * unnest(range(1082))) AS refresh_at
    FROM ({STORE})
)
WHERE inserted_at BETWEEN refresh_at - INTERVAL 3 HOUR AND refresh_at
GROUP BY 1
"""

COUNT_OVER_TIME = """
SELECT step_seconds, floor(epoch(ts) / step_seconds)::BIGINT * step_seconds * 1000 AS t, count(*) AS row_count
FROM (SELECT ts, unnest([30, 3600, 86400]) AS step_seconds FROM events WHERE ts IS NOT NULL)
GROUP BY 1, 2
"""

DASHBOARD_FROM_DATABASE = f"""
WITH scored_transactions AS (SELECT * REPLACE (if(isfinite(amt), amt, NULL) AS amt) FROM main.scored_transactions)
{REFRESH_DASHBOARD}
"""
