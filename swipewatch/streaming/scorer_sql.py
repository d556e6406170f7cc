"""Equivalent DuckDB SQL for ``scorer``, run against the static tables."""

from swipewatch.model.scoring_sql import scored
from swipewatch.operators.features_sql import BATCH_FEATURES

SCORE_TRANSACTION_STREAM = f"SELECT * EXCLUDE (sent_at, msg_key, payload, is_fraud) FROM ({scored(BATCH_FEATURES)})"

STREAM_FLAGGED_PER_HOUR = f"""
SELECT date_trunc('hour', trans_date_trans_time) AS hour_start, count(*) AS transactions,
       sum(fraud_prediction)::BIGINT AS frauds, coalesce(sum(amt) FILTER (fraud_prediction = 1), 0) AS flagged_amount
FROM ({SCORE_TRANSACTION_STREAM}) GROUP BY 1
"""
