"""DuckDB SQL that reproduces the results of ``cards`` from the static tables."""

from swipewatch.model.scoring_sql import scored
from swipewatch.operators.features_sql import (
    ARRIVAL_ORDER,
    TOPIC_FEATURES,
    build_features_query,
)
from swipewatch.operators.parsing_sql import VALID_MESSAGES

SCORE_STREAM_CARRIED_HISTORY = f"""
SELECT partition_id, msg_offset, tx_count_user, amt_mean_user, fraud_probability, fraud_prediction
FROM ({scored(build_features_query(VALID_MESSAGES, ARRIVAL_ORDER))})
"""

STREAM_CARD_STATE = f"""
WITH gaps AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY cc_num ORDER BY {ARRIVAL_ORDER}) + INTERVAL 1 HOUR AS restarts,
           max(sent_at) OVER () AS newest
    FROM ({VALID_MESSAGES})
),
since_restart AS (
    FROM gaps
    QUALIFY count(*) FILTER (restarts) OVER (PARTITION BY cc_num ORDER BY {ARRIVAL_ORDER})
          = count(*) FILTER (restarts) OVER (PARTITION BY cc_num)
)
SELECT cc_num, max(sent_at) AS last_sent_at, count(*) AS tx_count,
       list(amt ORDER BY {ARRIVAL_ORDER})[greatest(count(*) - 9, 1):] AS last_amounts, list_avg(last_amounts) AS amt_mean
FROM since_restart GROUP BY 1 HAVING last_sent_at >= max(newest) - INTERVAL 1 HOUR
"""

STREAM_EVENT_TIME_HISTORY = f"""
SELECT partition_id, msg_offset, user_id, tx_count_user, amt_mean_user FROM ({TOPIC_FEATURES})
"""
