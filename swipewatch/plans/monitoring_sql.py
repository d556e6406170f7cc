"""DuckDB SQL equivalents of the ``monitoring`` plans."""

from swipewatch.model.scoring_sql import scored
from swipewatch.operators.features_sql import (
    BATCH_FEATURES,
    TOPIC_FEATURES,
    TRAINING_FEATURES,
)
from swipewatch.operators.metrics_sql import CONFUSION_COUNTS, PRECISION_AND_RECALL
from swipewatch.operators.parsing_sql import VALID_MESSAGES
from swipewatch.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from swipewatch.sources.tables_sql import STORE

TOPIC_PARTITION_HEALTH = f"""
SELECT partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
       count(*) - count(lateness) AS invalid_messages, count(*) FILTER (lateness > 0) AS late_messages,
       coalesce(max(lateness), 0) AS max_late_seconds
FROM (
    SELECT partition_id, msg_offset, msg_offset - lag(msg_offset) OVER so_far - 1 AS skipped,
           date_diff('second', trans_date_trans_time, max(trans_date_trans_time) OVER so_far) AS lateness
    FROM topic_messages LEFT JOIN ({VALID_MESSAGES}) USING (partition_id, msg_offset)
    WINDOW so_far AS (PARTITION BY partition_id ORDER BY msg_offset)
)
GROUP BY 1
"""

_SENT = f"(SELECT trans_num, count(*) AS sent, min(sent_at) AS sent_at FROM ({VALID_MESSAGES}) GROUP BY 1)"
_STORED = f"(SELECT trans_num, count(*) AS kept, min(inserted_at) AS inserted_at FROM ({STORE}) GROUP BY 1)"

RECONCILE_TOPIC_WITH_SCORES = f"""
SELECT trans_num, coalesce(sent, 0) AS messages, coalesce(kept, 0) AS stored_rows,
       CASE WHEN sent IS NULL THEN 'expired'
            WHEN kept IS NULL AND sent_at <= (SELECT max(inserted_at) FROM ({STORE})) THEN 'lost'
            WHEN kept IS NULL THEN 'pending'
            WHEN kept > sent THEN 'doubled'
            ELSE 'ok' END AS status
FROM {_SENT} FULL JOIN {_STORED} USING (trans_num)
WHERE trans_num IS NOT NULL
"""

SCORING_LATENCY = f"""
SELECT bucket_start, n AS transactions, latencies[(n * 50 + 99) // 100] AS p50_ms,
       latencies[(n * 95 + 99) // 100] AS p95_ms, latencies[(n * 99 + 99) // 100] AS p99_ms, latencies[n] AS max_ms
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTE, sent_at) AS bucket_start, count(*) AS n,
           list_sort(list(floor((epoch_us(inserted_at) - epoch_us(sent_at)) / 1000)::BIGINT)) AS latencies
    FROM {_SENT} JOIN {_STORED} USING (trans_num) GROUP BY 1
)
"""

PRODUCTION_ACCURACY = f"""
SELECT date_trunc('hour', inserted_at) AS hour_start, count(*) - count(is_fraud) AS unlabelled,
       {CONFUSION_COUNTS}, {PRECISION_AND_RECALL}
FROM (
    FROM ({STORE}) WHERE trans_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY inserted_at, fraud_probability DESC) = 1
)
LEFT JOIN (SELECT trans_num, max(is_fraud) AS is_fraud FROM ({VALID_MESSAGES}) WHERE is_fraud IN (0, 1) GROUP BY 1)
USING (trans_num)
GROUP BY 1
"""

TRAIN_SERVE_SKEW = f"""
SELECT partition_id, msg_offset,
       served.tx_count_user AS batch_tx_count, whole.tx_count_user AS full_tx_count,
       served.amt_mean_user AS batch_amt_mean, whole.amt_mean_user AS full_amt_mean,
       served.fraud_probability AS batch_probability, whole.fraud_probability AS full_probability,
       served.fraud_prediction <> whole.fraud_prediction AS flipped
FROM ({scored(BATCH_FEATURES)}) served JOIN ({scored(TOPIC_FEATURES)}) whole USING (partition_id, msg_offset)
"""

UNSEEN_CATEGORIES = f"""
WITH accepted AS MATERIALIZED ({VALID_MESSAGES})
SELECT feature, category_value, count(*) AS messages, count(*) / (SELECT count(*) FROM accepted) AS message_share,
       min(sent_at) AS first_sent_at
FROM (FROM accepted UNPIVOT (category_value FOR feature IN (gender, category, state, job)))
ANTI JOIN (FROM model_inputs WHERE model_name = 'live') USING (feature, category_value)
GROUP BY 1, 2
"""

_NUMERIC_DRIFT_QUERIES = [
    f"""SELECT month_key, '{name}' AS feature, count(*) AS messages, count(*) - count({name}) AS null_values,
               (avg({name}) - (SELECT avg({name}) FROM trained))
                   / (SELECT if(count(DISTINCT {name}) > 1, stddev_pop({name}), 1) FROM trained) AS drift
        FROM served GROUP BY 1"""
    for name in NUMERIC_FEATURES
]
_CATEGORICAL_DRIFT_QUERIES = [
    f"""SELECT month_key, '{name}', sum(n)::BIGINT, sum(if({name} IS NULL, n, 0))::BIGINT,
               if(EXISTS (FROM trained), sum(abs(shift)) / 2, NULL)
        FROM (
            SELECT month_key, {name}, sum(n) AS n, sum(share) AS shift
            FROM (
                SELECT month_key, {name}, 1 AS n, 1 / count(*) OVER (PARTITION BY month_key) AS share FROM served
                UNION ALL
                SELECT month_key, {name}, 0, -1 / (SELECT count(*) FROM trained)
                FROM trained, (SELECT DISTINCT month_key FROM served)
            )
            GROUP BY 1, 2
        )
        GROUP BY 1"""
    for name in CATEGORICAL_FEATURES
]
FEATURE_DRIFT = f"""
WITH trained AS MATERIALIZED (FROM ({TRAINING_FEATURES}) WHERE is_fraud IN (0, 1)),
served AS MATERIALIZED (SELECT *, strftime(trans_date_trans_time, '%Y%m')::INTEGER AS month_key FROM ({BATCH_FEATURES}))
{" UNION ALL ".join(_NUMERIC_DRIFT_QUERIES + _CATEGORICAL_DRIFT_QUERIES)}
"""
