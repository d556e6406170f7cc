"""DuckDB SQL equivalents of the ``storage`` plans."""

from swipewatch.model.scoring_sql import scored
from swipewatch.operators.features_sql import (
    ARRIVAL_ORDER,
    BATCH_FEATURES,
    TOPIC_FEATURES,
)
from swipewatch.operators.parsing_sql import finite_or_null
from swipewatch.sources.tables_sql import STORE

WRITE_MONTHLY_SCORED_TABLE = f"""
SELECT strftime(trans_date_trans_time, '%Y%m')::INTEGER AS month_key, count(*) AS transactions,
       sum(fraud_prediction)::BIGINT AS frauds,
       min(trans_date_trans_time) AS first_time, max(trans_date_trans_time) AS last_time,
       coalesce(sum({finite_or_null("amt")}), 0) AS amount_sum
FROM ({STORE}) GROUP BY 1
"""

APPEND_SCORES_TO_DATABASE = f"""
SELECT idx, trans_date_trans_time, cc_num, merchant, {finite_or_null("amt")} AS amt, zip, dob,
       fraud_probability, fraud_prediction, inserted_at
FROM ({STORE})
"""

REMOVE_RETRIED_SCORES = f"""
SELECT trans_date_trans_time, idx, inserted_at, fraud_probability, count(*) OVER payment AS copies
FROM ({STORE})
WINDOW payment AS (PARTITION BY trans_date_trans_time, idx)
QUALIFY row_number() OVER (payment ORDER BY inserted_at, fraud_probability DESC) = 1
"""

CATCH_UP_SCORED_TABLE = f"""
SELECT trans_num, trans_date_trans_time, 'stored' AS origin, fraud_probability, fraud_prediction FROM ({STORE})
UNION ALL
SELECT trans_num, trans_date_trans_time, 'added', fraud_probability, fraud_prediction
FROM ({scored(BATCH_FEATURES)}) ANTI JOIN scored_transactions USING (trans_num)
WHERE trans_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY {ARRIVAL_ORDER}) = 1
"""

RESCORE_AND_UPSERT = f"""
SELECT trans_num,
       CASE WHEN new_probability IS NULL THEN 'kept' WHEN old_probability IS NULL THEN 'inserted' ELSE 'updated' END
           AS change_kind,
       old_probability, coalesce(new_probability, old_probability) AS fraud_probability,
       (fraud_probability >= 0.3)::INTEGER AS fraud_prediction
FROM (
    SELECT trans_num, last(fraud_probability ORDER BY inserted_at, fraud_probability) AS old_probability
    FROM ({STORE}) GROUP BY 1
)
FULL JOIN (
    SELECT trans_num, last(fraud_probability ORDER BY {ARRIVAL_ORDER}) AS new_probability
    FROM ({scored(TOPIC_FEATURES, "candidate")}) GROUP BY 1
) USING (trans_num)
WHERE trans_num IS NOT NULL
"""
