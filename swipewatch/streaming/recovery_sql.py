"""Equivalent DuckDB SQL for ``recovery``, whose result must match an uninterrupted run."""

from swipewatch.streaming.scorer_sql import SCORE_TRANSACTION_STREAM

RESUME_SCORING_AFTER_STOP = f"""
SELECT partition_id, msg_offset, if(idx IS NULL, 'quarantined', 'scored') AS outcome,
       tx_count_user, fraud_probability, fraud_prediction
FROM topic_messages LEFT JOIN ({SCORE_TRANSACTION_STREAM}) USING (partition_id, msg_offset)
"""
