"""Equivalent DuckDB SQL for ``deadline``, run against the static tables."""

from swipewatch.operators.parsing_sql import VALID_MESSAGES
from swipewatch.sources.tables_sql import STORE

STREAM_SCORING_DEADLINE = f"""
SELECT partition_id, msg_offset, trans_num, sent_at
FROM ({VALID_MESSAGES}) message
WHERE trans_num IS NOT NULL AND NOT EXISTS (
    FROM ({STORE}) payment
    WHERE payment.trans_num = message.trans_num
      AND inserted_at BETWEEN date_trunc('second', sent_at) AND sent_at + INTERVAL 60 SECOND
)
"""
