"""Equivalent DuckDB SQL for ``intake``, run against the static tables."""

from swipewatch.operators.features_sql import ARRIVAL_ORDER
from swipewatch.operators.parsing_sql import (
    BORN_ON,
    PAID_AT,
    PARSED_MESSAGES,
    VALID_MESSAGES,
)
from swipewatch.sources.tables_sql import TOPIC

QUARANTINE_BAD_MESSAGES = f"""
SELECT partition_id, msg_offset, payload,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_payload'
            WHEN idx IS NULL THEN 'bad_idx'
            WHEN {PAID_AT} IS NULL THEN 'bad_time'
            WHEN {BORN_ON} IS NULL THEN 'bad_dob' END AS reason
FROM ({PARSED_MESSAGES}) WHERE reason IS NOT NULL
"""

STREAM_DROP_REPLAYS = f"""
SELECT partition_id, msg_offset, sent_at, trans_num, trans_date_trans_time, cc_num, amt
FROM ({VALID_MESSAGES})
QUALIFY trans_num IS NULL OR row_number() OVER (PARTITION BY trans_num ORDER BY {ARRIVAL_ORDER}) = 1
"""

STREAM_BATCH_AUDIT = f"""
SELECT time_bucket(INTERVAL 10 SECOND, sent_at) AS batch_start, count(*) AS messages,
       count(*) - count(reason) AS valid_messages, count(reason) AS invalid_messages,
       coalesce(sum(strlen(topic.payload)), 0)::BIGINT AS payload_bytes, count(*) > 3000 AS over_limit
FROM ({TOPIC}) topic LEFT JOIN ({QUARANTINE_BAD_MESSAGES}) USING (partition_id, msg_offset)
GROUP BY 1
"""
