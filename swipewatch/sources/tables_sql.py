"""DuckDB SQL for the tables in a data directory, with all times as naive UTC timestamps."""

STORE = """
SELECT * REPLACE (make_timestamp(epoch_us(trans_date_trans_time)) AS trans_date_trans_time,
                  make_timestamp(epoch_us(inserted_at)) AS inserted_at),
       (fraud_probability >= 0.3)::INTEGER AS fraud_prediction
FROM scored_transactions
"""

TOPIC = """
SELECT partition_id, msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at,
       decode(msg_key) AS msg_key, decode(msg_value) AS payload
FROM topic_messages
"""

PUBLISHED_LINES = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 2 AS message_no, line_text AS payload
FROM export_lines
QUALIFY message_no >= 0
"""
