"""DuckDB SQL equivalents of the ``ingest`` plans."""

from swipewatch.operators.parsing_sql import BORN_ON, PAID_AT, PARSED_MESSAGES
from swipewatch.sources.tables_sql import PUBLISHED_LINES

PUBLISH_TRANSACTION_FILES = f"""
SELECT file_name, 'key-' || message_no AS msg_key, payload AS msg_value FROM ({PUBLISHED_LINES})
"""

PARSE_MESSAGE_PAYLOADS = (
    f"SELECT * EXCLUDE (payload, is_fraud) FROM ({PARSED_MESSAGES})"
)

_FAILURES = f"""
count(*) AS total_rows,
count(*) - count({PAID_AT}) AS bad_time,
count(*) - count({BORN_ON}) AS bad_dob,
count(*) - count(*) FILTER (is_fraud IN (0, 1)) AS bad_label,
count(*) FILTER ({BORN_ON} > ({PAID_AT})::DATE) AS born_later,
count(*) - count(cc_num) AS no_card,
count(*) - count(*) FILTER (isfinite(amt) AND amt > -1) AS bad_amount,
count(*) - count(*) FILTER (city_pop > -1) AS bad_population,
count(*) - count(*) FILTER (isfinite(lat) AND isfinite(lon) AND isfinite(merch_lat) AND isfinite(merch_long))
    AS no_position,
count(*) - count(gender || category || state || job) AS no_category,
count(trans_num) - count(DISTINCT trans_num) AS repeated
"""

VALIDATE_TRAINING_FILES = f"""
SELECT data_split, check_name, failed_rows, total_rows
FROM (
    SELECT 'train' AS data_split, {_FAILURES} FROM train_transactions
    UNION ALL
    SELECT 'test', {_FAILURES} FROM test_transactions
) UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (data_split, total_rows))))
"""
