"""DuckDB SQL that reproduces the results of ``application`` from the static tables."""

from swipewatch.model.scoring_sql import scored
from swipewatch.operators.features_sql import PAYMENT_ORDER, build_features_query
from swipewatch.operators.parsing_sql import parsed, valid
from swipewatch.sources.tables_sql import PUBLISHED_LINES

_FILE_FEATURES = build_features_query(
    valid(parsed(PUBLISHED_LINES)),
    f"{PAYMENT_ORDER}, message_no",
    "file_name, message_no // 3000, cc_num",
)
FILES_TO_ALERTS = f"""
SELECT file_name, 'key-' || message_no AS msg_key, trans_date_trans_time, trans_num, first_name, last_name, state,
       amt AS amount, fraud_probability
FROM ({scored(_FILE_FEATURES)}) WHERE fraud_prediction = 1
"""

_SENT = f"""
SELECT *, message_no % 3 AS partition_id,
       row_number() OVER (PARTITION BY message_no % 3 ORDER BY file_name, message_no) - 1 AS msg_offset
FROM ({PUBLISHED_LINES})
"""
REPLAY_FILES_IN_ORDER = f"""
SELECT file_name, 'key-' || message_no AS msg_key, partition_id, msg_offset, tx_count_user, amt_mean_user,
       fraud_probability
FROM ({_SENT})
LEFT JOIN ({scored(build_features_query(valid(parsed(PUBLISHED_LINES)), "file_name, message_no"))}) USING (file_name, message_no)
"""
