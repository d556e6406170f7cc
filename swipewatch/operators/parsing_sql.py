"""DuckDB SQL for parsing and validation, implemented independently of the Spark code so the two can be cross-checked."""

from swipewatch.schemas import RAW_TRANSACTION
from swipewatch.sources.tables_sql import TOPIC

PAID_AT = r"""CASE WHEN regexp_full_match(trans_date_trans_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    AND trans_date_trans_time >= '0001'
                   THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END"""
BORN_ON = r"""CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob >= '0001'
                   THEN try_strptime(dob, '%Y-%m-%d')::DATE END"""


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parsed(payload_query: str) -> str:
    """Build SQL that adds the parsed CSV fields of ``payload`` to each row of ``payload_query``."""

    def parse_field(position: int, sql_type: str) -> str:
        text = f"""nullif(trim(parts[{position}], '"'), '')"""
        if sql_type == "string":
            return text
        if sql_type == "double":
            return finite_or_null(f"try_cast({text} AS DOUBLE)")
        return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS {sql_type}) END"

    fields = (
        f"{parse_field(i, sql_type)} AS {name}"
        for i, (name, sql_type) in enumerate(RAW_TRANSACTION.items(), 1)
    )
    return f"""
    SELECT * EXCLUDE (parts), {", ".join(fields)}
    FROM (SELECT *, regexp_extract_all(',' || payload, ',("[^"]*"|[^,]*)', 1) AS parts FROM ({payload_query}))
    """


def valid(raw_query: str) -> str:
    """Build SQL that selects the valid rows of ``raw_query``, with the transaction time and birth date parsed."""
    return f"""
    SELECT * FROM (SELECT * REPLACE ({PAID_AT} AS trans_date_trans_time, {BORN_ON} AS dob) FROM ({raw_query}))
    WHERE idx IS NOT NULL AND trans_date_trans_time IS NOT NULL AND dob IS NOT NULL
    """


PARSED_MESSAGES = parsed(TOPIC)
VALID_MESSAGES = valid(PARSED_MESSAGES)
VALID_TRAINING_ROWS = valid("FROM train_transactions")
VALID_TEST_ROWS = valid("FROM test_transactions")
