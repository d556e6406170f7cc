"""Parse and serialize CSV transactions. A malformed field becomes null and never drops a row or fails a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.columns import built_once
from swipewatch.functions.numbers import finite, parse_double
from swipewatch.schemas import RAW_TRANSACTION, ddl

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV parser fails the task on a line with more than 20,480 fields. Extra fields are ignored
# anyway, so lines long enough to hit that limit are truncated to the declared fields before parsing.
_SAFE_LINE_BYTES = 20_000
_DECLARED_FIELDS = f'^(?:(?:"[^"]*+")*+[^,]*+,?){{{len(RAW_TRANSACTION)}}}'


def parse_payloads(df: DataFrame) -> DataFrame:
    """Parse the CSV line in ``payload`` and add its fields as columns. Empty, missing and malformed fields are null."""
    return (
        df.select("*", _parse_csv_fields())
        .withColumns(_cast_numeric_fields())
        .withColumns(_nullify_non_finite())
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Cast ``msg_key`` to a string and decode ``msg_value`` into ``payload`` and its parsed fields."""
    string_cols = {
        "msg_key": F.col("msg_key").cast("string"),
        "payload": F.col("msg_value").cast("string"),
    }
    return parse_payloads(messages.withColumns(string_cols).drop("msg_value"))


def with_payload(transactions: DataFrame) -> DataFrame:
    """Serialize the raw fields into a CSV ``payload`` column that ``parse_payloads`` can read back."""
    line = F.to_csv(F.struct(*RAW_TRANSACTION), _DIALECT)
    return transactions.withColumns(_nullify_non_finite()).withColumn("payload", line)


@built_once
def _parse_csv_fields() -> Column:
    line = F.col("payload")
    safe_line = F.when(F.octet_length(line) < _SAFE_LINE_BYTES, line).otherwise(
        F.regexp_extract(line, _DECLARED_FIELDS, 0)
    )
    # Use a generator so each line is parsed once; a projection would be inlined into every filter.
    return F.inline(
        F.array(
            F.from_csv(
                safe_line, ddl(dict.fromkeys(RAW_TRANSACTION, "string")), _DIALECT
            )
        )
    )


@built_once
def _cast_numeric_fields() -> dict[str, Column]:
    return {
        name: (
            parse_double(name)
            if sql_type == "double"
            else F.col(name).try_cast(sql_type)
        )
        for name, sql_type in RAW_TRANSACTION.items()
        if sql_type != "string"
    }


@built_once
def _nullify_non_finite() -> dict[str, Column]:
    return {
        name: finite(name)
        for name, sql_type in RAW_TRANSACTION.items()
        if sql_type == "double"
    }
