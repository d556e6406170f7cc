"""Build keyed messages (``file_name``, ``message_no``, ``msg_key``, ``msg_value``) from text lines or transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.columns import ColumnOrName, alias_columns
from swipewatch.functions.numbers import floor_div
from swipewatch.operators.parsing import with_payload
from swipewatch.operators.pieces import compute_range_chunks
from swipewatch.operators.running import with_row_index

KEY_PREFIX = "key-"

_LINES_PER_CHUNK = 10_000


def messages_from_lines(lines: DataFrame) -> DataFrame:
    """Wrap each non-header line, unchanged, in a message numbered from 0 within its file.

    A shuffle is needed only when ``line_no`` has gaps and the lines must be reindexed.
    """
    if _has_gaps(lines):
        indexed_df = with_row_index(
            lines,
            ["file_name"],
            ["line_no"],
            floor_div("line_no", _LINES_PER_CHUNK),
            "position",
        )
    else:
        indexed_df = lines.withColumn("position", F.col("line_no") - 1)
    return _build_keyed_messages(
        indexed_df.filter(F.col("position") > 0),
        "file_name",
        F.col("position") - 1,
        "line_text",
    )


def messages_from_transactions(transactions: DataFrame) -> DataFrame:
    """Serialize each raw transaction, valid or not, as a CSV message numbered by its ``idx``."""
    return _build_keyed_messages(
        with_payload(transactions), F.lit(None).cast("string"), F.col("idx"), "payload"
    )


def with_send_order(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Add a zero-based ``send_no``, ordered by file and message number, and a key-based ``partition_id``."""
    df = messages.withColumns(
        {"_topic": F.lit(0), "_file": F.coalesce("file_name", F.lit(""))}
    )
    order_cols = ["_file", "message_no"]
    indexed_df = with_row_index(
        df,
        ["_topic"],
        order_cols,
        compute_range_chunks(df, ["_topic"], order_cols, order_cols).number,
        "send_no",
    )
    return indexed_df.drop("_topic", "_file").withColumn(
        "partition_id", F.pmod("message_no", F.lit(num_partitions))
    )


def with_offsets(messages: DataFrame) -> DataFrame:
    """Add ``msg_offset``, the zero-based index of each message within its partition, in send order."""
    return with_row_index(
        messages,
        ["partition_id"],
        ["send_no"],
        floor_div("send_no", _LINES_PER_CHUNK),
        "msg_offset",
    )


def message_number(key: ColumnOrName = "msg_key") -> Column:
    """Extract the message number from a key, or return null if it cannot be parsed."""
    return F.substr(key, F.lit(len(KEY_PREFIX) + 1)).cast("string").try_cast("bigint")


def _has_gaps(lines: DataFrame) -> bool:
    is_contiguous = (F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))
    files = lines.groupBy("file_name").agg(is_contiguous.alias("counts_from_one"))
    return not files.filter(~F.col("counts_from_one")).isEmpty()


def _build_keyed_messages(
    df: DataFrame, file_name: ColumnOrName, message_no: Column, value: ColumnOrName
) -> DataFrame:
    key = F.concat(F.lit(KEY_PREFIX), message_no)
    return df.select(
        *alias_columns(
            {
                "file_name": file_name,
                "message_no": message_no,
                "msg_key": key,
                "msg_value": value,
            }
        )
    )
