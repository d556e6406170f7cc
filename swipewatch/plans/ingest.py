"""Payment ingestion: publish exports, load them into a table and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.operators.frames import union_splits
from swipewatch.operators.messages import (
    message_number,
    messages_from_lines,
    messages_from_transactions,
)
from swipewatch.operators.parsing import parse_messages
from swipewatch.operators.validation import (
    get_valid_rows,
    validate_transactions,
    count_quality_failures,
    get_rejected_rows,
)
from swipewatch.schemas import MESSAGE_ID, PAYMENT, TRANSACTION
from swipewatch.sinks.results import write_result
from swipewatch.sources.csv_files import read_transactions
from swipewatch.sources.tables import read_splits, read_table
from swipewatch.sources.topic import BULK_MESSAGES_PER_FILE, FolderTopic
from swipewatch.workspace import make_run_path


def publish_transaction_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each non-header export line as a keyed message and return the topic's contents."""
    messages = messages_from_lines(read_table(spark, data_dir, "export_lines"))
    return _publish(messages, "export_lines", output).select(
        "file_name", "msg_key", "msg_value"
    )


def encode_transaction_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the test table as keyed CSV messages for replay through the scorer."""
    messages = messages_from_transactions(
        read_table(spark, data_dir, "test_transactions")
    )
    published_df = _publish(messages, "test_transactions", output)
    return published_df.select(message_number().alias("idx"), "msg_key", "msg_value")


def parse_message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every retained message into columns, including malformed messages, and drop the label."""
    parsed_df = parse_messages(read_table(spark, data_dir, "topic_messages"))
    return parsed_df.select(*MESSAGE_ID, "sent_at", "msg_key", *PAYMENT)


def load_csv_folder(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Load CSV exports into the typed table ``transactions``; invalid lines go to ``quarantine``."""
    validated_df = validate_transactions(read_transactions(spark, csv_folder))
    write_result(
        get_rejected_rows(validated_df).select("file_name", "payload", "reason"),
        f"{output}/quarantine",
    )
    return write_result(
        get_valid_rows(validated_df).select("file_name", *TRANSACTION),
        f"{output}/transactions",
    )


def validate_training_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a pre-training data quality report counting the rows in each split that would break or distort features."""
    output = output or make_run_path(spark, "validation")
    reports = {
        split: count_quality_failures(df)
        for split, df in read_splits(spark, data_dir).items()
    }
    return write_result(union_splits(reports), f"{output}/report")


def _publish(messages: DataFrame, publication: str, output: str | None) -> DataFrame:
    """Publish to a folder topic and read it back with the key and value cast to strings."""
    spark = messages.sparkSession
    topic = FolderTopic(output or make_run_path(spark, "topic"), BULK_MESSAGES_PER_FILE)
    topic.publish(messages, publication)
    return topic.read(spark).withColumns(
        {name: F.col(name).cast("string") for name in ("msg_key", "msg_value")}
    )
