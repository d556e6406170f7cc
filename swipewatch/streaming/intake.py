"""Topic ingestion jobs: quarantine invalid messages, deduplicate replays, and audit ingestion volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.times import bucket_start
from swipewatch.operators.features import BATCH_SECONDS
from swipewatch.operators.frames import cached, deduplicate_by_key, union_by_name
from swipewatch.operators.history import ARRIVAL_ORDER
from swipewatch.operators.validation import (
    get_valid_rows,
    validate_messages,
    get_rejected_rows,
    valid_messages,
)
from swipewatch.schemas import MESSAGE_ID, TRANSACTION
from swipewatch.sinks.append_table import AppendTable
from swipewatch.sinks.scored_table import QUARANTINED_MESSAGE, open_quarantine
from swipewatch.sinks.versioned_table import VersionedTable
from swipewatch.sources.replay import replay_table, stream_table
from swipewatch.sources.topic import INTAKE_LIMIT
from swipewatch.streaming.runner import MicroBatch, StreamJob
from swipewatch.workspace import make_run_path

ACCEPTED_MESSAGE = (
    MESSAGE_ID | {"sent_at": "timestamp", "msg_key": "string"} | TRANSACTION
)
AUDITED_BATCH = {
    "batch_start": "timestamp",
    "messages": "bigint",
    "valid_messages": "bigint",
    "invalid_messages": "bigint",
    "payload_bytes": "bigint",
    "over_limit": "boolean",
}


class Quarantine(StreamJob):
    """Writes valid messages to ``table`` as typed rows, and invalid ones to ``quarantine`` with a rejection reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/accepted", ACCEPTED_MESSAGE)
        self.quarantine = open_quarantine(spark, f"{folder}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return validate_messages(stream_df)

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        with cached(batch_df):
            self.table.append(get_valid_rows(batch_df), step.write_id)
            self.quarantine.append(get_rejected_rows(batch_df), step.write_id)


class DeduplicateMessages(StreamJob):
    """Keeps the first valid message per ``trans_num``, and all valid messages where it is null.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch. Instead, Spark's state store holds a
    running message count (``tally``) per key: a key is new if all of its messages are in the current micro-batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = AppendTable(spark, f"{folder}/passed", ACCEPTED_MESSAGE)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = valid_messages(stream_df).select(*ACCEPTED_MESSAGE)
        return union_by_name(
            valid_df,
            valid_df.filter(F.isnotnull("trans_num"))
            .groupBy("trans_num")
            .agg(F.count("*").alias("tally")),
        )

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        is_message = F.isnull("tally")
        has_null_key = F.isnull("trans_num")
        deduplicated_df = deduplicate_by_key(
            batch_df.withColumn(
                "own_group", F.when(has_null_key, F.struct(*MESSAGE_ID))
            ),
            ["trans_num", "own_group"],
            F.min_by,
            F.when(is_message, ARRIVAL_ORDER.position()),
            seen_now=F.count_if(is_message),
            seen_ever=F.max("tally"),
        )
        self.table.append(
            deduplicated_df.filter(
                has_null_key | (F.col("seen_now") == F.col("seen_ever"))
            ),
            step.write_id,
        )


class BatchAudit(StreamJob):
    """Maintains an audit log of message counts and payload size per ``sent_at`` interval."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seconds: int = BATCH_SECONDS,
        intake_limit: int = INTAKE_LIMIT,
    ):
        super().__init__(spark, folder)
        self._seconds = seconds
        self._intake_limit = intake_limit
        self.table = VersionedTable(
            spark, f"{folder}/log", AUDITED_BATCH, ["batch_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            validate_messages(
                stream_df.withColumn("bytes", F.zeroifnull(F.octet_length("msg_value")))
            )
            .groupBy(bucket_start("sent_at", self._seconds).alias("batch_start"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.isnull("reason")).alias("valid_messages"),
                F.count("reason").alias("invalid_messages"),
                F.sum("bytes").alias("payload_bytes"),
                (F.count("*") > self._intake_limit).alias("over_limit"),
            )
        )

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        self.table.upsert(batch_df, step.number)


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the retained messages that cannot be scored, each with its rejection reason."""
    job = Quarantine(spark, output or make_run_path(spark, "quarantine"))
    job.run(stream_table(spark, data_dir, "topic_messages"))
    return job.quarantine.read().select(*QUARANTINED_MESSAGE)


def stream_drop_replays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the retained transactions, deduplicated because the publisher resends lines and replays files."""
    job = DeduplicateMessages(spark, output or make_run_path(spark, "drop-replays"))
    job.run(replay_table(spark, data_dir, "topic_messages", job.folder))
    return job.table.read().select(
        *MESSAGE_ID, "sent_at", "trans_num", "trans_date_trans_time", "cc_num", "amt"
    )


def stream_batch_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return total, valid and invalid message counts per 10-second interval, flagging those over the intake limit."""
    job = BatchAudit(spark, output or make_run_path(spark, "batch-audit"))
    job.run(replay_table(spark, data_dir, "topic_messages", job.folder))
    return job.table.read()
