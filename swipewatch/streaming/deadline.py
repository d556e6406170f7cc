"""Monitor the topic and the scored transaction store, and report messages that miss the scoring deadline.

A stream-stream join would match every duplicate of a transaction with every stored copy, and would never evict
its last rows from state once the streams end. Instead, stored rows are aggregated to two timestamps per
transaction and deadline period before being joined to the messages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.columns import ColumnOrName, explode_records
from swipewatch.functions.numbers import floor_div
from swipewatch.functions.times import bucket_start, micros_between
from swipewatch.operators.frames import cached, union_by_name
from swipewatch.operators.lookup import look_up
from swipewatch.operators.validation import valid_messages
from swipewatch.schemas import MESSAGE_ID
from swipewatch.sinks.append_table import AppendTable
from swipewatch.sources.replay import replay_table
from swipewatch.streaming.holdback import (
    EARLIEST,
    GRACE_MICROS,
    Backlog,
    Holdback,
    PartitionProgress,
    StepNotes,
    Stretch,
    together,
)
from swipewatch.streaming.runner import IDLE_SECONDS, MicroBatch, StreamJob
from swipewatch.threads import run_concurrently
from swipewatch.workspace import make_run_path

DEADLINE_SECONDS = 60
OVERDUE_MESSAGE = MESSAGE_ID | {"trans_num": "string", "sent_at": "timestamp"}

_STORED = {"trans_num": "string", "inserted_at": "timestamp"}


def union_sent_and_stored(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Build the input stream for ``ScoringDeadline``. Each row has either ``sent_at`` or ``inserted_at``."""
    events_df = union_by_name(
        valid_messages(messages).select(*OVERDUE_MESSAGE),
        store.select("trans_num", "inserted_at"),
    )
    return events_df.filter(F.isnotnull("trans_num"))


class ScoringDeadline(StreamJob):
    """Appends overdue messages to ``table``. The store and each partition must be time-ordered; any may run ahead."""

    holds_rows_back = True

    def __init__(
        self, spark: SparkSession, folder: str, seconds: int = DEADLINE_SECONDS
    ):
        super().__init__(spark, folder)
        self._seconds = seconds
        self.idle_seconds = seconds + IDLE_SECONDS
        self.table = AppendTable(spark, f"{folder}/overdue", OVERDUE_MESSAGE)
        self._topic = PartitionProgress(spark, f"{folder}/progress")
        self._undecided = Holdback(spark, f"{folder}/undecided", OVERDUE_MESSAGE)
        self._stored = Backlog(spark, f"{folder}/stored", _STORED, "inserted_at")
        self._clock = StepNotes(
            spark, f"{folder}/clock", store_time=EARLIEST, needed_from=EARLIEST
        )

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        """Check messages against the stored rows in their time range once the store watermark passes their deadline."""
        state = self._clock.before(step)
        deadline_micros = self._seconds * 10**6
        self._stored.forget(before=state["needed_from"] - GRACE_MICROS)
        with cached(batch_df):
            sent, topic_watermark = self._topic.advance(
                batch_df.filter(F.isnotnull("sent_at")), step
            )
            stored = Stretch.of(
                batch_df.filter(F.isnotnull("inserted_at")).select(*_STORED),
                "inserted_at",
            )
            store_watermark = max(
                state["store_time"], stored.last if stored else EARLIEST
            )
            self._stored.add(stored, step)
            self._clock.save(
                step,
                store_time=store_watermark,
                needed_from=min(topic_watermark, store_watermark - deadline_micros),
            )

            if due := self._undecided.release(
                sent, store_watermark - deadline_micros, step
            ):
                time_range = due.first - 10**6, due.last + deadline_micros
                candidates = together(
                    stored and stored.between(*time_range),
                    self._stored.read(*time_range, step),
                )
                self.table.append(
                    (
                        self._unmatched(due.rows, candidates.rows)
                        if candidates
                        else due.rows
                    ),
                    step.write_id,
                )

    def _unmatched(self, messages: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return messages not stored in time. A deadline window spans the end of one period and the start of the next."""
        period = self._period("inserted_at")
        join_keys = ["trans_num", "period"]
        null_col = F.lit(None)
        period_records = [
            {"period": period, "in_own": "inserted_at", "in_next": null_col},
            {"period": period - 1, "in_own": null_col, "in_next": "inserted_at"},
        ]
        insert_bounds_df = (
            stored_df.select("trans_num", explode_records(period_records))
            .groupBy(*join_keys)
            .agg(
                F.max("in_own").alias("last_own"), F.min("in_next").alias("first_next")
            )
        )
        sent_df = messages.select(
            *OVERDUE_MESSAGE, self._period("sent_at").alias("period")
        )
        is_on_time = (
            F.col("last_own") >= bucket_start("sent_at", 1)
        ) | self._is_by_deadline("first_next")
        joined_df = look_up(
            sent_df, insert_bounds_df, join_keys, list(MESSAGE_ID), "left"
        )
        return joined_df.filter(~is_on_time.eqNullSafe(True)).select(*OVERDUE_MESSAGE)

    def _period(self, time_col: ColumnOrName) -> Column:
        return floor_div(F.unix_seconds(time_col), self._seconds)

    def _is_by_deadline(self, time_col: ColumnOrName) -> Column:
        return micros_between("sent_at", time_col) <= self._seconds * 10**6


def stream_scoring_deadline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the retained messages that were not stored within a minute of being sent."""
    job = ScoringDeadline(spark, output or make_run_path(spark, "deadline"))
    topic_df, store_df = run_concurrently(
        spark,
        lambda: replay_table(spark, data_dir, "topic_messages", job.folder),
        lambda: replay_table(
            spark, data_dir, "scored_transactions", job.folder, only=["trans_num"]
        ),
    )
    job.run(union_sent_and_stored(topic_df, store_df))
    return job.table.read().select(*OVERDUE_MESSAGE)
