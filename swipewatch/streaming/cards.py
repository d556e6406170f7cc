"""Stateful streaming jobs that persist card history across micro-batches.

State is stored in tables rather than in ``applyInPandasWithState``, which would send all messages for a
high-volume card to a single task. The tables are bucketed and sorted by card. Each micro-batch reads only
the buckets containing its cards and upserts only the states that changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipewatch.filesystem import FileSystem
from swipewatch.functions.numbers import floor_div
from swipewatch.functions.times import micros_between, timedelta_to_micros, month_key
from swipewatch.model.saved import LIVE_MODEL
from swipewatch.model.scoring import Scorer, load_scorer
from swipewatch.operators.features import with_row_features
from swipewatch.operators.frames import (
    cached,
    create_empty_df,
    deduplicate_by_key,
    union_by_name,
)
from swipewatch.operators.history import (
    ARRIVAL_ORDER,
    CARD_STATE,
    HISTORY_INPUTS,
    MESSAGE_ORDER,
    CardHistory,
    merge_states,
)
from swipewatch.operators.lookup import build_pushdown_filter, look_up
from swipewatch.operators.validation import (
    get_valid_rows,
    validate_messages,
    get_rejected_rows,
    valid_messages,
)
from swipewatch.schemas import (
    HISTORY_FEATURES,
    MESSAGE_ID,
    PUBLISHED_MESSAGE,
    SCORE,
    omit_columns,
)
from swipewatch.sinks.scored_table import ScoredTable, ScoreStore, open_quarantine
from swipewatch.sinks.versioned_table import VersionedTable
from swipewatch.sources.replay import replay_table
from swipewatch.sources.topic import as_published
from swipewatch.streaming.holdback import EARLIEST, ArrivalOrder, StepNotes
from swipewatch.streaming.runner import MicroBatch, StreamJob
from swipewatch.threads import run_concurrently
from swipewatch.workspace import materialize, make_run_path

CARD_EXPIRY = timedelta(hours=1)

# The bucket count is fixed on a job's first run and reused after restarts.
BUCKETS_SETTING = "spark.swipewatch.cardBuckets"
DEFAULT_BUCKETS = 16

_HISTORY_ROW = HISTORY_INPUTS | HISTORY_FEATURES | {"amounts_before": "array<double>"}
_UNDATED_STATE = omit_columns(CARD_STATE, "first_at", "last_at")
# Larger than any month key, so a bucket and a month can be encoded in one integer.
_MONTH_KEYS = 1_000_000


class _CardJob(StreamJob):
    """Base class for jobs whose state is partitioned by ``bucket``, a hash of the card number."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        configured_buckets = spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        num_buckets = int(
            FileSystem(spark, folder).keep_text(
                f"{folder}/_card_buckets", configured_buckets
            )
        )
        self.bucket = F.pmod(F.xxhash64("cc_num"), F.lit(num_buckets))


class ScoreWithCarriedHistory(_CardJob):
    """Scores each message using its card's full prior history, ordered by send time."""

    holds_rows_back = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: Scorer,
        table: ScoreStore | None = None,
    ):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._arrivals = ArrivalOrder(spark, folder, PUBLISHED_MESSAGE)
        self.table = table or ScoredTable(spark, f"{folder}/scored")
        self.quarantine = open_quarantine(spark, f"{folder}/quarantine")
        self.states = VersionedTable(
            spark, f"{folder}/card_states", CARD_STATE, ["cc_num"], self.bucket
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return as_published(stream_df)

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        with cached(batch_df):
            if released := self._arrivals.release(batch_df, step):
                self._score(released.rows, step)

    def _score(self, messages: DataFrame, step: MicroBatch) -> None:
        with cached(validate_messages(messages)) as validated_df:
            valid_df = get_valid_rows(validated_df)
            prior_states_df = materialize(
                self.states.read_keys(valid_df, before=step.number)
            )
            history = CardHistory(valid_df, ARRIVAL_ORDER, earlier=prior_states_df)
            run_concurrently(
                self.spark,
                lambda: self.table.append(
                    self._scorer.score(with_row_features(history.features())),
                    step.write_id,
                ),
                lambda: self.quarantine.append(
                    get_rejected_rows(validated_df), step.write_id
                ),
                lambda: self.states.upsert(history.states(), step.number),
            )


class ActiveCards(_CardJob):
    """Maintains per-card state and evicts cards that have been inactive for longer than ``expiry``.

    Expiry uses message timestamps, not wall-clock time. Inactive cards are evicted once per ``expiry`` interval
    and when the stream ends or goes idle; other micro-batches read only the state of their own cards.
    """

    holds_rows_back = True

    def __init__(
        self, spark: SparkSession, folder: str, expiry: timedelta = CARD_EXPIRY
    ):
        super().__init__(spark, folder)
        self._expiry = timedelta_to_micros(expiry)
        self._arrivals = ArrivalOrder(spark, folder, HISTORY_INPUTS)
        self._clock = StepNotes(spark, f"{folder}/clock", now=EARLIEST)
        self.table = VersionedTable(
            spark, f"{folder}/card_states", CARD_STATE, ["cc_num"], self.bucket
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_messages(stream_df).select(*HISTORY_INPUTS)

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        with cached(batch_df):
            released = self._arrivals.release(batch_df, step)
            previous_watermark = self._clock.before(step)["now"]
            watermark = (
                max(previous_watermark, released.last)
                if released
                else previous_watermark
            )
            self._clock.save(step, now=watermark)
            updates_df = (
                self._advanced(released.rows, step)
                if released
                else create_empty_df(self.spark, CARD_STATE)
            )
            is_expired = F.unix_micros("last_at") < watermark - self._expiry
            if (
                step.closing
                or watermark // self._expiry > previous_watermark // self._expiry
            ):
                expired_df = self.table.read(before=step.number).where(is_expired)
                updates_df = deduplicate_by_key(
                    union_by_name(updates_df, expired_df),
                    ["cc_num"],
                    F.max_by,
                    F.col("last_at"),
                )
            self.table.upsert(updates_df, step.number, remove_if=is_expired)

    def _advanced(self, messages: DataFrame, step: MicroBatch) -> DataFrame:
        """Return the updated state of each card in ``messages``."""
        # A gap longer than the expiry cannot fit within one span, so state resets only occur between spans.
        windowed_df = messages.withColumn(
            "span", floor_div(F.unix_micros("sent_at"), self._expiry)
        )
        new_states_df = CardHistory(windowed_df, ARRIVAL_ORDER, ["span"]).states()
        # Stored states have a null span, so they sort before the new ones.
        span_states_df = union_by_name(
            new_states_df, self.table.read_keys(messages, before=step.number)
        )
        return merge_states(self._since_restart(span_states_df), ["cc_num"], "span")

    def _since_restart(self, span_states_df: DataFrame) -> DataFrame:
        card_window = Window.partitionBy("cc_num")
        is_new_session = (
            micros_between(
                F.lag("last_at").over(card_window.orderBy("span")), "first_at"
            )
            > self._expiry
        )
        return (
            span_states_df.withColumn(
                "restart_at", F.when(is_new_session, F.col("first_at"))
            )
            .withColumn("restart_at", F.max("restart_at").over(card_window))
            .where(F.isnull("restart_at") | (F.col("first_at") >= F.col("restart_at")))
        )


class EventTimeHistory(_CardJob):
    """Maintains card history in event-time order. A late message causes its card's later rows to be recomputed.

    Each row stores the card's preceding state, and the table is partitioned by bucket and payment month. A micro-batch
    therefore reads only its own buckets, from the month of their earliest new payment onward, not the full history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._part = self.bucket * _MONTH_KEYS + month_key("trans_date_trans_time")
        order = ("cc_num", *MESSAGE_ORDER.columns)
        self.table = VersionedTable(
            spark,
            f"{folder}/features",
            _HISTORY_ROW,
            list(MESSAGE_ID),
            self._part,
            order,
        )
        self._states = VersionedTable(
            spark, f"{folder}/card_states", _UNDATED_STATE, ["cc_num"], self.bucket
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return valid_messages(stream_df).select(*HISTORY_INPUTS)

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        with cached(batch_df):
            affected_df, latest_df = run_concurrently(
                self.spark,
                lambda: materialize(self._overtaken(batch_df, step)),
                lambda: materialize(
                    self._states.read_keys(batch_df, before=step.number)
                ),
            )
            prior_df = affected_df.select(
                "cc_num",
                F.col("tx_count_user").alias("tx_count"),
                F.col("amounts_before").alias("last_amounts"),
            )
            initial_df = deduplicate_by_key(
                union_by_name(prior_df, latest_df),
                ["cc_num"],
                F.min_by,
                F.col("tx_count"),
            )

            df = union_by_name(
                batch_df,
                affected_df.select(
                    *HISTORY_INPUTS, F.col("tx_count_user").alias("stored_count")
                ),
            )
            history = CardHistory(df, MESSAGE_ORDER, earlier=initial_df)
            # If a row's count is unchanged, no new payment precedes it, so its mean is unchanged too.
            updates_df = history.features(with_amounts_before=True).where(
                ~F.equal_null("tx_count_user", "stored_count")
            )
            run_concurrently(
                self.spark,
                lambda: self.table.upsert(updates_df, step.number),
                lambda: self._states.upsert(history.states(), step.number),
            )

    def _overtaken(self, batch_df: DataFrame, step: MicroBatch) -> DataFrame:
        """Return stored rows whose payment time is at or after their card's earliest payment in the batch."""
        paid_at = F.col("trans_date_trans_time")
        min_partition_by_bucket = dict(
            batch_df.groupBy(self.bucket).agg(F.min(self._part)).collect()
        )

        def is_affected_partition(partition: int) -> bool:
            return partition >= min_partition_by_bucket.get(
                partition // _MONTH_KEYS, partition + 1
            )

        def filter_affected_rows(stored_df: DataFrame) -> DataFrame:
            first_new_df = batch_df.groupBy("cc_num").agg(
                F.min(paid_at).alias("first_new")
            )
            candidates_df = stored_df.where(build_pushdown_filter(batch_df, "cc_num"))
            matched_df = look_up(
                candidates_df, first_new_df, ["cc_num"], list(MESSAGE_ID), "inner"
            )
            return matched_df.where(paid_at >= F.col("first_new"))

        return self.table.read(step.number, filter_affected_rows, is_affected_partition)


def score_stream_carried_history(
    spark: SparkSession,
    data_dir: str,
    model: str = LIVE_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Score the retained messages with card history persisted across batches, reducing training-serving skew."""
    folder = output or make_run_path(spark, "carried-history")
    job = ScoreWithCarriedHistory(spark, folder, load_scorer(spark, data_dir, model))
    job.run(replay_table(spark, data_dir, "topic_messages", folder))
    return job.table.read().select(
        *MESSAGE_ID, "tx_count_user", "amt_mean_user", *SCORE
    )


def stream_card_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the transaction count and last ten amounts of each card still active after the last retained message."""
    job = ActiveCards(spark, output or make_run_path(spark, "active-cards"))
    job.run(replay_table(spark, data_dir, "topic_messages", job.folder))
    non_null_amounts = F.array_compact("last_amounts")
    mean = F.try_divide(
        F.aggregate(non_null_amounts, F.lit(0.0), lambda acc, x: acc + x),
        F.size(non_null_amounts),
    )
    last_sent_at = F.col("last_at").alias("last_sent_at")
    return job.table.read().select(
        "cc_num", last_sent_at, "tx_count", "last_amounts", mean.alias("amt_mean")
    )


def stream_event_time_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a feature table that matches the card history used in training, even when payments arrive late."""
    job = EventTimeHistory(spark, output or make_run_path(spark, "event-time-history"))
    job.run(replay_table(spark, data_dir, "topic_messages", job.folder))
    return job.table.read().select(*MESSAGE_ID, *HISTORY_FEATURES)
