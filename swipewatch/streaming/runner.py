"""Run ``foreachBatch`` streaming jobs with idempotent retries and flushing of buffered rows."""

import json
import logging
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from swipewatch.filesystem import FileSystem
from swipewatch.operators.frames import create_empty_df
from swipewatch.workspace import materialize, temporary_results

log = logging.getLogger(__name__)

# The scorer's default trigger interval, and how long a live stream may be idle before
# its buffered rows are flushed.
TRIGGER_SECONDS = 10
IDLE_SECONDS = 30

# Defaults that the session may override. Use RocksDB because the deduplication state does not fit on the heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """Metadata for one job step. A retry has the same ``number`` and ``write_id``; later steps have higher numbers.

    A ``closing`` step is a flush with no input rows, signalling that the stream has ended or gone idle.
    ``partitions`` holds all known topic partitions, including those that have not delivered any messages.
    """

    number: int
    write_id: str
    closing: bool
    partitions: frozenset[int] = frozenset()


class StreamJob(ABC):
    """Base class for streaming jobs. ``folder`` holds the job's checkpoint and state."""

    output_mode = "append"
    holds_rows_back = False
    idle_seconds: float = IDLE_SECONDS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run before ``foreachBatch``, using Structured Streaming's own state store."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        """Write one step's results, reading the state version before ``step.number`` and saving under that number."""

    def run(
        self,
        stream_df: DataFrame,
        trigger_seconds: float | None = None,
        partitions: Sequence[int] = (),
    ) -> None:
        """Process all available data or, given a trigger interval, run until stopped.

        The job waits for the given topic ``partitions`` from the start. Kafka partitions are discovered automatically.
        """
        with RunningJob(self, stream_df, trigger_seconds, partitions) as running_job:
            while not running_job.wait(TRIGGER_SECONDS):
                pass

    def run_paced(self, stream_df: DataFrame, trigger_seconds: float | None) -> None:
        """Process all available data, at one micro-batch per trigger interval if one is given."""
        if trigger_seconds is not None:
            with RunningJob(self, stream_df, trigger_seconds) as running_job:
                running_job.query.processAllAvailable()
        self.run(stream_df)


class RunningJob:
    """Handle to a started job. Micro-batch n runs as step 2n; step 2n + 1 is reserved for a flush after it."""

    def __init__(
        self,
        job: StreamJob,
        stream_df: DataFrame,
        trigger_seconds: float | None = None,
        partitions: Sequence[int] = (),
    ):
        self._job = job
        self._partitions = frozenset(partitions)
        self._is_live = trigger_seconds is not None
        self._checkpoint = f"{job.folder}/checkpoint"
        self._files = FileSystem(job.spark, job.folder)
        self._stream_id = self._files.keep_text(
            f"{self._checkpoint}/_stream_id", uuid.uuid4().hex[:12]
        )
        if (
            self._files.keep_text(f"{job.folder}/_stream_id", self._stream_id)
            != self._stream_id
        ):
            raise RuntimeError(
                f"The state in {job.folder} belongs to another checkpoint; start in a new folder."
            )

        prepared_df = job.prepare(stream_df)
        self._columns = dict(prepared_df.dtypes)
        self._one_step_at_a_time = threading.Lock()
        self._last_step_at = time.monotonic()
        self._last_batch_before_start = self._last_logged("offsets")
        for interrupted_batch_id in self._files.names(f"{self._checkpoint}/closing"):
            self._close_after(int(interrupted_batch_id))

        trigger = (
            {"processingTime": f"{trigger_seconds} seconds"}
            if self._is_live
            else {"availableNow": True}
        )
        writer = prepared_df.writeStream.outputMode(job.output_mode).option(
            "checkpointLocation", self._checkpoint
        )
        with _stream_start_lock, _use_default_settings(
            stream_df.sparkSession, STATE_STORE
        ):
            self.query = writer.trigger(**trigger).foreachBatch(self._process).start()

    def __enter__(self) -> "RunningJob":
        return self

    def __exit__(self, *error) -> None:
        self.query.stop()

    def wait(self, timeout_seconds: float) -> bool:
        """Wait up to ``timeout_seconds`` and return whether the job has terminated. Raises if the job failed."""
        terminated = self.query.awaitTermination(timeout_seconds)
        committed_batch_id = (
            self._last_logged("commits") if self._job.holds_rows_back else None
        )
        if committed_batch_id is not None and self._expects_no_more(terminated):
            with self._one_step_at_a_time:
                if committed_batch_id == self._last_logged("offsets"):
                    self._close_after(committed_batch_id)
        return terminated

    def _expects_no_more(self, terminated: bool) -> bool:
        """Return whether a backfill has finished or a live stream has exceeded its idle timeout.

        A live stream terminates only when stopped, in which case its rows stay buffered for the restart.
        """
        if not self._is_live:
            return terminated
        progress = self.query.lastProgress
        idle_seconds = time.monotonic() - self._last_step_at
        return (
            not terminated
            and idle_seconds > self._job.idle_seconds
            and progress is not None
            and progress.numInputRows == 0
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # This is the stream's cloned session. Its caches last for only one step, so compression is not worth the cost.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", False
        )
        with self._one_step_at_a_time:
            if (
                batch_id == self._last_batch_before_start
                and self._job.output_mode == "update"
            ):
                # A retry may skip all its writes, but Spark's state advances only if the batch is computed.
                batch_df = materialize(batch_df)
            self._take_step(batch_df, 2 * batch_id)

    def _close_after(self, batch_id: int) -> None:
        """Run a flush step. Spark does not track it, so a marker file ensures an interrupted flush is retried."""
        pending_marker, done_marker = (
            f"{self._checkpoint}/{stage}/{batch_id}" for stage in ("closing", "closed")
        )
        if not self._files.exists(done_marker):
            self._files.keep_text(pending_marker, "")
            self._take_step(
                create_empty_df(self._job.spark, self._columns), 2 * batch_id + 1
            )
            self._files.rename(pending_marker, done_marker)

    def _take_step(self, batch_df: DataFrame, step_number: int) -> None:
        started_at = time.monotonic()
        offset_log_entry = self._files.read_bytes(
            f"{self._checkpoint}/offsets/{step_number // 2}"
        ).decode()
        partitions = self._partitions | kafka_partitions(offset_log_entry)
        with temporary_results(self._job.spark, self._job.folder):
            self._job.process(
                batch_df,
                MicroBatch(
                    step_number,
                    f"{self._stream_id}-{step_number:010d}",
                    step_number % 2 == 1,
                    partitions,
                ),
            )
        self._last_step_at = time.monotonic()
        log.info(
            "%s took step %d in %.1f s.",
            type(self._job).__name__,
            step_number,
            self._last_step_at - started_at,
        )

    def _last_logged(self, log_name: str) -> int | None:
        """Return the latest batch ID in Spark's ``offsets`` (started) or ``commits`` (completed) log."""
        file_names = self._files.names(f"{self._checkpoint}/{log_name}")
        return max((int(name) for name in file_names if name.isdigit()), default=None)


def kafka_partitions(offset_log_entry: str) -> set[int]:
    """Parse Kafka partition IDs from a Spark offset log entry: two header lines, then one JSON line per source.

    A Kafka source's line maps each topic to the offsets of all its partitions, including empty ones.
    """
    sources = [
        json.loads(line)
        for line in offset_log_entry.splitlines()[2:]
        if line.startswith("{")
    ]
    topic_offsets = [
        offsets
        for source in sources
        for offsets in source.values()
        if isinstance(offsets, dict)
    ]
    return {int(partition) for offsets in topic_offsets for partition in offsets}


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A stream started inside the block keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
