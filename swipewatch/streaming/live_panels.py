"""Dashboard panels that are updated incrementally as transactions are stored, instead of being recomputed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.times import micros_between, timedelta_to_micros
from swipewatch.operators.frames import union_by_name
from swipewatch.operators.panels import (
    COUNTS,
    RANGE_LENGTH,
    STEP_SECONDS,
    amount_cells,
    amount_panels,
    counts,
)
from swipewatch.sinks.versioned_table import VersionedTable
from swipewatch.sources.replay import replay_table, stream_table
from swipewatch.sources.tables import with_prediction
from swipewatch.streaming.runner import MicroBatch, StreamJob
from swipewatch.threads import run_concurrently
from swipewatch.workspace import materialize, make_run_path

HISTOGRAM_BAR = {"panel": "string", "log_range": "string", "transactions": "bigint"}

_CELL = {"inserted_at": "timestamp", "bar": "int", "flagged_bar": "int"}


class CountsOverTime(StreamJob):
    """Maintains total and flagged transaction counts per 30-second window, with one state row per window.

    Late rows are always accepted unless ``max_delay`` sets a watermark, in which case Spark evicts older windows.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta | None = None
    ):
        super().__init__(spark, folder)
        self._max_delay = max_delay
        self.table = VersionedTable(
            spark, f"{folder}/series", {"t": "bigint"} | COUNTS, ["t"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self._max_delay is not None:
            stream_df = stream_df.withWatermark(
                "inserted_at", f"{self._max_delay.total_seconds()} seconds"
            )
        counts_df = stream_df.groupBy(
            F.window("inserted_at", f"{STEP_SECONDS} seconds")
        ).agg(*counts())
        return counts_df.select(F.unix_millis("window.start").alias("t"), *COUNTS)

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        self.table.upsert(batch_df, step.number)


class SlidingHistograms(StreamJob):
    """Maintains amount histograms of all and flagged transactions over a sliding window ending at the latest one.

    The state holds counts per second and histogram bin, for the seconds still inside the window.
    """

    def __init__(
        self, spark: SparkSession, folder: str, length: timedelta = RANGE_LENGTH
    ):
        super().__init__(spark, folder)
        self._length = length
        self.cells = VersionedTable(spark, f"{folder}/cells", _CELL | COUNTS)
        self.table = VersionedTable(spark, f"{folder}/histograms", HISTOGRAM_BAR)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("inserted_at", "amt", "fraud_prediction")

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        combined_df = union_by_name(
            amount_cells(batch_df, "inserted_at"), self.cells.read(before=step.number)
        )
        counts_df = materialize(
            combined_df.groupBy(*_CELL).agg(
                *(F.sum(name).alias(name) for name in COUNTS)
            )
        )
        window_end = counts_df.agg(F.max("inserted_at")).scalar()
        in_window_df = counts_df.filter(
            micros_between("inserted_at", window_end)
            <= timedelta_to_micros(self._length)
        )
        run_concurrently(
            self.spark,
            lambda: self.cells.replace(in_window_df, step.number),
            lambda: self.table.replace(
                amount_panels(in_window_df).toDF(*HISTOGRAM_BAR), step.number
            ),
        )


def stream_counts_over_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the scored transactions and return total and flagged counts per 30-second window."""
    job = CountsOverTime(spark, output or make_run_path(spark, "counts-over-time"))
    job.run(with_prediction(stream_table(spark, data_dir, "scored_transactions")))
    return job.table.read()


def stream_amount_histograms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the scored transactions in insertion order and return both amount histograms for their last three hours."""
    job = SlidingHistograms(spark, output or make_run_path(spark, "moving-histograms"))
    stream_df = replay_table(
        spark,
        data_dir,
        "scored_transactions",
        job.folder,
        only=["amt", "fraud_probability"],
    )
    job.run(with_prediction(stream_df))
    return job.table.read()
