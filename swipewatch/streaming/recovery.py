"""Test scorer recovery by injecting a worst-case failure: after rows are written but before the batch is committed."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.model.saved import LIVE_MODEL
from swipewatch.model.scoring import load_scorer
from swipewatch.operators.frames import union_by_name
from swipewatch.schemas import MESSAGE_ID, SCORE
from swipewatch.sources.replay import replay_table
from swipewatch.streaming.runner import MicroBatch
from swipewatch.streaming.scorer import ScoreToTable
from swipewatch.workspace import make_run_path


class _InjectedFailure(Exception):
    """Raised deliberately to simulate a scorer crash."""


class _FailingScorer(ScoreToTable):
    """Fails right after its first write to the scored table."""

    has_stopped = False

    def store(self, scored_df: DataFrame, step: MicroBatch) -> None:
        super().store(scored_df, step)
        self.has_stopped = True
        raise _InjectedFailure("Stopped on purpose by the recovery drill.")


def resume_scoring_after_stop(
    spark: SparkSession,
    data_dir: str,
    model: str = LIVE_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Fail the scorer mid-batch, restart it twice, and return the outcome of every message."""
    folder = output or make_run_path(spark, "recovery")
    scorer = load_scorer(spark, data_dir, model)
    messages_df = replay_table(spark, data_dir, "topic_messages", folder)
    failing_job = _FailingScorer(spark, folder, scorer)
    try:
        failing_job.run(messages_df)
    except (_InjectedFailure, StreamingQueryException):
        if not failing_job.has_stopped:
            raise
    ScoreToTable(spark, folder, scorer).run(messages_df)
    final_job = ScoreToTable(spark, folder, scorer)
    final_job.run(messages_df)
    return union_by_name(
        final_job.table.read().select(
            *MESSAGE_ID, F.lit("scored").alias("outcome"), "tx_count_user", *SCORE
        ),
        final_job.quarantine.read().select(
            *MESSAGE_ID, F.lit("quarantined").alias("outcome")
        ),
    )
