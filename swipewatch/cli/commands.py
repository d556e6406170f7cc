"""CLI command handlers. Each opens the sources and sinks given in its arguments and runs a job on them."""

import inspect
import time
import uuid
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from swipewatch.catalog import data_folder_jobs
from swipewatch.model.foreign import load_external_scorer
from swipewatch.model.scoring import Scorer, load_scorer
from swipewatch.operators import delivery
from swipewatch.operators.messages import messages_from_lines
from swipewatch.operators.panels import TimeRange
from swipewatch.plans import ingest, retraining, scoring, storage, training
from swipewatch.schemas import RAW_TRANSACTION
from swipewatch.sinks.dashboard import Dashboard
from swipewatch.sinks.database import DatabaseScores, DatabaseTable
from swipewatch.sinks.results import write_result
from swipewatch.sinks.scored_table import ScoredTable, ScoreStore, open_quarantine
from swipewatch.sources import csv_files
from swipewatch.sources.tables import read_validated_parquet, read_scores
from swipewatch.sources.topic import FolderTopic, open_topic
from swipewatch.streaming import cards, deadline, intake, live_panels
from swipewatch.streaming.application import clock_ranges
from swipewatch.streaming.batching import FileBatches, IntervalBatches, TriggerBatches
from swipewatch.streaming.runner import StreamJob
from swipewatch.streaming.scorer import ScoreToTable
from swipewatch.training.selection import settings_grid
from swipewatch.training.settings import BoostingSettings
from swipewatch.workspace import materialize

GRID_SETTINGS = {field.name: field.type for field in fields(BoostingSettings)}

BATCHING_STRATEGIES = {
    "interval": IntervalBatches(),
    "file": FileBatches(),
    "trigger": TriggerBatches(),
}
CARRIED = "carried"

TOPIC_MONITORS = {
    "quarantine": intake.Quarantine,
    "drop-replays": intake.DeduplicateMessages,
    "batch-audit": intake.BatchAudit,
    "active-cards": cards.ActiveCards,
    "event-time-history": cards.EventTimeHistory,
    "deadline": deadline.ScoringDeadline,
}
TABLE_MONITORS = {
    "counts-over-time": live_panels.CountsOverTime,
    "amount-histograms": live_panels.SlidingHistograms,
    "deadline": deadline.ScoringDeadline,
}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each non-header line of the CSV exports to a topic as a keyed message, in line order."""
    topic = replace(open_topic(args.topic), partitions=args.partitions)
    if isinstance(topic, FolderTopic):
        topic = replace(topic, messages_per_file=args.messages_per_file)
    topic.publish(
        messages_from_lines(csv_files.read_lines(spark, args.exports)),
        args.publication or uuid.uuid4().hex,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports into a typed table and quarantine invalid lines."""
    ingest.load_csv_folder(spark, args.exports, args.output)


def train(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate and fit boosted trees, evaluate on the train and test sets, and save the model and reports."""
    param_grid = {name: getattr(args, name) for name in GRID_SETTINGS}
    candidates = settings_grid(BoostingSettings(), param_grid)
    train_df, test_df = (
        _transactions(spark, path, args.format) for path in (args.train, args.test)
    )
    training.run_trainer(
        train_df, test_df, candidates, args.output, args.model, args.threshold
    )
    for report in "cross_validation", "classification_report":
        spark.read.parquet(f"{args.output}/{report}").show()


def score_table(spark: SparkSession, args: Namespace) -> None:
    """Batch-score transactions, computing card history over the full input."""
    scorer = _scorer(spark, args)
    scoring.score_table(
        _transactions(spark, args.input, args.format), scorer, args.output
    )


def score_stream(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of messages from a topic and append the results to the store."""
    scorer = _scorer(spark, args)
    store = _open_store(spark, args.store)
    topic = open_topic(args.topic)
    # Files are published to a folder topic all at once, so batching by send-time interval would be meaningless.
    history_scope = args.history or (
        "file" if isinstance(topic, FolderTopic) else "interval"
    )
    if history_scope == CARRIED:
        job = cards.ScoreWithCarriedHistory(spark, args.checkpoint, scorer, store)
        topic = (
            topic
            if isinstance(topic, FolderTopic)
            else replace(topic, by_send_order=True)
        )
    else:
        job = ScoreToTable(
            spark, args.checkpoint, scorer, BATCHING_STRATEGIES[history_scope], store
        )
    _run_stream(
        job, topic.stream(spark, args.intake_limit), args, topic.partition_ids(spark)
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming monitor on the topic or scored table, updating a table in the checkpoint directory."""
    streams, partitions = [], ()
    if args.job in TOPIC_MONITORS:
        topic = open_topic(_get_required_option(args, "topic"))
        streams = [topic.stream(spark, args.intake_limit)]
        partitions = topic.partition_ids(spark)
    if args.job in TABLE_MONITORS:
        streams.append(ScoredTable(spark, _get_required_option(args, "table")).stream())
    job = (TOPIC_MONITORS | TABLE_MONITORS)[args.job](spark, args.checkpoint)
    _run_stream(
        job,
        streams[0] if len(streams) == 1 else deadline.union_sent_and_stored(*streams),
        args,
        partitions,
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish all eight dashboard panels, once or at a fixed refresh interval."""
    duration = timedelta(hours=args.hours)
    sink = Dashboard(spark, args.output)
    one_shot_ranges = [TimeRange(args.now or datetime.now(UTC), duration)]
    for time_range in (
        clock_ranges(time.sleep, args.every, duration)
        if args.every
        else one_shot_ranges
    ):
        if args.store.startswith("jdbc:"):
            sink.refresh_from_database(
                DatabaseTable.from_settings(spark, args.store), time_range
            )
        else:
            sink.refresh(_read_store(spark, args.store, time_range), time_range)
    _print_replaced_folders(sink.replaced_folders())


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Write partition health, reconciliation, latency and accuracy reports for the topic and store."""
    messages_df = open_topic(args.topic).read(spark)
    scored_df = _read_store(spark, args.store)
    write_result(
        delivery.partition_health(messages_df), f"{args.output}/partition_health"
    )
    write_result(
        delivery.reconcile(messages_df, scored_df), f"{args.output}/reconciliation"
    )
    write_result(
        delivery.latency_percentiles(messages_df, scored_df), f"{args.output}/latency"
    )
    write_result(
        delivery.hourly_accuracy(messages_df, scored_df), f"{args.output}/accuracy"
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill after an outage: score and append the topic's transactions that are missing from the scored table."""
    scorer = _scorer(spark, args)
    quarantine = open_quarantine(spark, args.quarantine)
    storage.catch_up(
        ScoredTable(spark, args.table),
        open_topic(args.topic).read(spark),
        scorer,
        quarantine,
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Copy the store to a new scored table, deduplicating payments and compacting small files."""
    storage.rewrite_without_copies(_read_store(spark, args.store), args.output)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the scored table's small files in place, for completed days only."""
    if not ScoredTable.exists(spark, args.table):
        raise SystemExit(f"swipewatch: {args.table} is no scored table.")
    table = ScoredTable(spark, args.table)
    table.compact(args.today or datetime.now(UTC).date())
    _print_replaced_folders(table.replaced_folders())


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain on a data directory and promote the new model in the registry at --output if it performs better."""
    param_grid = {name: getattr(args, name) for name in GRID_SETTINGS}
    retraining.retrain_and_promote(
        spark, args.data_dir, param_grid, output=args.output
    ).show()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job from the catalog on the tables in a data directory."""
    job = data_folder_jobs()[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"swipewatch: {args.job} writes no tables of its own; use --result."
        )
    result_df = (
        job(spark, args.data_dir, output=args.output)
        if args.output
        else job(spark, args.data_dir)
    )
    if args.result:
        write_result(result_df, args.result)
    else:
        result_df.show()


def _transactions(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    if file_format == "csv":
        return csv_files.read_transactions(spark, path)
    return read_validated_parquet(spark, path, RAW_TRANSACTION)


def _scorer(spark: SparkSession, args: Namespace) -> Scorer:
    if args.model_file:
        return load_external_scorer(spark, args.model_file, args.threshold)
    return load_scorer(spark, args.models, args.model, args.threshold)


def _open_store(spark: SparkSession, uri: str) -> ScoreStore:
    """Open the store for writing, creating it if it does not exist."""
    if uri.startswith("jdbc:"):
        return DatabaseScores(spark, DatabaseTable.from_settings(spark, uri))
    return ScoredTable(spark, uri)


def _read_store(
    spark: SparkSession, uri: str, time_range: TimeRange | None = None
) -> DataFrame:
    """Read the store. It must already exist, so that a mistyped URI is not treated as an empty store."""
    if uri.startswith("jdbc:"):
        # Materialize a snapshot so that all reports see the same rows while the scorer keeps inserting.
        return materialize(
            DatabaseTable.from_settings(spark, uri).read(spark, time_range)
        )
    if not ScoredTable.exists(spark, uri):
        return read_scores(spark, uri)
    table = ScoredTable(spark, uri)
    return table.read_range(time_range) if time_range else table.read()


def _run_stream(
    job: StreamJob, stream_df: DataFrame, args: Namespace, partitions: Sequence[int]
) -> None:
    job.run(stream_df, None if args.once else args.trigger_seconds, partitions)


def _print_replaced_folders(folders: Sequence[str]) -> None:
    """Print superseded directories to stdout for external cleanup, since a run only deletes what it wrote itself."""
    for folder in folders:
        print(folder)


def _get_required_option(args: Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise SystemExit(f"swipewatch: {args.job} needs --{option}.")
    return getattr(args, option)
