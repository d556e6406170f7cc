"""Read a static table as a stream to backfill a streaming job from an archive."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.filesystem import FileSystem
from swipewatch.operators.history import ARRIVAL_ORDER
from swipewatch.schemas import ddl
from swipewatch.sources.tables import TABLES, read_table, table_path

BATCHES_SETTING = "spark.swipewatch.replayBatches"
DEFAULT_BATCHES = 2
MIN_FILE_BYTES = 1 << 20
MAX_FILE_BYTES = 128 << 20

ARRIVAL_COLUMNS = {
    "topic_messages": ARRIVAL_ORDER.columns,
    "scored_transactions": ("inserted_at",),
}

# Spark's output file names contain the partition ID and a file counter within that partition.
_FILE_NAME = re.compile(r"part-(\d+)-.*c(\d+)(?:\.\w+)+$")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table's existing files in no particular order, at ``MAX_FILE_BYTES`` per core per trigger."""
    path = table_path(data_dir, name)
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or glob; braces turn a single file name into a glob.
        path = table_path(data_dir, f"{{{name}}}")
    max_bytes = spark.sparkContext.defaultParallelism * MAX_FILE_BYTES
    return (
        spark.readStream.schema(ddl(TABLES[name]))
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    only: Sequence[str] = (),
    intake_limit: int | None = None,
) -> DataFrame:
    """Replay the table as a stream in arrival order, with arbitrary micro-batch boundaries.

    Rows are range-partitioned into files under ``work_dir`` only once, so a restart reads the same files.
    Each micro-batch reads at most ``intake_limit`` rows if set, otherwise at most one file per core. ``only``
    lists the columns to select in addition to the ordering columns.
    """
    replay_dir = f"{work_dir}/replay/{name}"
    source_path = table_path(data_dir, name)
    fs = FileSystem(spark, replay_dir)
    total_bytes = FileSystem(spark, source_path).size(source_path)
    min_batches = get_min_batches(spark)
    files_per_batch = max(
        1,
        min(
            spark.sparkContext.defaultParallelism,
            total_bytes // (min_batches * MIN_FILE_BYTES),
        ),
    )
    num_batches = max(
        min_batches, math.ceil(total_bytes / (files_per_batch * MAX_FILE_BYTES))
    )

    order = ARRIVAL_COLUMNS[name]
    source_df = read_table(spark, data_dir, name).select(
        [*order, *only] if only else "*"
    )
    rows_per_file = int(
        fs.keep_text(f"{work_dir}/replay/_{name}_rows_per_file", str(intake_limit or 0))
    )
    if not fs.exists(replay_dir):
        # The partition ID breaks ties so rows with the same arrival time can be split across files.
        df = source_df.repartitionByRange(
            num_batches * files_per_batch, *order, F.spark_partition_id()
        )
        with fs.atomic(replay_dir) as staging_dir:
            write_in_order(
                df.sortWithinPartitions(*order) if rows_per_file else df,
                staging_dir,
                rows_per_file,
            )
    if intake_limit:
        files_per_batch = max_files_per_trigger(intake_limit, rows_per_file)
    return (
        spark.readStream.schema(source_df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(replay_dir)
    )


def get_min_batches(spark: SparkSession) -> int:
    """Return the minimum number of micro-batches used to replay static data."""
    return int(spark.conf.get(BATCHES_SETTING, str(DEFAULT_BATCHES)))


def write_in_order(
    df: DataFrame, folder: str, rows_per_file: int, from_millis: int = 0
) -> None:
    """Write files with modification times in partition order, since the file source reads the oldest first."""
    fs = FileSystem(df.sparkSession, folder)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    sorted_files = sorted(
        fs.names(folder),
        key=lambda name: tuple(map(int, _FILE_NAME.match(name).groups())),
    )
    for millis, name in enumerate(sorted_files, from_millis + 1):
        fs.set_modified(f"{folder}/{name}", millis)


def max_files_per_trigger(intake_limit: int, rows_per_file: int) -> int:
    """Convert a row limit to a number of files per trigger. Raise if a single file could exceed the limit."""
    if not 0 < rows_per_file <= intake_limit:
        raise ValueError(
            f"The stream's files may hold more messages than the intake limit of {intake_limit}."
        )
    return intake_limit // rows_per_file
