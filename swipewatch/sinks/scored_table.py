"""The scored payments table and the quarantine table for messages that could not be scored."""

import math
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.columns import built_once
from swipewatch.functions.scores import prediction
from swipewatch.functions.times import bucket_start, month_key, utc_date
from swipewatch.operators.frames import conform_to_schema
from swipewatch.operators.panels import TimeRange
from swipewatch.schemas import (
    HISTORY_FEATURES,
    MESSAGE_ID,
    MESSAGE_LINEAGE,
    ROW_FEATURES,
    SCORED_PAYMENT,
)
from swipewatch.sinks.append_table import AppendTable
from swipewatch.threads import run_concurrently

QUARANTINED_MESSAGE = MESSAGE_ID | {"payload": "string", "reason": "string"}
_MESSAGE_SOURCE = {"file_name": "string", "msg_key": "string"}
# Unique key of a stored payment, also used as the sort order within each file.
STORE_KEY = ("trans_date_trans_time", "idx")
ROWS_PER_MERGED_FILE = 2_000_000


class ScoreStore(Protocol):
    """Storage interface for the output of a streaming scorer."""

    def append(self, df: DataFrame, write_id: str) -> None:
        """Append scored payments. Retrying after a failure does not create duplicates."""

    def read(self) -> DataFrame:
        """Return all stored payments."""


class ScoredTable(AppendTable):
    """Scored payments partitioned by payment month, then insert date. Each file is sorted by time and ``idx``.

    Rows are not shuffled by month to avoid skew, since one month can hold most of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            SCORED_PAYMENT,
            partitions={"month_key": "int", "inserted_on": "date"},
        )

    def read_range(self, time_range: TimeRange) -> DataFrame:
        """Read the payments inserted in the time range, listing only the matching date partitions."""
        days = ",".join(map(str, time_range.days()))
        return self._read_folders(
            self._live_folders(f"month_key=*/inserted_on={{{days}}}/")
        ).filter(time_range.holds())

    def compact(self, today: date, rows_per_file: int = ROWS_PER_MERGED_FILE) -> None:
        """Compact small files in partitions with an insert date before ``today``, skipping those already compacted."""

        def compact_partition(partition: str) -> None:
            payments_df = self._read_folders(self._live_folders(f"{partition}/"))
            num_files = max(1, math.ceil(payments_df.count() / rows_per_file))
            if len(payments_df.inputFiles()) > num_files:
                self.merge(partition, lambda df: _repartition_and_sort(df, num_files))

        partitions = self._files.find(self.path, "month_key=*/inserted_on=*")
        closed_partitions = [
            partition
            for partition in partitions
            if partition.rpartition("=")[2] < today.isoformat()
        ]
        run_concurrently(
            self.spark,
            *(partial(compact_partition, partition) for partition in closed_partitions),
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        output_df = as_scored_payments(df).withColumns(_partition_values())
        output_df.sortWithinPartitions(*self.partitions, *STORE_KEY).write.partitionBy(
            *self.partitions
        ).parquet(folder)


def _repartition_and_sort(df: DataFrame, num_files: int) -> DataFrame:
    return df.repartitionByRange(
        num_files, *STORE_KEY, F.spark_partition_id()
    ).sortWithinPartitions(*STORE_KEY)


def as_scored_payments(df: DataFrame) -> DataFrame:
    """Conform to ``SCORED_PAYMENT``. Feature and lineage columns are optional; ``inserted_at`` defaults to now."""
    input_columns = set(df.columns)
    filled_df = df.withColumns(
        {
            name: default
            for name, default in _defaults().items()
            if name not in input_columns
        }
    )
    inserted_at = F.coalesce("inserted_at", bucket_start(F.current_timestamp(), 1))
    return conform_to_schema(filled_df, SCORED_PAYMENT).withColumn(
        "inserted_at", inserted_at
    )


def open_quarantine(spark: SparkSession, path: str) -> AppendTable:
    """Open the table of rejected messages, which retains their payloads so they can be fixed and resent."""
    return _QuarantineTable(spark, path, QUARANTINED_MESSAGE | _MESSAGE_SOURCE)


class _QuarantineTable(AppendTable):
    def _write(self, df: DataFrame, folder: str) -> None:
        missing_columns = {
            name: F.lit(None) for name in _MESSAGE_SOURCE if name not in df.columns
        }
        super()._write(df.withColumns(missing_columns), folder)


@built_once
def _partition_values() -> dict[str, Column]:
    return {
        "month_key": month_key("trans_date_trans_time"),
        "inserted_on": utc_date("inserted_at"),
    }


@built_once
def _defaults() -> dict[str, Column]:
    optional_columns = (
        *ROW_FEATURES,
        *HISTORY_FEATURES,
        *MESSAGE_LINEAGE,
        "inserted_at",
    )
    return dict.fromkeys(optional_columns, F.lit(None)) | {
        "fraud_prediction": prediction()
    }
