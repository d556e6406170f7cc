"""Dashboard queries over the store of scored payments."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.amounts import ALL_AMOUNTS, FLAGGED_AMOUNTS
from swipewatch.functions.scores import is_flagged
from swipewatch.functions.times import DAY_SECONDS, HOUR_SECONDS, bucket_start
from swipewatch.operators import panels, series
from swipewatch.operators.panels import STEP_SECONDS, TimeRange
from swipewatch.schemas import PAYMENT, SCORE
from swipewatch.sinks.dashboard import Dashboard
from swipewatch.sinks.database import DatabaseTable
from swipewatch.sources.tables import read_store, table_path
from swipewatch.workspace import make_run_path

# Default time range for reports on a data directory, with a fixed as-of time.
REPORT_RANGE = TimeRange(now=datetime(2025, 4, 8, 2, tzinfo=UTC))


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange = REPORT_RANGE,
    output: str | None = None,
) -> DataFrame:
    """Publish a consistent snapshot of all eight panels for the time range and return the six count panels."""
    dashboard = Dashboard(spark, output or make_run_path(spark, "dashboard"))
    dashboard.refresh(read_store(spark, data_dir), time_range)
    return dashboard.read()


def dashboard_from_database(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange = REPORT_RANGE,
    database: DatabaseTable | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the store into a database table (by default, from the session config) and refresh the panels from it."""
    database = database or DatabaseTable.from_settings(spark)
    database.append(read_store(spark, data_dir))
    dashboard = Dashboard(spark, output or make_run_path(spark, "dashboard"))
    dashboard.refresh_from_database(database, time_range)
    return dashboard.read()


def total_transactions(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Count payments inserted in the time range, with the end of the range as ``t``."""
    range_end = F.lit(time_range.end).alias("t")
    return _read_payments_in_range(spark, data_dir, time_range).agg(
        range_end, F.count("*").alias("transactions")
    )


def detected_frauds(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Count flagged payments in the time range."""
    return _read_alerts_in_range(spark, data_dir, time_range).agg(
        F.count("*").alias("frauds")
    )


def all_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and flagged payments across the entire store."""
    return read_store(spark, data_dir).agg(*panels.counts())


def amount_histogram(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Count payments in the time range per amount bucket."""
    return panels.histogram(
        _read_payments_in_range(spark, data_dir, time_range), ALL_AMOUNTS
    )


def flagged_amount_histogram(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Count flagged payments in the time range per amount bucket."""
    return panels.histogram(
        _read_alerts_in_range(spark, data_dir, time_range), FLAGGED_AMOUNTS
    )


def transactions_over_time(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Count payments inserted in the time range per 30-second bucket."""
    return (
        series.time_series(_read_payments_in_range(spark, data_dir, time_range))
        .select("t", "transactions")
        .orderBy("t")
    )


def flagged_over_time(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Count flagged payments in the time range per 30-second bucket."""
    return (
        series.time_series(_read_alerts_in_range(spark, data_dir, time_range))
        .select("t", "frauds")
        .orderBy("t")
    )


def flagged_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged payments across the entire store by transaction hour."""
    return (
        read_store(spark, data_dir)
        .filter(is_flagged())
        .groupBy(
            bucket_start("trans_date_trans_time", HOUR_SECONDS).alias("hour_start")
        )
        .agg(F.count("*").alias("frauds"))
        .orderBy("hour_start")
    )


def flagged_map_points(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Return the full record of each flagged payment in the time range, for use as map markers."""
    return _read_alerts_in_range(spark, data_dir, time_range).select(
        *PAYMENT, *SCORE, "inserted_at"
    )


def flagged_heat_map(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Aggregate alerts in the time range on a half-degree grid, so the heat map avoids fetching every point."""
    return panels.heat_map(_read_payments_in_range(spark, data_dir, time_range))


def alert_list(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Return flagged payments in the time range, ordered by insertion time."""
    return panels.alerts(_read_payments_in_range(spark, data_dir, time_range))


def alerts_by_card(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Summarize each card's alerts in the time range alongside its baseline spending, for analyst review."""
    return panels.summarize_card_alerts(read_store(spark, data_dir), time_range)


def latest_series_values(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPORT_RANGE
) -> DataFrame:
    """Return, per merchant category, the counts for the latest 30-second bucket and the latest bucket with an alert."""
    by = ["category"]
    return series.last_values(
        series.time_series(_read_payments_in_range(spark, data_dir, time_range), by=by),
        by,
    )


def sliding_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and flagged payments over a three-hour window that slides every 10 seconds."""
    return series.sliding_totals(read_store(spark, data_dir))


def count_over_time(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    time_column: str = "ts",
    steps: Sequence[int] = (STEP_SECONDS, HOUR_SECONDS, DAY_SECONDS),
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Count the rows of any table in ``data_dir`` per time bucket, at several granularities."""
    return series.count_by_time_buckets(
        spark.read.parquet(table_path(data_dir, table)), time_column, steps, time_range
    )


def _read_payments_in_range(
    spark: SparkSession, data_dir: str, time_range: TimeRange
) -> DataFrame:
    return read_store(spark, data_dir).filter(time_range.holds())


def _read_alerts_in_range(
    spark: SparkSession, data_dir: str, time_range: TimeRange
) -> DataFrame:
    return _read_payments_in_range(spark, data_dir, time_range).filter(is_flagged())
