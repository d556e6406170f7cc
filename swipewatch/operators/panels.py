"""Dashboard panel queries. Each takes scored payments, usually filtered to a ``TimeRange``."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.amounts import ALL_AMOUNTS, FLAGGED_AMOUNTS, AmountRanges
from swipewatch.functions.columns import (
    ColumnOrName,
    as_column,
    built_once,
    explode_records,
)
from swipewatch.functions.numbers import finite, finite_sum
from swipewatch.functions.scores import is_flagged
from swipewatch.functions.times import as_utc, bucket_millis
from swipewatch.operators.frames import create_literal_df, union_by_name

# Dashboard defaults: time range, time step and refresh interval.
RANGE_LENGTH = timedelta(hours=3)
STEP_SECONDS = 30
REFRESH_SECONDS = 10

COUNTS = {"transactions": "bigint", "frauds": "bigint"}
PANEL_COUNT = {"panel": "string", "bucket": "string", "transactions": "bigint"}


@dataclass(frozen=True)
class TimeRange:
    """The inclusive range from ``now - length`` to ``now``. A naive ``now`` is interpreted as UTC."""

    now: datetime
    length: timedelta = RANGE_LENGTH

    @property
    def start(self) -> datetime:
        return self.end - self.length

    @property
    def end(self) -> datetime:
        return as_utc(self.now)

    def holds(self, time_col: ColumnOrName = "inserted_at") -> Column:
        return as_column(time_col).between(self.start, self.end)

    def days(self) -> list[date]:
        """Return the UTC dates that overlap the range."""
        return [
            date.fromordinal(day)
            for day in range(self.start.toordinal(), self.end.toordinal() + 1)
        ]


def counts() -> list[Column]:
    """Return the aggregate expressions for ``COUNTS``: total and flagged payment counts."""
    return [
        F.count("*").alias("transactions"),
        F.count_if(is_flagged()).alias("frauds"),
    ]


def histogram(payments: DataFrame, ranges: AmountRanges) -> DataFrame:
    """Return ``log_range``, ``transactions`` and a one-based ``bar_no`` for each non-empty amount bin."""
    bin_index = F.col("index")
    bars = (
        F.struct(
            F.lit(label).alias("log_range"),
            F.count_if(bin_index == i).alias("transactions"),
        )
        for i, label in enumerate(ranges.labels)
    )
    return (
        payments.select(ranges.index("amt").alias("index"))
        .agg(F.array(*bars).alias("bars"))
        .select(F.posexplode(F.filter("bars", lambda bar: bar["transactions"] > 0)))
        .select("col.*", (F.col("pos") + 1).alias("bar_no"))
    )


def alert_detail_columns() -> list[ColumnOrName]:
    """Return the columns shown to analysts for a flagged payment, excluding timestamps."""
    return [
        "trans_num",
        "first_name",
        "last_name",
        "state",
        F.col("amt").alias("amount"),
        "fraud_probability",
    ]


def alerts(payments: DataFrame) -> DataFrame:
    """Return flagged payments ordered by insertion time."""
    paid_at = F.col("trans_date_trans_time").alias("timestamp")
    alerts_df = payments.filter(is_flagged()).select(
        "inserted_at", paid_at, *alert_detail_columns()
    )
    # All rows of a write share one inserted_at; the secondary sort key spreads these ties across tasks.
    return alerts_df.orderBy("inserted_at", F.spark_partition_id())


def summarize_card_alerts(payments: DataFrame, time_range: TimeRange) -> DataFrame:
    """Summarize each card with alerts in ``time_range``, including its spending across all of ``payments``."""
    is_alert = is_flagged() & time_range.holds()

    def when_alert(name: str) -> Column:
        return F.when(is_alert, F.col(name))

    card_summaries = payments.groupBy("cc_num").agg(
        F.count_if(is_alert).alias("alerts"),
        finite_sum(when_alert("amt")).alias("alert_amount"),
        F.max(when_alert("fraud_probability")).alias("max_probability"),
        F.min(when_alert("trans_date_trans_time")).alias("first_time"),
        F.max(when_alert("trans_date_trans_time")).alias("last_time"),
        F.count("*").alias("card_transactions"),
        F.avg(F.when(~is_flagged(), finite("amt"))).alias("usual_amount"),
    )
    return card_summaries.filter(F.col("alerts") > 0)


def heat_map(payments: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Count payments by the grid cell of the cardholder's home, keeping only cells with a flagged payment."""
    valid_coords_df = payments.filter(
        F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    )
    cell_cols = (
        F.floor(F.col(axis) * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "lon")
    )
    cell_counts = (
        valid_coords_df.groupBy(*cell_cols).agg(*counts()).filter(F.col("frauds") > 0)
    )
    flagged_share = F.col("frauds") / F.col("transactions")
    return cell_counts.select(
        "cell_lat",
        "cell_lon",
        "frauds",
        "transactions",
        flagged_share.alias("flagged_share"),
    )


def amount_cells(payments: DataFrame, time_col: ColumnOrName) -> DataFrame:
    """Pre-aggregate counts by ``time_col`` and the bins of both histograms. All count panels derive from these."""
    return payments.groupBy(time_col, *_histogram_bin_columns()).agg(*counts())


def amount_panels(cell_counts: DataFrame) -> DataFrame:
    """Roll up ``amount_cells`` output into both histograms, as ``PANEL_COUNT`` rows."""
    return _sum_panels(_explode_panel_counts(cell_counts, _amount_buckets()))


def count_panels(payments: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Compute all six count panels in one scan, as ``PANEL_COUNT`` rows. Both totals are included even when 0."""
    return count_panels_from_cells(
        amount_cells(payments, bucket_millis("inserted_at", step_seconds).alias("t"))
    )


def count_panels_from_cells(cell_counts: DataFrame) -> DataFrame:
    """Roll up ``amount_cells`` output into the six count panels. ``t`` is the bucket start in epoch milliseconds."""
    total_bucket = F.lit("all")
    time_bucket = F.col("t").cast("string")
    totals = {
        "total": (total_bucket, "transactions"),
        "detected": (total_bucket, "frauds"),
    }
    time_series = {
        "over_time": (time_bucket, "transactions"),
        "flagged_over_time": (time_bucket, "frauds"),
    }
    default_rows = (
        {"panel": panel, "bucket": "all", "transactions": 0} for panel in totals
    )
    partial_counts = _explode_panel_counts(
        cell_counts, totals | time_series | _amount_buckets()
    )
    return _sum_panels(
        union_by_name(
            partial_counts, create_literal_df(cell_counts.sparkSession, default_rows)
        )
    )


@built_once
def _histogram_bin_columns() -> list[Column]:
    return [
        ALL_AMOUNTS.index("amt").alias("bar"),
        FLAGGED_AMOUNTS.index("amt").alias("flagged_bar"),
    ]


@built_once
def _amount_buckets() -> dict[str, tuple[Column, str]]:
    return {
        "amounts": (ALL_AMOUNTS.label("bar"), "transactions"),
        "flagged_amounts": (FLAGGED_AMOUNTS.label("flagged_bar"), "frauds"),
    }


def _explode_panel_counts(
    cell_counts: DataFrame, panels: dict[str, tuple[Column, str]]
) -> DataFrame:
    """Explode each cell into per-panel partial counts, given each panel's bucket expression and count column."""
    panel_records = explode_records(
        {"panel": F.lit(panel), "bucket": bucket, "transactions": count}
        for panel, (bucket, count) in panels.items()
    )
    return cell_counts.select(panel_records).filter(F.col("transactions") > 0)


def _sum_panels(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("panel", "bucket").agg(
        F.sum("transactions").alias("transactions")
    )
