"""Time series aggregations. Buckets are aligned to the epoch, and empty buckets are omitted."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.columns import explode_records
from swipewatch.functions.numbers import floor_div, round_down
from swipewatch.functions.times import (
    bucket_millis,
    timedelta_to_micros,
    wall_clock_as_utc,
)
from swipewatch.operators.panels import (
    COUNTS,
    RANGE_LENGTH,
    REFRESH_SECONDS,
    STEP_SECONDS,
    TimeRange,
    counts,
)


def time_series(
    payments: DataFrame, step_seconds: int = STEP_SECONDS, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``transactions`` and ``frauds`` per ``inserted_at`` bucket. ``t`` is the bucket start in epoch milliseconds."""
    return payments.groupBy(
        *by, bucket_millis("inserted_at", step_seconds).alias("t")
    ).agg(*counts())


def count_by_time_buckets(
    df: DataFrame,
    time_column: str,
    steps: Sequence[int],
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Count rows per time bucket for each bucket size in ``steps`` (seconds). Naive timestamps are treated as UTC."""
    timestamp = (
        wall_clock_as_utc(time_column)
        if dict(df.dtypes)[time_column] == "timestamp_ntz"
        else F.col(time_column)
    )
    df = df.filter(
        time_range.holds(timestamp) if time_range else F.isnotnull(time_column)
    )
    base_counts = df.groupBy(
        bucket_millis(timestamp, math.gcd(*steps)).alias("start")
    ).count()
    buckets = explode_records(
        {"step_seconds": F.lit(step), "t": round_down("start", 1000 * step)}
        for step in set(steps)
    )
    return (
        base_counts.select(buckets, "count")
        .groupBy("step_seconds", "t")
        .agg(F.sum("count").alias("row_count"))
    )


def last_values(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest counts and the latest non-zero fraud count for each ``time_series`` group."""
    frauds, flagged_t = (
        F.when(F.col("frauds") > 0, F.col(name)) for name in ("frauds", "t")
    )
    return series.groupBy(*by).agg(
        F.max("t").alias("last_t"),
        F.max_by("transactions", "t").alias("last_transactions"),
        F.max_by(frauds, "t").alias("last_frauds"),
        F.max(flagged_t).alias("last_flagged_t"),
        F.max_by(frauds, flagged_t).alias("last_not_null_frauds"),
    )


def sliding_totals(
    payments: DataFrame,
    window_duration: timedelta = RANGE_LENGTH,
    slide_seconds: int = REFRESH_SECONDS,
) -> DataFrame:
    """Compute sliding-window transaction and fraud counts every ``slide_seconds``, without duplicating rows per refresh.

    A row enters the window at one refresh and exits at another. Refreshes are numbered from the epoch and grouped
    into blocks of one window duration; a row spans at most two blocks, and each block is summed independently.
    """
    deltas = _changes_per_refresh(
        payments,
        timedelta_to_micros(window_duration),
        timedelta_to_micros(timedelta(seconds=slide_seconds)),
    )
    block_window = Window.partitionBy("block").orderBy("refresh")
    totals = {name: F.sum(name).over(block_window) for name in COUNTS}
    return (
        deltas.withColumns(totals | {"until": F.lead("refresh").over(block_window) - 1})
        .filter(F.col("transactions") > 0)
        .withColumn("refresh", F.explode(F.sequence("refresh", "until")))
        .select(
            F.timestamp_seconds(F.col("refresh") * slide_seconds).alias("refresh_at"),
            *COUNTS
        )
    )


def _changes_per_refresh(
    payments: DataFrame, window_micros: int, slide_micros: int
) -> DataFrame:
    """Return the ``COUNTS`` deltas per ``block`` and ``refresh``. Each block's running total starts and ends at 0."""
    block_size = window_micros // slide_micros + 1
    inserted_micros = F.unix_micros("inserted_at")
    entry_refresh = F.col("enters")
    exit_refresh = F.col("leaves")
    block = F.col("block")
    interval_counts = payments.groupBy(
        (floor_div(inserted_micros - 1, slide_micros) + 1).alias("enters"),
        (floor_div(inserted_micros + window_micros, slide_micros) + 1).alias("leaves"),
    ).agg(*counts())
    delta_events = [
        {"refresh": F.greatest(entry_refresh, block), "sign": F.lit(1)},
        {"refresh": F.least(exit_refresh, block + block_size), "sign": F.lit(-1)},
    ]
    return (
        interval_counts.filter(entry_refresh < exit_refresh)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    round_down(entry_refresh, block_size),
                    exit_refresh - 1,
                    F.lit(block_size),
                )
            ),
        )
        .select("*", explode_records(delta_events))
        .groupBy("block", "refresh")
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in COUNTS))
    )
