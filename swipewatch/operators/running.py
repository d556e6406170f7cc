"""Running aggregates and row numbers over groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.columns import ColumnOrName, as_column, alias_columns
from swipewatch.operators.frames import union_by_name

THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
BEFORE_CURRENT = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of ``value`` through the current row, before it, or over the whole group."""

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    reach: Literal["through", "before", "all"] = "through"


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk_number: Column,
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates per ``keys`` group without shuffling an entire group to one task.

    ``chunk_number`` splits each group into contiguous ranges of ``order``. Each chunk is preceded by one
    carry-in row that aggregates all earlier chunks, so a window over a single chunk gives exact results.
    ``rows`` is evaluated twice and must be deterministic.
    """
    group_window = Window.partitionBy(*keys)
    prior_chunks_window = group_window.orderBy("_piece").rowsBetween(*BEFORE_CURRENT)
    chunk_window = Window.partitionBy(*keys, "_piece").orderBy(
        F.desc_nulls_last("_is_lead_in"), *order
    )

    chunk_aggs = {}
    carry_in_columns = {}
    result_columns = {}
    for name, aggregate in columns.items():
        chunk_aggs[name] = aggregate.combine(name)
        frame = chunk_window.rowsBetween(
            *(BEFORE_CURRENT if aggregate.reach == "before" else THROUGH_CURRENT)
        )
        if aggregate.reach == "all":
            carry_in_columns[name], result_columns[name] = chunk_aggs[name].over(
                group_window
            ), F.first(name).over(frame)
        else:
            carry_in_columns[name], result_columns[name] = chunk_aggs[name].over(
                prior_chunks_window
            ), chunk_aggs[name].over(frame)

    rows = rows.withColumns(
        {"_piece": chunk_number}
        | {name: as_column(aggregate.value) for name, aggregate in columns.items()}
    )
    carry_in_rows = (
        rows.groupBy(*keys, "_piece")
        .agg(*alias_columns(chunk_aggs))
        .withColumns(carry_in_columns | {"_is_lead_in": F.lit(True)})
    )
    return (
        union_by_name(rows, carry_in_rows)
        .withColumns(result_columns)
        .filter(F.isnull("_is_lead_in"))
        .drop("_piece", "_is_lead_in")
    )


def with_row_index(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk_number: Column,
    name: str,
) -> DataFrame:
    """Add a zero-based row index per group as column ``name``. See ``with_running_aggregates`` for the other arguments."""
    numbered = with_running_aggregates(
        rows, keys, order, chunk_number, **{name: RunningAggregate(F.sum, F.lit(1))}
    )
    return numbered.withColumn(name, F.col(name) - 1)
