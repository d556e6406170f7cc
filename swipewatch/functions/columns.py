"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Explode each row into one row per record, where a record maps output names to columns."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def count_below(sorted_array: Column, max_size: int, value: Column) -> Column:
    """Count elements below ``value`` by binary search in an ascending array of at most ``max_size`` elements."""
    steps = F.lit([1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.try_element_at(sorted_array, index + step) < target, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    # Bind the value as a lambda argument so that it is evaluated once per row instead of once per step.
    return F.transform(F.array(value), binary_search)[0]


def built_once[Built](build: Callable[[], Built]) -> Callable[[], Built]:
    """Cache the column expressions returned by ``build`` for the lifetime of the SparkContext.

    Every column operation is a JVM call, and a stream rebuilds its plan for each micro-batch.
    """
    cached_build = lru_cache(maxsize=1)(lambda sc: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))
