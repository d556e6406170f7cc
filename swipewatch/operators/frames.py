"""General-purpose DataFrame utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.columns import explode_records, alias_columns
from swipewatch.schemas import Columns, ddl


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one from ``createDataFrame``."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literal records, such as default rows for report groups with no data."""
    literals = (
        {name: F.lit(value) for name, value in record.items()} for record in records
    )
    return spark.range(0, 1, numPartitions=1).select(explode_records(literals))


def from_pandas(spark: SparkSession, rows: pd.DataFrame, schema: Columns) -> DataFrame:
    """Convert the ``schema`` columns of a small pandas DataFrame, such as a model's nodes, via a single Arrow table."""
    return spark.createDataFrame(
        pa.Table.from_pandas(rows[list(schema)], preserve_index=False), ddl(schema)
    )


def conform_to_schema(rows: DataFrame, schema: Columns) -> DataFrame:
    """Select only the ``schema`` columns, in order, and cast them to their declared types."""
    return rows.selectExpr(
        *(f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items())
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_splits(splits: dict[str, DataFrame]) -> DataFrame:
    """Union the splits, tagging each row with its split name in a leading ``data_split`` column."""
    return union_by_name(
        *(
            df.select(F.lit(split).alias("data_split"), "*")
            for split, df in splits.items()
        )
    )


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_by: Column,
    **aggregates: Column,
) -> DataFrame:
    """Keep one full row per key, selected by ``F.min_by`` or ``F.max_by``, and add any per-key ``aggregates``.

    Partial aggregation reduces the rows of a hot key before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    deduped_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), order_by).alias("_picked"),
        *alias_columns(aggregates),
    )
    return deduped_df.select(*keys, "_picked.*", *aggregates)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` while writing multiple outputs. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
