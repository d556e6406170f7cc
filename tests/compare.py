"""Compare Spark results with DuckDB results or plain rows, ignoring row order and floating-point error."""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from swipewatch.catalog import data_folder_jobs

Rows = DataFrame | pa.Table | Iterable[Sequence]


def collect_rows(result: Rows) -> list[tuple]:
    """Collect rows as tuples, converting timestamp columns to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return list(map(tuple, result))
    utc_columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result
    )
    return list(zip(*(column.to_pylist() for column in utc_columns)))


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df.select(column))]


def get_reference_sql(job_name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling `_sql` module, or None if there is none."""
    sql_module_name = f"{data_folder_jobs()[job_name].__module__}_sql"
    return (
        getattr(import_module(sql_module_name), job_name.upper(), None)
        if find_spec(sql_module_name)
        else None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual = sorted(collect_rows(actual), key=_order)
    expected = sorted(collect_rows(expected), key=_order)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _order(row: Sequence) -> tuple:
    """Return a sort key with exact values before floats, so floating-point error cannot reorder distinct rows."""
    exact_values = [
        str(value) for value in row if isinstance(value, int | str | date | None)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
