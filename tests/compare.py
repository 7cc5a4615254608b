"""Helpers for comparing a DataFrame with DuckDB results or expected rows, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        files = table if table.is_file() else table / "*.parquet"
        connection.read_parquet(str(files)).create_view(table.stem)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with structs as dicts and timestamps in UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_ordered_changes(changes: DataFrame) -> list[tuple]:
    """Collect a changelog's (key, value) pairs, ordered by position and then by key."""
    rows = (
        changes.orderBy("seq", "sub", "key")
        .select("key", "value")
        .toArrow()
        .to_pylist()
    )
    return [(row["key"], row["value"]) for row in rows]


def assert_rows(df: DataFrame, expected, *columns: str) -> None:
    _assert_equal(collect_sorted_rows(df, *columns), sorted(expected, key=_sort_key))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert df.schema.simpleString() == expected_schema, expected_schema
    _assert_equal(collect_sorted_rows(df), _to_sorted_rows(expected))


def _to_sorted_rows(table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats last, so that rounding differences do not reorder rows."""
    non_floats = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_floats, [value for value in row if isinstance(value, float)]


def _assert_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_with_tolerance, expected_row)), (
                actual_row,
                expected_row,
            )
    assert len(actual) == len(expected), (len(actual), len(expected))


def _with_tolerance(value):
    return (
        pytest.approx(value, rel=1e-7, abs=1e-7) if isinstance(value, float) else value
    )
