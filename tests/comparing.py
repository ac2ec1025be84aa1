"""Helpers for comparing Spark results with DuckDB query results and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, tables_dir: str) -> pa.Table:
    """Run a query in DuckDB with the source tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _sort_key(row: Sequence) -> tuple:
    non_numeric = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, (int, float))
    ]
    integers = [value for value in row if isinstance(value, int)]
    rounded_floats = [
        math.inf if math.isnan(value) else float(f"{value:.9g}")
        for value in row
        if isinstance(value, float)
    ]
    return non_numeric, integers, rounded_floats, [value is None for value in row]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}; (found, wanted): {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (found, wanted): {mismatches[:3]}"


def _column_names_and_types(table: pa.Table) -> list[tuple[str, str]]:
    types = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.schema.names, types))


def assert_matches_sql(df: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, tables_dir)
    assert _column_names_and_types(actual) == _column_names_and_types(
        expected
    ), f"{_column_names_and_types(actual)} instead of {_column_names_and_types(expected)}"
    assert_rows(actual, to_tuples(expected))
