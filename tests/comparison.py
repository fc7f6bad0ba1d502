"""Compare Spark results with DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from opslake.sources.exports import export_path
from opslake.sources.schemas import ALL_EXPORTS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each export found in `data_dir`."""
    connection = duckdb.connect()
    for export in ALL_EXPORTS:
        path = Path(export_path(data_dir, export))
        if path.exists():
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(parquet_path)).create_view(export.name)
    return connection


def _arrow_to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in DataFrame order, optionally selecting only `columns`."""
    return _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def _row_sort_key(row: Sequence[Any]) -> tuple:
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence[Any]] | DataFrame) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else list(map(tuple, expected))
    )
    actual_rows = sorted(collect_rows(df), key=_row_sort_key)
    expected_rows = sorted(expected_rows, key=_row_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}\ninstead of {expected_row}\namong {len(actual_rows)} rows for {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that `df` matches the DuckDB query's schema and rows, and return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        actual = connection.from_arrow(df.limit(0).toArrow())
        assert (actual.columns, actual.types) == (
            expected.columns,
            expected.types,
        ), f"{actual.columns} {actual.types} instead of {expected.columns} {expected.types}"
        expected_rows = _arrow_to_tuples(expected.to_arrow_table())
    assert_rows(df, expected_rows)
    return len(expected_rows)
