"""Helpers for comparing Spark results with DuckDB queries or explicit expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cohortlens.schemas import TABLE_SCHEMAS


def load_into_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each table in `folder` loaded under the same name."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            file_pattern = str(path / "*.parquet" if path.is_dir() else path)
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)", [file_pattern]
            )
    return connection


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def _exact_sort_key(value):
    if isinstance(value, tuple):
        return tuple(map(_exact_sort_key, value))
    return "float" if isinstance(value, float) else repr(value)


def _float_sort_key(value, precision: int):
    if isinstance(value, tuple):
        return tuple(_float_sort_key(item, precision) for item in value)
    return f"{value + 0.0:.{precision}g}" if isinstance(value, float) else ""


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that aligns matching rows despite floating-point error."""
    return _exact_sort_key(row), _float_sort_key(row, 6), _float_sort_key(row, 17)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    left, right = (
        sorted(map(plain, rows), key=_row_sort_key) for rows in (actual_rows, expected)
    )
    mismatches = [pair for pair in zip(left, right) if not _values_match(*pair)]
    assert len(left) == len(
        right
    ), f"{len(left)} rows, not {len(right)}: {mismatches[:3]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ: {mismatches[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that column names and rows match the result of `sql` on the tables in `folder`."""
    with load_into_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())
