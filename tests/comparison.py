"""Helpers for comparing a DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns and rows match the query result, in any row order, with float tolerance."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(query)
        assert df.columns == result.columns
        expected = _normalize_and_sort_rows(result.fetchall())
    actual = _normalize_and_sort_rows(row.values() for row in df.toArrow().to_pylist())
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_and_sort_rows(rows) -> list[tuple]:
    normalized = [tuple(map(_strip_timezone, row)) for row in rows]
    return sorted(
        normalized,
        key=lambda row: repr(sorted(row, key=lambda v: isinstance(v, float))),
    )


def _strip_timezone(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
