"""Test helpers for comparing a Spark result with the DuckDB reference query of the same name."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from claimyard.queries.sql import load_sql
from claimyard.sources.warehouse import SCHEMAS

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "map(varchar, varchar)": "map<string,string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each warehouse table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_sql(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(duckdb_type).lower(), str(duckdb_type).lower())
            for duckdb_type in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types)), list(
            zip(expected.columns, expected_types)
        )
        expected_rows = expected.fetchall()
    assert_same_rows(result_df.collect(), expected_rows)
    return len(expected_rows)


def fetch_sql_rows(
    query_name: str, data_dir: str, columns: Sequence[str] = ("*",)
) -> list[tuple]:
    """Run the named DuckDB query and return its rows."""
    with connect(data_dir) as connection:
        return (
            connection.sql(load_sql(query_name)).project(", ".join(columns)).fetchall()
        )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order. Floats are compared with a tolerance, all other values exactly."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> list[str]:
    def normalize_value(value: object) -> str:
        if isinstance(value, float):
            return f"{value + 0.0:.5e}"
        return repr(sorted(value.items()) if isinstance(value, dict) else value)

    return [normalize_value(value) for value in row]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
