"""Helpers for comparing Spark results with expected rows and SQL definitions."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from postpulse.plans.definitions import load_sql_definition
from postpulse.sources.schemas import SCHEMAS_BY_TABLE

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS_BY_TABLE:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    rel_tol: float = 1e-7,
    abs_tol: float = 1e-11,
) -> None:
    """Assert that both inputs have the same rows, ignoring order. Tolerances apply only to floats."""
    actual_rows = _collect_sorted_rows(actual)
    expected_rows = _collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=rel_tol, abs_tol=abs_tol)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match its SQL definition when run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql_definition(name))
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            result.dtypes == expected_dtypes
        ), f"found {result.dtypes}, expected {expected_dtypes}"
        assert_rows_equal(result, expected.fetchall())


def _collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def floats_last_sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=floats_last_sort_key)
