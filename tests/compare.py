"""Assertions for comparing Spark results with SQL query results or hand-written rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from funnelworks.sources.tables import SCHEMAS, table_path

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view over each raw table."""
    connection = duckdb.connect()
    for name in (*SCHEMAS, "campaign_dict"):
        path = Path(table_path(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _sort_key(row: Sequence[object]) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: Iterable[Sequence[object]], expected: Iterable[Sequence[object]]
) -> None:
    """Assert that both inputs contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_dtypes = [
            (name, SPARK_TYPES.get(str(dtype), dtype))
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"got {result.dtypes}, expected {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())
