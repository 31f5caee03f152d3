"""Helpers for comparing results as multisets of rows."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cartorio.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``, substituting any given in ``overrides``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if table in overrides:
                connection.register(table, overrides[table])
            else:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(sql))


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                f"{value:.6e}" if isinstance(value, float) else _sortable(value),
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _sortable(value):
    return repr(value) if isinstance(value, list | dict) else value


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a small tolerance."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert (
                actual_row == approx_row
            ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, **overrides: pa.Table
) -> None:
    expected = run_sql(sql, data_dir, **overrides)
    assert (
        actual.columns == expected.column_names
    ), f"found {actual.columns}, wanted {expected.column_names}"
    assert_rows(actual, to_sorted_tuples(expected))
