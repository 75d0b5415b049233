"""Helpers to compare results as multisets of rows and to query a dataset with DuckDB."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bookwright.sources.dataset import TABLE_SCHEMAS, table_path


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the dataset's tables and return the rows."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table().to_pylist()


def _sort_key(row: dict) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder the rows."""
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value.astimezone(UTC) if isinstance(value, datetime) else value)
        for value in values
        if not isinstance(value, float)
    ]
    floats = [value for value in values if isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), 0.0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that both have the same columns and rows, counting duplicates and ignoring order."""
    actual_rows = sorted(
        records(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"\n{left}\n{right}"
    assert len(actual_rows) == len(expected_rows)
