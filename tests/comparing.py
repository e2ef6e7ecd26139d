"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lendscope.schema import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return left == right


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by a relative ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _values_match(
            row, expected_row, tolerance
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual_df`` has the same columns, types and rows as the DuckDB result for ``sql``."""
    expected = run_sql(data_dir, sql)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert (
        actual_df.schema.simpleString() == schema.simpleString()
    ), f"expected {schema.simpleString()}"
    assert_same_rows(collect_rows(actual_df), collect_rows(expected))
