"""Helpers for comparing job output with DuckDB reference results computed from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_reference_sql(query: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query with each extract in `source_dir` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("shop_*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order. Using Arrow keeps timestamps independent of the system time zone."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def sorted_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last."""
    return sorted(
        as_tuples(rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, in_order: bool = False
) -> None:
    """Assert that column names and rows match. Floats are compared with a tolerance, all other values exactly."""
    assert actual.schema.names == expected.schema.names
    collect_rows = as_tuples if in_order else sorted_tuples
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
