"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from spendloom.queries.snapshot import TABLE_SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _rows(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Return the rows as sorted pairs of an exact-match key (the serialized non-float values) and the floats."""
    rows = []
    for row in zip(*[column.to_pylist() for column in table.columns]):
        exact_values = [float if isinstance(value, float) else value for value in row]
        normalized = [
            value.isoformat() if hasattr(value, "isoformat") else value
            for value in exact_values
        ]
        rows.append(
            (repr(normalized), [value for value in row if isinstance(value, float)])
        )
    return sorted(rows)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order. Floats are compared approximately."""
    assert actual.column_names == expected.column_names
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    actual_counts, expected_counts = (
        Counter(key for key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:2]}\nmissing: {missing[:2]}"
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        if actual_floats != expected_floats:
            assert actual_floats == pytest.approx(
                expected_floats, rel=1e-9, abs=1e-9
            ), f"{actual_floats} in {key}"
