"""Helpers for comparing a Spark DataFrame with the result of a DuckDB query."""

from collections import Counter

import duckdb
import pyarrow as pa

from orderhouse.sources.snapshot import TABLE_SCHEMAS, table_path


def open_snapshot(data_dir):
    conn = duckdb.connect()
    conn.sql("SET enable_progress_bar = false")
    conn.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        conn.read_parquet(table_path(data_dir, name)).create_view(name)
    return conn


def assert_same_result(df, conn, sql, ordered=False):
    """Assert that column names, types and rows match, comparing floats to 9 significant digits."""
    actual = df.toArrow()
    expected = conn.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    actual, expected = _rows(actual), _rows(expected)
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert (list(extra)[:3], list(missing)[:3]) == ([], [])
    if ordered:
        assert actual == expected


def _column_types(table):
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _rows(table):
    return list(zip(*(_values(column) for column in table.columns)))


def _values(column):
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(column.type):
        return [
            None if value is None else f"{value:.9g}" for value in column.to_pylist()
        ]
    return column.to_pylist()
