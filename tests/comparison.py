"""Helpers for comparing Spark results against DuckDB."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa

TABLES = (
    "play_history",
    "play_archive",
    "play_log",
    "feed_pages",
    "backfill_pages",
    "feed_payloads",
    "recipients",
    "erasure_requests",
)


def run_sql(query: str, snapshot_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables of a snapshot."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(f"{snapshot_dir}/{table}.parquet").create_view(
                table
            )
        return pa.table(connection.sql(query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual_naive = _strip_timezones(actual)
    expected_naive = _strip_timezones(expected)
    assert actual_naive.schema.names == expected_naive.schema.names
    assert actual_naive.schema.types == expected_naive.schema.types
    for row, expected_row in zip(
        _sorted_rows(actual_naive), _sorted_rows(expected_naive), strict=False
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert actual_naive.num_rows == expected_naive.num_rows


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types, strict=True)))


def _sorted_rows(table: pa.Table) -> Iterable[tuple]:
    sorted_table = table.sort_by([(name, "ascending") for name in table.schema.names])
    return zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-12)
    return value == other
