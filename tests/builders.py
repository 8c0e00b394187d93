"""Helpers for building small test inputs and collecting results. All data is synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot import schemas
from earshot.operators.plays import deduplicate_plays, with_play_time

DAY = "2024-08-22"


def text(time_str: str | None) -> str | None:
    """Expand ``HH:MM`` to an ISO 8601 timestamp on ``DAY``. Return other values unchanged."""
    return (
        f"{DAY}T{time_str}:00.000Z"
        if time_str and len(time_str) == 5 and time_str[2] == ":"
        else time_str
    )


def make_timestamp(time_str: str) -> datetime:
    """Parse ``HH:MM`` (see :func:`text`) or an ISO 8601 string into a UTC datetime."""
    return datetime.fromisoformat(text(time_str)).astimezone(UTC)


def item(
    played_at: str | None, song: str | None = "Rain", *artists: str | None
) -> dict:
    """Build a feed item."""
    credits = [{"name": name} for name in artists or ["Ash"]]
    return {"track": {"name": song, "artists": credits}, "played_at": text(played_at)}


def make_page(
    listener: int, page_seq: int, *items: dict | str | None, fetched: str = "23:00"
) -> tuple:
    """Build a feed page row. A string item is shorthand for a default item played at that time."""
    feed_items = [item(entry) if isinstance(entry, str) else entry for entry in items]
    return listener, page_seq, make_timestamp(fetched), feed_items


def make_payload(*items: dict | None) -> str:
    """Serialize feed items as a raw JSON response."""
    return json.dumps({"items": items})


def make_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return SparkSession.active().createDataFrame(table, struct)


def pages(*rows: tuple) -> DataFrame:
    """Create a DataFrame from :func:`make_page` rows."""
    return make_df(schemas.FEED_PAGES, rows)


def make_history(*rows: tuple) -> DataFrame:
    """Timed rows from ``(listener, song, artist, time)`` tuples."""
    raw_rows = [(*row[:3], text(row[3])) for row in rows]
    return with_play_time(make_df(schemas.PLAY_HISTORY, raw_rows))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def collect_times(df: DataFrame, column: str = "play_time") -> list[str]:
    """Collect a timestamp column in chronological order, formatted as ``HH:MM``."""
    return [time.strftime("%H:%M") for time in collect_values(df, column)]


def plays(*rows: tuple) -> DataFrame:
    """Build deduplicated plays from :func:`make_history` tuples."""
    return deduplicate_plays(make_history(*rows))


def january_timestamp(day: int, seconds: float = 0) -> str:
    """Return the ISO 8601 timestamp ``seconds`` into a day of January 2024. Day 1 is a Monday."""
    return (datetime(2024, 1, 1, tzinfo=UTC) + timedelta(day - 1, seconds)).isoformat()


def january_date(day: int) -> date:
    """Return the date part of :func:`january_timestamp`."""
    return make_timestamp(january_timestamp(day)).date()
