"""Parsing, bucketing and formatting of play timestamps.

Days, weeks and hours are UTC. They are computed from the epoch, so no result depends on the
session's time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONED_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d(?::\d\d)?)\z"
)


def instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a zone offset, returning null for any other input.

    The pattern rejects the looser formats that a cast accepts, and the cast rejects invalid
    dates, times and offsets.
    """
    return F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def date_prefix(text: Column | str) -> Column:
    """Return the first ten characters of a timestamp string: its date in the original zone."""
    return F.substring(text, 1, 10)


def written_date(text: Column | str) -> Column:
    """Parse :func:`date_prefix` as a date, returning null if it is invalid."""
    prefix = date_prefix(text)
    return F.when(prefix.rlike(_DATE_PATTERN), prefix.try_cast("date"))


def time_slot(time: Column | str, interval: timedelta) -> Column:
    """Return the bucket index of ``time``: the number of whole intervals since the epoch."""
    return F.floor(F.unix_seconds(time) / interval.total_seconds())


def slot_start(time: Column | str, interval: timedelta) -> Column:
    """Truncate ``time`` to the start of its ``interval`` bucket."""
    return F.timestamp_seconds(
        time_slot(time, interval) * int(interval.total_seconds())
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_slot(time, HOUR), 24).cast("int")


def week_start(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing a timestamp."""
    return F.trunc(utc_date(time), "week")


def utc_text(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffffZ``."""

    def format_component(value: Column, modulus: int, width: int) -> Column:
        return F.lpad(F.pmod(value, modulus).cast("string"), width, "0")

    time_part = F.concat_ws(
        ":",
        format_component(time_slot(time, HOUR), 24, 2),
        format_component(time_slot(time, timedelta(minutes=1)), 60, 2),
        format_component(F.unix_seconds(time), 60, 2),
    )
    fraction = format_component(F.unix_micros(time), 1_000_000, 6)
    date_part = utc_date(time).cast("string")
    return F.concat(date_part, F.lit("T"), time_part, F.lit("."), fraction, F.lit("Z"))


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    """Shift ``time`` by exactly ``offset``, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def is_within_gap(start: Column | str, end: Column | str, max_gap: timedelta) -> Column:
    """Return whether ``end`` is at most ``max_gap`` after ``start``; false if either is null."""
    return F.coalesce(
        F.unix_micros(end) - F.unix_micros(start) <= to_micros(max_gap), F.lit(False)
    )


def timestamp_literal(time: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return F.lit(time if time.tzinfo else time.replace(tzinfo=UTC))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of a UTC date."""
    return timestamp_literal(datetime(day.year, day.month, day.day))


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()
