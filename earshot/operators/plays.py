"""Parse, filter and deduplicate stored rows into plays.

*Parsed rows* have a ``play_time``, which is null if the stored time is invalid, and may contain
duplicates. *Plays* are the distinct (listener, song, artist, timestamp) rows with a valid time.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions import evaluate_once
from earshot.functions.times import DAY, instant, utc_midnight, utc_date, week_start
from earshot.operators.joins import union_all
from earshot.operators.ordered import SlicedWindow, slice_by_time
from earshot.schemas import PLAY_KEY, TRACK_KEY

WEEK_DAYS = 7


def with_play_time(rows: DataFrame) -> DataFrame:
    """Add ``play_time`` from ``played_at``, which may be a string or a timestamp."""
    if not _has_string_timestamp(rows):
        return rows.withColumn("play_time", F.col("played_at"))
    return rows.withColumn("play_time", evaluate_once(instant(F.col("played_at"))))


def with_play_date(rows: DataFrame) -> DataFrame:
    """Add ``play_date``, the UTC date of ``play_time``."""
    return rows.withColumn("play_date", utc_date("play_time"))


def with_date_partitions(rows: DataFrame) -> DataFrame:
    """Add ``play_date`` and ``play_week`` (that week's Monday) for partitioning the stores."""
    return with_play_date(rows).withColumn("play_week", week_start("play_time"))


def filter_valid_times(rows: DataFrame) -> DataFrame:
    """Keep rows whose timestamp was parsed successfully."""
    return rows.filter(F.col("play_time").isNotNull())


def filter_invalid_times(rows: DataFrame) -> DataFrame:
    """Keep rows whose timestamp is missing or could not be parsed."""
    return rows.filter(F.col("play_time").isNull())


def deduplicate_plays(rows: DataFrame) -> DataFrame:
    """Return the distinct valid plays, regardless of how their timestamps were formatted."""
    return filter_valid_times(rows).select(*PLAY_KEY).distinct()


def merge_with_source_flags(**sources: DataFrame) -> DataFrame:
    """Union and deduplicate plays, adding a boolean presence flag named after each source."""
    flagged_dfs = [
        filter_valid_times(rows).select(
            *PLAY_KEY, *(F.lit(flag == source_name).alias(flag) for flag in sources)
        )
        for source_name, rows in sources.items()
    ]
    flags = [F.bool_or(flag).alias(flag) for flag in sources]
    return union_all(flagged_dfs).groupBy(*PLAY_KEY).agg(*flags)


def filter_known_artists(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null artist name."""
    return rows.filter(F.col("artist_name").isNotNull())


def with_known_track(rows: DataFrame) -> DataFrame:
    """Keep rows with non-null song and artist names."""
    return filter_known_artists(rows).filter(F.col("song_name").isNotNull())


def filter_from_date(rows: DataFrame, start_date: date) -> DataFrame:
    """Keep parsed rows on or after a UTC date.

    Every available time column is filtered, because Spark cannot derive one predicate from
    another: the week and date prune files, and timestamp strings are filtered in the scan before
    parsing. UTC offsets are under a day, so strings dated before the previous day cannot match.
    """
    if "play_week" in rows.columns:
        rows = rows.filter(F.col("play_week") > start_date - timedelta(weeks=1))
    if "play_date" in rows.columns:
        rows = rows.filter(F.col("play_date") >= start_date)
    if _has_string_timestamp(rows):
        rows = rows.filter(F.col("played_at") >= (start_date - DAY).isoformat())
    return rows.filter(F.col("play_time") >= utc_midnight(start_date))


def filter_before_date(rows: DataFrame, end_date: date) -> DataFrame:
    """Keep parsed rows before a UTC date, with the same pruning as :func:`filter_from_date`."""
    if "play_week" in rows.columns:
        rows = rows.filter(F.col("play_week") < end_date)
    if "play_date" in rows.columns:
        rows = rows.filter(F.col("play_date") < end_date)
    if _has_string_timestamp(rows):
        rows = rows.filter(F.col("played_at") < (end_date + DAY).isoformat())
    return rows.filter(F.col("play_time") < utc_midnight(end_date))


def filter_from_batch_start(
    rows: DataFrame, batch: DataFrame, time_col: str = "play_time"
) -> DataFrame:
    """Keep parsed rows on or after the batch's earliest date, or no rows if it has no dates."""
    (epoch_day,) = batch.agg(F.unix_date(utc_date(F.min(time_col)))).first()
    if epoch_day is None:
        return rows.limit(0)
    # A bad device clock could push the filter bounds outside Python's supported date range.
    return (
        filter_from_date(rows, date(1970, 1, 1) + epoch_day * DAY)
        if epoch_day > 0
        else rows
    )


def filter_to_batch_dates(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep parsed rows on the dates present in ``batch``, adding ``play_date`` if missing.

    The dates are collected first so the filter can be pushed down to the scan. The collect is
    bounded at one row per calendar day.
    """
    batch_dates = with_date_partitions(filter_valid_times(batch)).select(
        *map(F.unix_date, ["play_date", "play_week"])
    )
    week_by_day = dict(batch_dates.distinct().collect())
    epoch_days = list(week_by_day)
    if "play_week" in rows.columns:
        rows = rows.filter(F.unix_date("play_week").isin(set(week_by_day.values())))
    if epoch_days and _has_string_timestamp(rows):
        day_before = F.date_from_unix_date(F.lit(min(epoch_days) - 1))
        rows = rows.filter(F.col("played_at") >= day_before.cast("string"))
    dated_rows = rows if "play_date" in rows.columns else with_play_date(rows)
    return dated_rows.filter(F.unix_date("play_date").isin(epoch_days))


def get_trailing_plays(
    rows: DataFrame, as_of: date, lookback_days: int = WEEK_DAYS, closed: bool = False
) -> DataFrame:
    """Return the plays since midnight ``lookback_days`` days before ``as_of``.

    By default there is no upper bound, so plays from devices whose clocks run ahead still count.
    Set ``closed`` when reporting on a past week to end the range on ``as_of``, inclusive.
    """
    rows = filter_before_date(rows, as_of + DAY) if closed else rows
    return deduplicate_plays(
        filter_from_date(rows, as_of - timedelta(days=lookback_days))
    )


def number_plays(
    plays: DataFrame, output_col: str, start: int = 0, newest_first: bool = False
) -> DataFrame:
    """Number each listener's plays by time, then by song and artist with nulls last."""
    time_order = F.desc("play_time") if newest_first else F.asc("play_time")
    window = SlicedWindow(
        ["listener_id"], [time_order, *map(F.asc_nulls_last, TRACK_KEY)]
    )
    return window.number(
        slice_by_time(plays, "play_time", newest_first), output_col, start
    )


def _has_string_timestamp(rows: DataFrame) -> bool:
    return ("played_at", "string") in rows.dtypes
