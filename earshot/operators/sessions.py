"""Sessionization: group consecutive plays that are at most an inactivity gap apart.

Plays are never sorted. They are aggregated into *spans*, time buckets as long as the gap, so all
plays in a span belong to one session. A listener has at most 48 half-hour spans a day, so the
window that merges spans into sessions is bounded by the date range rather than the play count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import time_slot, is_within_gap
from earshot.operators.ordered import preceding_rows_window

SESSION_GAP = timedelta(minutes=30)


def with_span(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``span``, the index of each play's time bucket."""
    return plays.withColumn("span", time_slot("play_time", gap))


def spans(
    plays: DataFrame, gap: timedelta = SESSION_GAP, *extra_keys: str
) -> DataFrame:
    """Return ``first_play``, ``last_play`` and the count of ``plays`` per listener and span."""
    return (
        with_span(plays, gap)
        .groupBy("listener_id", "span", *extra_keys)
        .agg(
            F.min("play_time").alias("first_play"),
            F.max("play_time").alias("last_play"),
            F.count("*").alias("plays"),
        )
    )


def merge_intervals(intervals: DataFrame, *by: str) -> DataFrame:
    """Merge listening intervals into one row per listener and ``by`` key."""
    return intervals.groupBy("listener_id", *by).agg(
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        F.sum("plays").alias("plays"),
    )


def with_session_no(intervals: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Assign each listening interval a ``session_no``, starting from 1 for each listener.

    An interval is a span or a previously computed session. Intervals may overlap or be nested.
    """
    preceding_window = preceding_rows_window(["listener_id"], ["first_play"])
    is_session_start = ~is_within_gap(
        F.max("last_play").over(preceding_window), "first_play", gap
    )
    running_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        intervals.withColumn("starts", is_session_start)
        .withColumn("session_no", F.count_if("starts").over(running_window))
        .drop("starts")
    )
