"""Charts and counts that are updated incrementally as pages land.

Each micro-batch is deduplicated as a static DataFrame, so duplicates are reduced before the shuffle,
and added to a side table of distinct plays. Groups with new plays are then recomputed.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.times import DAY, slot_start, utc_date, is_within_gap
from earshot.operators import charts, feed
from earshot.operators.joins import null_safe_join
from earshot.operators.plays import (
    WEEK_DAYS,
    filter_from_date,
    filter_from_batch_start,
    filter_known_artists,
)
from earshot.operators.ranking import first_per_group
from earshot.schemas import PLAY_KEY
from earshot.session import materialize_to_parquet
from earshot.sources import landing
from earshot.sources.history import DistinctPlaysTable
from earshot.sources.tables import KeyedTable, MergeOnReadTable
from earshot.streaming.runner import start

_WINDOW_KEY = ["window_start", "artist_name"]


def live_charts_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the weekly listener charts. Totals only grow, so a rank's highest is its latest."""

    def get_top_entry_per_rank(entries: DataFrame) -> DataFrame:
        return first_per_group(
            entries, ["listener_id", "chart", "rank"], [F.desc("total"), "name"]
        )

    schema = "listener_id bigint, chart string, rank int, name string, total bigint"
    return MergeOnReadTable(spark, path, schema, get_top_entry_per_rank)


def artist_windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the play and listener counts per window and artist, partitioned by start ``day``."""
    schema = "window_start timestamp, artist_name string, plays bigint, listeners bigint, day date"
    return KeyedTable(spark, path, schema, _WINDOW_KEY, "day")


def stream_charts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    as_of: date,
    length: int = charts.CHART_LENGTH,
    drain: bool = False,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Maintain each listener's charts for the trailing week relative to ``as_of``.

    Each ``as_of`` date needs its own checkpoint and target. Charts never shrink, so no deletes are
    needed: an entry that drops out is replaced by the new entry at its rank.
    """
    table = live_charts_table(spark, target)
    seen_plays = DistinctPlaysTable(spark, f"{target}/_seen")

    def write_batch(items: DataFrame, label: str) -> None:
        affected_listeners = materialize_to_parquet(
            seen_plays.add(items, label).select("listener_id").distinct()
        )
        listener_plays = null_safe_join(
            seen_plays.read(), affected_listeners, ["listener_id"], "semi"
        )
        table.update(charts.build_charts(listener_plays, length), label)

    items = feed.flatten_with_play_time(
        landing.PAGES.stream(spark, source, batch_bytes)
    )
    week_items = filter_from_date(items, as_of - timedelta(days=WEEK_DAYS))
    return start(week_items.select(*PLAY_KEY), write_batch, checkpoint, drain)


def stream_windows(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    width: timedelta = feed.POLL_INTERVAL,
    lateness: timedelta = DAY,
    drain: bool = False,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Maintain exact distinct play and listener counts per artist and event-time window.

    A play is counted if its page was fetched between the play time and ``lateness`` after it. This
    is evaluated per row, so results do not depend on batch boundaries or page order.
    """
    table = artist_windows_table(spark, target)
    seen_plays = DistinctPlaysTable(spark, f"{target}/_seen")
    window_cols = {"window_start": slot_start("play_time", width)}

    def write_batch(items: DataFrame, label: str) -> None:
        affected_keys = materialize_to_parquet(
            seen_plays.add(items, label)
            .withColumns(window_cols)
            .select(*_WINDOW_KEY)
            .distinct()
        )
        recent_plays = filter_from_batch_start(
            seen_plays.read(), affected_keys, "window_start"
        ).withColumns(window_cols)
        counts_df = (
            null_safe_join(recent_plays, affected_keys, _WINDOW_KEY, "semi")
            .groupBy(*_WINDOW_KEY)
            .agg(
                F.count("*").alias("plays"),
                F.count_distinct("listener_id").alias("listeners"),
            )
        )
        table.upsert(counts_df.withColumn("day", utc_date("window_start")), label)

    items = filter_known_artists(
        feed.flatten_with_play_time(landing.PAGES.stream(spark, source, batch_bytes))
    )
    play_time = F.col("play_time")
    fetched_at = F.col("fetched_at")
    on_time_items = items.filter(
        (play_time <= fetched_at) & is_within_gap(play_time, fetched_at, lateness)
    )
    return start(on_time_items.select(*PLAY_KEY), write_batch, checkpoint, drain)
