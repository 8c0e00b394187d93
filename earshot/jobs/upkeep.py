"""Maintenance jobs that compact, repair, merge and export the stores."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.names import blank_to_null, nulls_last
from earshot.functions.times import utc_text
from earshot.operators import feed, log_records, tracks
from earshot.operators.joins import null_safe_join
from earshot.operators.plays import (
    deduplicate_plays,
    number_plays,
    filter_to_batch_dates,
    merge_with_source_flags,
    filter_valid_times,
    with_date_partitions,
    with_play_date,
    with_play_time,
)
from earshot.schemas import DATED_PLAYS, PLAY_KEY, STORED_PLAYS, TRACK_KEY
from earshot.session import cached, checkpoint
from earshot.sources.archive import Archive
from earshot.sources.csv_log import CsvLog
from earshot.sources.history import History, DistinctPlaysTable
from earshot.sources.quarantine import (
    Quarantine,
    build_log_rejects,
    build_invalid_time_rejects,
)
from earshot.sources.tables import KeyedTable, MergeOnReadTable, Table

log = logging.getLogger(__name__)

_PLAY_KEY = ("listener_id", "play_time")
_DAILY_COUNT_KEY = ("listener_id", "play_date", "artist_name")


def canonical_table(spark: SparkSession, path: str) -> Table:
    """Return the table of distinct plays, each with its minimum ``played_at`` and row count."""
    return Table(
        spark, path, f"{DATED_PLAYS}, played_at string, copies bigint", "play_date"
    )


def consolidated_table(spark: SparkSession, path: str) -> Table:
    """Return the table of plays from all stores, with a presence flag per source."""
    source_flags = "in_history boolean, in_archive boolean, in_log boolean"
    return Table(spark, path, f"{STORED_PLAYS}, {source_flags}", "play_week")


def keyed_plays_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of plays keyed by listener and timestamp."""
    return KeyedTable(spark, path, DATED_PLAYS, _PLAY_KEY, "play_date")


def daily_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of play counts keyed by listener, date and artist."""
    schema = "listener_id bigint, play_date date, artist_name string, plays bigint, added bigint"
    return KeyedTable(spark, path, schema, _DAILY_COUNT_KEY, "play_date")


def tracks_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the track metadata table. Fields are timestamped so merges keep the latest value."""
    metadata_fields = (
        "{} struct<seen: timestamp, value: {}>".format(*x)
        for x in tracks.METADATA_TYPES.items()
    )
    schema = f"song_name string, artist_name string, {', '.join(metadata_fields)}"
    timestamp_fields = "first_seen timestamp, last_seen timestamp"
    return MergeOnReadTable(
        spark, path, f"{schema}, {timestamp_fields}", tracks.combine
    )


def write_canonical(history: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Overwrite ``target`` with the history's deduplicated plays, partitioned by date."""
    spark = history.sparkSession
    Quarantine(spark, quarantine).add(build_invalid_time_rejects(history, "history"))
    plays = (
        filter_valid_times(history)
        .groupBy(*PLAY_KEY)
        .agg(F.min("played_at").alias("played_at"), F.count("*").alias("copies"))
    )
    table = canonical_table(spark, target)
    table.replace(with_play_date(plays))
    return table.read()


def export_log(history: DataFrame, target: str) -> DataFrame:
    """Overwrite a CSV log with the history's deduplicated plays, as one time-ordered batch."""
    plays = deduplicate_plays(history).withColumn("played_at", utc_text("play_time"))
    return _overwrite_log(CsvLog(history.sparkSession, target), plays).records()


def repair_log(spark: SparkSession, target: str, quarantine: str) -> DataFrame:
    """Rewrite a CSV log as one deduplicated, time-ordered batch.

    Each listener's last record then has their latest timestamp. Headers and malformed records are
    quarantined. Returns the raw records with their ``row_index``.
    """
    csv_log = CsvLog(spark, target)
    with cached(log_records.parse_records(csv_log.read())) as parsed:
        Quarantine(spark, quarantine).add(build_log_rejects(parsed))
        min_played_at = F.min("played_at").alias("played_at")
        _overwrite_log(
            csv_log,
            log_records.filter_valid_records(parsed)
            .groupBy(*PLAY_KEY)
            .agg(min_played_at),
        )
    return log_records.parse_records(csv_log.read()).select(
        "listener_id", "row_index", "csv_line"
    )


def compact_history(spark: SparkSession, target: str) -> None:
    """Merge the history's commits since the last compaction into one, leaving the rows unchanged.

    Loads add eight commits a day, and every reader has to list them all.
    """
    History(spark, target).fold()


def compact_archive(spark: SparkSession, table: str, location: str) -> int:
    """Deduplicate the archive into a new location and return the number of rows removed.

    Rows are sorted by time, so a weekly report can skip nearly all files even if the archive is
    not partitioned by week.
    """
    archive = Archive(spark, table)
    rows_before = archive.read().count()
    archive.replace(
        archive.read().distinct().orderBy("played_at", "listener_id"), location
    )
    rows_removed = rows_before - archive.read().count()
    log.info("removed %d repeated rows from %s", rows_removed, table)
    return rows_removed


def consolidate(
    history: DataFrame,
    archive: DataFrame,
    raw_log: DataFrame,
    target: str,
    quarantine: str,
) -> DataFrame:
    """Overwrite ``target`` with the plays from all three stores, flagged by source.

    Blank names are normalized to null in every source, since the log cannot distinguish the two.
    """
    spark = history.sparkSession
    archived = with_play_time(archive)
    parsed = log_records.parse_records(raw_log)
    Quarantine(spark, quarantine).add(
        build_invalid_time_rejects(history, "history")
        .union(build_invalid_time_rejects(archived, "archive"))
        .union(build_log_rejects(parsed))
    )
    normalized_names = {name: blank_to_null(name) for name in TRACK_KEY}
    plays = merge_with_source_flags(
        in_history=history.withColumns(normalized_names),
        in_archive=archived.withColumns(normalized_names),
        in_log=log_records.filter_valid_records(parsed),
    )
    table = consolidated_table(spark, target)
    table.replace(with_date_partitions(plays))
    return table.read()


def start_keyed_plays(history: DataFrame, target: str, quarantine: str) -> None:
    """Initialize a keyed table from the history, keeping the first play by name for each key."""
    spark = history.sparkSession
    Quarantine(spark, quarantine).add(build_invalid_time_rejects(history, "history"))
    keyed_plays_table(spark, target).rewrite(
        _deduplicate_by_play_key(history, *nulls_last(*TRACK_KEY))
    )


def merge_refetched(refetched: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Upsert refetched plays by listener and timestamp to backfill gaps and correct names.

    The latest page takes precedence, and a null name never overwrites an existing one. Only the
    date partitions covered by the pages are read, and only those that change are written. Returns
    the whole table, with the ``action`` that this run took on each row.
    """
    spark = refetched.sparkSession
    table = keyed_plays_table(spark, target)
    items = feed.flatten_with_play_time(refetched)
    Quarantine(spark, quarantine).add(
        build_invalid_time_rejects(items, "refetched", "page_seq")
    )
    page_seq_desc = F.bitwise_not("page_seq").alias("newest_page")
    with cached(
        _deduplicate_by_play_key(items, page_seq_desc, "pos", *TRACK_KEY)
    ) as incoming:
        changes = checkpoint(
            _get_name_upserts(incoming, filter_to_batch_dates(table.read(), incoming))
        )
    table.upsert(changes)
    actions = changes.select(*_PLAY_KEY, "action")
    return table.read().join(actions, list(_PLAY_KEY), "left").fillna("kept", "action")


def start_daily_counts(history: DataFrame, target: str) -> None:
    """Initialize the daily counts table from the history."""
    counts = _count_daily_plays(merge_with_source_flags(stored=history))
    daily_counts_table(history.sparkSession, target).rewrite(counts)


def merge_daily_counts(pages: DataFrame, history: DataFrame, target: str) -> DataFrame:
    """Update the daily counts from pages that may overlap or arrive late.

    Affected groups are recomputed from the history and all plays polled so far. Counts are never
    incremented, so reruns are idempotent. ``added`` is the number of plays in a group that appear
    only in the feed.
    """
    spark = pages.sparkSession
    table = daily_counts_table(spark, target)
    polled_table = DistinctPlaysTable(spark, f"{target}/_polled")
    with cached(deduplicate_plays(feed.flatten_with_play_time(pages))) as incoming:
        polled_table.add(incoming)
        affected_keys = with_play_date(incoming).select(*_DAILY_COUNT_KEY).distinct()

        def filter_to_affected_keys(df: DataFrame) -> DataFrame:
            return null_safe_join(
                filter_to_batch_dates(df, incoming),
                affected_keys,
                _DAILY_COUNT_KEY,
                "semi",
            )

        plays = merge_with_source_flags(
            stored=filter_to_affected_keys(history),
            polled=filter_to_affected_keys(polled_table.read()),
        )
        table.upsert(_count_daily_plays(plays))
    return table.read()


def update_tracks(responses: DataFrame, target: str) -> DataFrame:
    """Upsert tracks from raw responses, keeping the latest metadata for each.

    Runs are idempotent and order-independent. Returns the whole table.
    """
    table = tracks_table(responses.sparkSession, target)
    table.update(tracks.combine(tracks.extract_track_observations(responses)))
    return tracks.unwrap_metadata_values(table.read())


def _deduplicate_by_play_key(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Keep the first play by ``order_by`` for each listener and timestamp, and add ``play_date``.

    ``order_by`` must include both track name columns.
    """
    first_plays = (
        filter_valid_times(df)
        .groupBy(*_PLAY_KEY)
        .agg(F.min(F.struct(*order_by)).alias("first"))
    )
    return with_play_date(
        first_plays.select(*_PLAY_KEY, *(f"first.{name}" for name in TRACK_KEY))
    )


def _overwrite_log(csv_log: CsvLog, plays: DataFrame) -> CsvLog:
    numbered = number_plays(plays, "row_index").withColumn("batch_id", F.lit(0))
    csv_log.rewrite(log_records.serialize_records(numbered))
    return csv_log


def _get_name_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows to insert or update when merging ``incoming`` into ``existing``."""
    old_names = F.col("old")
    action = F.when(old_names.isNull(), "inserted").when(
        old_names != F.struct(*TRACK_KEY), "updated"
    )
    return (
        incoming.join(
            existing.select(*_PLAY_KEY, F.struct(*TRACK_KEY).alias("old")),
            list(_PLAY_KEY),
            "left",
        )
        .withColumns({name: F.coalesce(name, old_names[name]) for name in TRACK_KEY})
        .withColumn("action", action)
        .filter(F.col("action").isNotNull())
        .drop("old")
    )


def _count_daily_plays(plays: DataFrame) -> DataFrame:
    return (
        with_play_date(plays)
        .groupBy(*_DAILY_COUNT_KEY)
        .agg(F.count("*").alias("plays"), F.count_if(~F.col("stored")).alias("added"))
    )
