"""Table maintenance: compaction, merges, exports, retention and erasure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.jobs import loads, retention, upkeep
from earshot.operators.plays import with_play_date
from earshot.plans.dates import AS_OF
from earshot.plans.rehearsal import TrialRun
from earshot.schemas import TRACK_KEY
from earshot.sources import snapshot
from earshot.sources.quarantine import build_invalid_time_rejects
from earshot.sources.tables import Table


def canonical_plays_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history as a typed, deduplicated table organized by day."""
    run = TrialRun(spark, folder)
    return upkeep.write_canonical(
        snapshot.read_parsed_history(spark, folder), run.target, run.quarantine
    )


def export_csv_log(spark: SparkSession, folder: str) -> DataFrame:
    """Export the history to a new CSV log and read it back."""
    exported = upkeep.export_log(
        snapshot.read_parsed_history(spark, folder), TrialRun(spark, folder).target
    )
    return exported.select("listener_id", "row_index", *TRACK_KEY, "played_at")


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archive table to remove duplicates caused by inclusive load boundaries."""
    run = TrialRun(spark, folder)
    table_name = run.register_archive()
    upkeep.compact_archive(spark, table_name, run.target)
    return spark.table(table_name)


def consolidate_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the history, archive and log into a deduplicated table with each play's sources."""
    run = TrialRun(spark, folder)
    return upkeep.consolidate(
        snapshot.read_parsed_history(spark, folder),
        snapshot.read_archive(spark, folder),
        snapshot.raw_log(spark, folder),
        run.target,
        run.quarantine,
    ).drop("play_date", "play_week")


def merge_backfilled_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert backfilled plays into the history, keyed by listener and timestamp."""
    run = TrialRun(spark, folder)
    upkeep.start_keyed_plays(
        snapshot.read_parsed_history(spark, folder), run.target, run.quarantine
    )
    backfill_pages = snapshot.read_backfill_pages(spark, folder)
    merged = upkeep.merge_refetched(backfill_pages, run.target, run.quarantine)
    return merged.select("listener_id", "play_time", *TRACK_KEY, "action")


def upsert_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily play counts per listener and artist, then merge in new plays from the feed."""
    target_path = TrialRun(spark, folder).target
    history = snapshot.read_parsed_history(spark, folder)
    upkeep.start_daily_counts(history, target_path)
    return upkeep.merge_daily_counts(
        snapshot.pages(spark, folder), history, target_path
    )


def repair_csv_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the CSV log as valid records in time order, so the last gives a correct watermark."""
    run = TrialRun(spark, folder)
    loads.import_log(snapshot.raw_log(spark, folder), run.target)
    return upkeep.repair_log(spark, run.target, run.quarantine)


def track_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Store each track's latest duration, album and explicit flag from the raw responses."""
    return upkeep.update_tracks(
        snapshot.read_responses(spark, folder), TrialRun(spark, folder).target
    )


def expire_history(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Roll up plays older than ``days`` into monthly counts, leaving watermarks unchanged."""
    run = TrialRun(spark, folder)
    return retention.expire_history(
        spark, run.copy_history(), f"{run.root}/summary", as_of, days
    )


def forget_listener(spark: SparkSession, folder: str) -> DataFrame:
    """Apply erasure requests to copies of all stores and return an audit report.

    The distinct plays, daily counts and quarantine tables are derived first, so the erasure
    covers them too.
    """
    run = TrialRun(spark, folder)
    plays = snapshot.plays(spark, folder)
    plays_table = Table(spark, run.copy_table("plays", plays), plays.schema.toDDL())
    daily_groups = with_play_date(plays_table.read()).groupBy(
        "listener_id", "play_date", "artist_name"
    )
    datasets = {
        "play_history": snapshot.read_raw_history(spark, folder),
        "play_archive": snapshot.read_archive(spark, folder),
        "play_log": snapshot.raw_log(spark, folder),
        "feed_pages": snapshot.pages(spark, folder),
        "backfill_pages": snapshot.read_backfill_pages(spark, folder),
        "feed_payloads": snapshot.read_responses(spark, folder),
        "recipients": snapshot.read_recipients(spark, folder),
        "daily_counts": daily_groups.agg(F.count("*").alias("plays")),
        "quarantine": build_invalid_time_rejects(
            snapshot.read_parsed_history(spark, folder), "history"
        ),
    }
    store_paths = [
        plays_table.folder.path,
        *(run.copy_table(*dataset) for dataset in datasets.items()),
    ]
    audit_report = retention.forget_listeners(
        snapshot.erasure_requests(spark, folder), store_paths
    )
    run.discard_superseded_copies()
    return audit_report.withColumn("store", F.substring_index("store", "/", -1))
