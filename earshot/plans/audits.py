"""Audits of the feed and the stores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import audits
from earshot.operators.plays import with_play_time
from earshot.plans.dates import NOW
from earshot.sources import snapshot


def duplicate_play_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find violations of the history's primary key (listener and timestamp string)."""
    return audits.find_duplicate_keys(snapshot.read_raw_history(spark, folder))


def store_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listener's watermarks for the history, archive and CSV log."""
    return audits.store_marks(
        snapshot.read_parsed_history(spark, folder),
        snapshot.read_archive(spark, folder),
        snapshot.raw_log(spark, folder),
    )


def plays_lost_to_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Find polled plays that were never stored and that a watermark-based load would drop."""
    return audits.find_plays_missed_by_watermark(
        snapshot.pages(spark, folder), snapshot.read_parsed_history(spark, folder)
    )


def poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals between polls in which plays may have been missed."""
    return audits.find_poll_gaps(snapshot.pages(spark, folder))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful, empty, rejected and malformed responses per three-hour polling slot."""
    return audits.summarize_feed_health(snapshot.read_responses(spark, folder))


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every field and JSON type in the raw responses to detect schema drift."""
    return audits.field_profile(snapshot.read_responses(spark, folder))


def history_quality_profile(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Count missing names, invalid or future times, and duplicates in each listener's history."""
    return audits.profile_data_quality(snapshot.read_parsed_history(spark, folder), now)


def reconcile_history_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Find the listeners and dates for which the history and the archive differ."""
    archive = with_play_time(snapshot.read_archive(spark, folder))
    return audits.reconcile_stores(snapshot.read_parsed_history(spark, folder), archive)


def load_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Count the polled items that the next load would append to each store, without writing."""
    return audits.preview_load(
        snapshot.pages(spark, folder), store_marks(spark, folder)
    )


def poll_interval_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the plays missed at each of several polling intervals, with a page size of 20."""
    return audits.estimate_poll_interval_loss(
        snapshot.plays(spark, folder), snapshot.pages(spark, folder)
    )


def address_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Find listeners whose address is missing, invalid or shared with another listener."""
    recipients = snapshot.read_recipients(spark, folder)
    return audits.find_address_problems(
        recipients, snapshot.read_raw_history(spark, folder)
    )
