"""Intermediate load and report steps, exposed individually to trace rows through a pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import charts, feed, marks, plays
from earshot.plans.dates import AS_OF
from earshot.plans.rehearsal import TrialRun
from earshot.schemas import PAGE_KEY, TRACK_KEY
from earshot.sources import landing, snapshot


def scan_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the polled pages through JSON using the declared schema, then flatten them."""
    source_path = TrialRun(spark, folder).source
    landing.PAGES.land(snapshot.pages(spark, folder), source_path)
    return feed.flatten(landing.PAGES.read(spark, source_path))


def project_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Select each polled item's title, first artist and raw timestamp, indexed from page end."""
    return feed.flatten(
        snapshot.pages(spark, folder).drop("fetched_at"), oldest_first=True
    )


def union_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Union the polled and backfill items with their dates, keeping duplicates."""
    polled_pages = snapshot.pages(spark, folder)
    backfill_pages = snapshot.read_backfill_pages(spark, folder)
    return (
        feed.flatten_with_date(polled_pages)
        .union(feed.flatten_with_date(backfill_pages))
        .drop("page_seq", "pos")
    )


def index_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each polled item with the row index it would have in its listener's CSV log."""
    return feed.flatten_with_row_index(snapshot.pages(spark, folder))


def attach_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return each polled item with its timestamp and the watermark a load would compare it to."""
    items = feed.flatten_with_play_time(snapshot.pages(spark, folder))
    items_with_watermark = marks.with_watermark(
        items, marks.get_latest_watermarks(snapshot.read_parsed_history(spark, folder))
    )
    return items_with_watermark.select(
        *PAGE_KEY, "pos", *TRACK_KEY, "play_time", "mark"
    )


def parse_stored_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history row with its parsed timestamp and UTC date, null if unparseable."""
    return plays.with_play_date(snapshot.read_parsed_history(spark, folder))


def filter_trailing_days(
    spark: SparkSession, folder: str, as_of: date = AS_OF, days: int = plays.WEEK_DAYS
) -> DataFrame:
    """Return the distinct plays in the weekly report's trailing window."""
    return plays.get_trailing_plays(
        snapshot.read_parsed_history(spark, folder), as_of, days
    )


def count_by_song(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Count the trailing week's plays by listener and song title, before the top-N limit."""
    return charts.count_plays(filter_trailing_days(spark, folder, as_of), "song_name")


def count_by_artist(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Count the trailing week's plays by listener and artist, before the top-N limit."""
    return charts.count_plays(filter_trailing_days(spark, folder, as_of), "artist_name")
