"""Weekly reports: charts, digests and the e-mail outbox."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.jobs import reports
from earshot.operators import charts
from earshot.operators.charts import ARTISTS, CHART_LENGTH, SONGS
from earshot.operators.plays import (
    WEEK_DAYS,
    number_plays,
    get_trailing_plays,
    with_play_time,
)
from earshot.plans.dates import AS_OF
from earshot.plans.rehearsal import TrialRun
from earshot.schemas import TRACK_KEY
from earshot.sources import snapshot


def weekly_top_songs(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    days: int = WEEK_DAYS,
    length: int = CHART_LENGTH,
) -> DataFrame:
    """Return each listener's top song titles for the trailing week."""
    return reports.weekly_chart(
        snapshot.read_parsed_history(spark, folder), SONGS, as_of, days, length
    )


def weekly_top_artists(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    days: int = WEEK_DAYS,
    length: int = CHART_LENGTH,
) -> DataFrame:
    """Return each listener's top artists for the trailing week."""
    return reports.weekly_chart(
        snapshot.read_parsed_history(spark, folder), ARTISTS, as_of, days, length
    )


def pooled_weekly_charts(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    days: int = WEEK_DAYS,
    length: int = CHART_LENGTH,
) -> DataFrame:
    """Return the trailing week's top song titles and artists across all listeners."""
    plays = get_trailing_plays(snapshot.read_parsed_history(spark, folder), as_of, days)
    return charts.build_leaderboard(
        charts.explode_chart_entries(plays, charts.POOLED), "name", length, ["chart"]
    )


def archive_top_songs(
    spark: SparkSession, folder: str, as_of: date = AS_OF, display: bool = False
) -> DataFrame:
    """Return each listener's top song titles for the trailing week from the archive table."""
    table_name = TrialRun(spark, folder).register_archive()
    return reports.archive_chart(spark, table_name, SONGS, as_of, display)


def archive_top_artists(
    spark: SparkSession, folder: str, as_of: date = AS_OF, display: bool = False
) -> DataFrame:
    """Return each listener's top artists for the trailing week from the archive table."""
    table_name = TrialRun(spark, folder).register_archive()
    return reports.archive_chart(spark, table_name, ARTISTS, as_of, display)


def week_plays_recent_first(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each listener's archived plays for the trailing week, numbered newest first."""
    plays = get_trailing_plays(
        with_play_time(snapshot.read_archive(spark, folder)), as_of
    )
    numbered_plays = number_plays(plays, "position", start=1, newest_first=True)
    return numbered_plays.select(
        "listener_id", "position", *TRACK_KEY, F.col("play_time").alias("played_at")
    )


def weekly_digest(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Render each listener's weekly top artists and songs as a plain-text digest."""
    return reports.weekly_digests(snapshot.read_parsed_history(spark, folder), as_of)


def weekly_email_outbox(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    sender: str = reports.SENDER,
    subject: str = reports.SUBJECT,
) -> DataFrame:
    """Address and encode each listener's digest as an e-mail and write it to an outbox."""
    run = TrialRun(spark, folder)
    history = snapshot.read_parsed_history(spark, folder)
    recipients = snapshot.read_recipients(spark, folder)
    skipped_path = f"{run.root}/skipped"
    return reports.write_outbox(
        history, recipients, run.target, skipped_path, as_of, sender, subject
    )


def ingest_then_report(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the weekly pipeline: load polled pages into the history, then build the charts."""
    run = TrialRun(spark, folder)
    pages = snapshot.pages(spark, folder)
    return reports.load_and_report(pages, run.copy_history(), run.quarantine, as_of)


def weekly_charts_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill each listener's song and artist charts for every calendar week."""
    run = TrialRun(spark, folder)
    return reports.rebuild_weekly_charts(
        snapshot.read_parsed_history(spark, folder), run.target
    )
