"""Streaming jobs replayed over a snapshot's feed, with a checkpoint restart halfway through."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.plans.dates import AS_OF
from earshot.plans.rehearsal import TrialRun
from earshot.schemas import PAGE_KEY, PLAY_KEY, TRACK_KEY
from earshot.sources import landing, snapshot
from earshot.sources.history import History, DistinctPlaysTable
from earshot.streaming import counts, loads, notices, sessions


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled load: append every polled play to a new history, with no watermark."""
    run = TrialRun(spark, folder)
    _replay_pages(
        run, partial(loads.stream_all_plays, spark, quarantine=run.quarantine)
    )
    stored_plays = History(spark, run.target).read()
    return stored_plays.select(
        *PAGE_KEY, *TRACK_KEY, "played_at", "play_time", "play_date"
    )


def stream_mark_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plays appended by a stream that tracks each listener's watermark across pages."""
    run = TrialRun(spark, folder)
    history = History(spark, run.copy_history())
    initial_commit_count = len(history.commits())
    _replay_pages(
        run, partial(loads.stream_new_plays, spark, quarantine=run.quarantine)
    )
    return history.read(history.commits()[initial_commit_count:]).select(
        *PAGE_KEY, "pos", *TRACK_KEY, "play_time"
    )


def stream_distinct_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream of overlapping polls into a table of distinct plays."""
    run = TrialRun(spark, folder)
    _replay_pages(run, partial(loads.stream_each_play_once, spark))
    return DistinctPlaysTable(spark, run.target).read().select(*PLAY_KEY)


def stream_weekly_charts(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Update each listener's weekly song and artist charts as pages arrive."""
    run = TrialRun(spark, folder)
    _replay_pages(run, partial(counts.stream_charts, spark, as_of=as_of))
    return counts.live_charts_table(spark, run.target).read()


def stream_artist_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners per artist in three-hour windows, allowing one day of lateness."""
    run = TrialRun(spark, folder)
    job = partial(counts.stream_windows, spark)
    run.replay(
        snapshot.pages(spark, folder), landing.PAGES, F.unix_micros("fetched_at"), job
    )
    return counts.artist_windows_table(spark, run.target).read().drop("day")


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Update listening sessions from a stream of archived plays, including late arrivals."""
    run = TrialRun(spark, folder)
    job = partial(sessions.stream_listening_sessions, spark)
    load_order = F.col("_metadata.row_index")
    run.replay(
        snapshot.read_archive(spark, folder), landing.ARCHIVED_PLAYS, load_order, job
    )
    return sessions.sessions_table(spark, run.target).read().drop("week")


def stream_first_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one notification when a listener first plays an artist not in their history."""
    run = TrialRun(spark, folder)
    _replay_pages(
        run,
        partial(notices.stream_new_artists, snapshot.read_raw_history(spark, folder)),
    )
    return notices.first_listens_table(spark, run.target).read()


def stream_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Open an alert after three consecutive failed polls for a listener; close it on recovery."""
    run = TrialRun(spark, folder)
    job = partial(notices.stream_alerts, spark)
    responses = snapshot.read_responses(spark, folder)
    run.replay(responses, landing.RESPONSES, F.unix_micros("fetched_at"), job)
    return notices.alerts_table(spark, run.target).read().drop("week")


def _replay_pages(run: TrialRun, job: Callable[..., StreamingQuery]) -> None:
    run.replay(
        snapshot.pages(run.spark, run.folder), landing.PAGES, F.col("page_seq"), job
    )
