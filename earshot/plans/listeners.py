"""Listener analytics: favourites, listening patterns and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import habits, listeners
from earshot.operators import tracks
from earshot.plans.dates import AS_OF
from earshot.sources import snapshot


def artist_top_fans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top one percent of each artist's listeners."""
    return listeners.find_top_fans(snapshot.plays(spark, folder))


def weekly_discoveries(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the artists each listener first played in the trailing week."""
    return listeners.find_discovered_artists(
        snapshot.read_parsed_history(spark, folder), as_of
    )


def yearly_recap(spark: SparkSession, folder: str) -> DataFrame:
    """Build each listener's yearly recap: volume, variety, favourites and busiest day."""
    return listeners.build_yearly_recap(snapshot.plays(spark, folder))


def listening_streaks(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each listener's longest and current streak of consecutive active days."""
    return listeners.compute_streaks(snapshot.read_parsed_history(spark, folder), as_of)


def listening_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Count each listener's plays by weekday and hour of day."""
    return listeners.count_plays_by_weekday_hour(snapshot.plays(spark, folder))


def active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Count new listeners and daily, weekly and 28-day active listeners for each day."""
    return listeners.count_active_listeners(snapshot.read_parsed_history(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly listener retention, with cohorts defined by first active week."""
    return listeners.compute_cohort_retention(
        snapshot.read_parsed_history(spark, folder)
    )


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each listener's plays, splitting on gaps longer than 30 minutes."""
    return habits.sessionize_plays(snapshot.plays(spark, folder))


def repeat_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs where a listener played the same track at least three times in a row."""
    return habits.find_repeat_runs(snapshot.plays(spark, folder))


def play_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect accounts and days with an hourly play count too high for a single person."""
    return habits.detect_bursts(snapshot.plays(spark, folder))


def weekly_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listener's weekly listening time using track durations from raw responses."""
    catalog = tracks.combine(
        tracks.extract_track_observations(snapshot.read_responses(spark, folder))
    )
    return habits.compute_weekly_listening_time(
        snapshot.plays(spark, folder), tracks.unwrap_metadata_values(catalog)
    )
