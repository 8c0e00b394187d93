"""Listener activity, retention and artist preference metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.names import nulls_last
from earshot.functions.times import DAY, utc_date, utc_hour, week_start
from earshot.operators.joins import null_safe_join
from earshot.operators.plays import (
    WEEK_DAYS,
    filter_before_date,
    filter_valid_times,
    get_trailing_plays,
    filter_known_artists,
    with_play_date,
)
from earshot.operators.ranking import rank_distinct_scores

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def get_active_dates(history: DataFrame) -> DataFrame:
    """Return the distinct dates on which each listener has at least one play.

    A per-listener window over the result has at most one row per day, regardless of play volume.
    """
    return (
        with_play_date(filter_valid_times(history))
        .select("listener_id", "play_date")
        .distinct()
    )


def find_top_fans(plays: DataFrame, percent: int = 1) -> DataFrame:
    """Return the top ``percent`` of each artist's listeners by play count, including ties."""
    play_counts = (
        filter_known_artists(plays)
        .groupBy("artist_name", "listener_id")
        .agg(F.count("*").alias("plays"))
    )
    artist_window = Window.partitionBy("artist_name")
    top_counts = (
        rank_distinct_scores(play_counts, ["artist_name"], "plays")
        .withColumn("audience", F.sum("tied").over(artist_window))
        .withColumn(
            "share",
            F.col("plays") / F.sum(F.col("plays") * F.col("tied")).over(artist_window),
        )
        .filter(F.col("rank") <= F.ceil(F.col("audience") * percent / 100))
    )
    return null_safe_join(
        play_counts, top_counts.drop("tied"), ["artist_name", "plays"]
    )


def find_discovered_artists(
    history: DataFrame, as_of: date, days: int = WEEK_DAYS
) -> DataFrame:
    """Return the artists that each listener first played in the trailing ``days``.

    Only that period is deduplicated into plays. Earlier history is used solely to exclude known
    listener-artist pairs.
    """
    join_keys = ["listener_id", "artist_name"]
    artist_history = filter_known_artists(history)
    known_pairs = (
        filter_before_date(artist_history, as_of - timedelta(days=days))
        .select(*join_keys)
        .distinct()
    )
    return (
        get_trailing_plays(artist_history, as_of, days)
        .groupBy(*join_keys)
        .agg(
            F.min(F.struct("play_time", *nulls_last("song_name"))).alias("first"),
            F.count("*").alias("plays"),
        )
        .join(known_pairs, join_keys, "anti")
        .select(
            *join_keys,
            F.col("first.play_time").alias("first_played"),
            F.col("first.song_name").alias("first_song"),
            "plays",
        )
    )


def build_yearly_recap(plays: DataFrame) -> DataFrame:
    """Summarize plays, active days, artists, top artist and song, and peak day per listener-year.

    Uses grouping sets to count by artist, song and date in a single pass over the plays.
    """
    group_cols = ["listener_id", "play_year"]
    dimensions = ["artist_name", "song_name", "play_date"]
    play_counts = (
        with_play_date(plays)
        .withColumn("play_year", F.year("play_date"))
        .groupingSets(
            [[*group_cols, dimension] for dimension in dimensions],
            *group_cols,
            *dimensions,
        )
        .agg(F.count("*").alias("plays"))
    )

    def get_most_played(dimension: str) -> Column:
        entry = F.struct(
            (-F.col("plays")).alias("fewest"), F.col(dimension).alias("value"), "plays"
        )
        return F.min(F.when(F.col(dimension).isNotNull(), entry))

    total_plays = F.sum(F.when(F.col("play_date").isNotNull(), F.col("plays")))
    return play_counts.groupBy(*group_cols).agg(
        total_plays.alias("plays"),
        F.count("play_date").cast("int").alias("active_days"),
        F.count("artist_name").alias("artists"),
        get_most_played("artist_name")["value"].alias("top_artist"),
        get_most_played("song_name")["value"].alias("top_song"),
        (get_most_played("artist_name")["plays"] / total_plays).alias(
            "top_artist_share"
        ),
        get_most_played("play_date")["value"].alias("busiest_day"),
    )


def compute_streaks(history: DataFrame, as_of: date) -> DataFrame:
    """Compute each listener's active-day streak count, longest streak and current streak.

    A streak ending the day before ``as_of`` is still current, since ``as_of`` is a partial day.
    """
    date_window = Window.partitionBy("listener_id").orderBy("play_date")
    streaks = (
        get_active_dates(filter_before_date(history, as_of + DAY))
        .withColumn(
            "streak", F.unix_date("play_date") - F.row_number().over(date_window)
        )
        .groupBy("listener_id", "streak")
        .agg(
            F.min("play_date").alias("start"),
            F.max("play_date").alias("end"),
            F.count("*").cast("int").alias("days"),
        )
    )
    days = F.col("days")
    return streaks.groupBy("listener_id").agg(
        F.count("*").cast("int").alias("streaks"),
        F.max(days).alias("longest_days"),
        F.min_by("start", F.struct(-days, "start")).alias("longest_start"),
        F.max(F.when(F.col("end") >= as_of - DAY, days).otherwise(0)).alias(
            "current_days"
        ),
    )


def count_plays_by_weekday_hour(plays: DataFrame) -> DataFrame:
    """Count each listener's plays by weekday and hour, with each bucket's share and a peak flag."""
    hourly_counts = plays.groupBy(
        "listener_id",
        (F.weekday(utc_date("play_time")) + 1).alias("iso_weekday"),
        utc_hour("play_time").alias("hour_of_day"),
    ).agg(F.count("*").alias("plays"))
    listener_window = Window.partitionBy("listener_id")
    rank_window = listener_window.orderBy(F.desc("plays"), "iso_weekday", "hour_of_day")
    return hourly_counts.withColumns(
        {
            "share": F.col("plays") / F.sum("plays").over(listener_window),
            "is_peak": F.row_number().over(rank_window) == 1,
        }
    )


def count_active_listeners(history: DataFrame) -> DataFrame:
    """Compute exact daily counts of new listeners and 1-, 7- and 28-day active listeners.

    On each date a listener is represented by their latest active date, which turns distinct counts
    into sums. Active dates are aggregated by how long they remain the latest before being exploded
    over those days, so the explode input scales with the number of dates only.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    date_window = Window.partitionBy("listener_id").orderBy("play_date")
    days_until_next = F.date_diff(F.lead("play_date").over(date_window), "play_date")

    def count_listeners_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("listeners")).otherwise(0))

    days_since_active = F.col("age")
    return (
        get_active_dates(history)
        .select(
            "play_date",
            F.lag("play_date").over(date_window).isNull().alias("is_first"),
            F.least(days_until_next, F.lit(max_window_days)).alias("days_latest"),
        )
        .groupBy("play_date", "is_first", "days_latest")
        .agg(F.count("*").alias("listeners"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_latest") - 1)))
        .groupBy(F.date_add("play_date", days_since_active).alias("play_date"))
        .agg(
            count_listeners_where(F.col("is_first") & (days_since_active == 0)).alias(
                "new_listeners"
            ),
            *(
                count_listeners_where(days_since_active < days).alias(f"active_{days}d")
                for days in ACTIVE_WINDOW_DAYS
            ),
        )
        .filter(F.col("active_1d") > 0)
    )


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of listeners grouped by their first active week."""
    cohort_size = F.max("listeners").over(Window.partitionBy("cohort_week"))
    return (
        filter_valid_times(history)
        .select("listener_id", week_start("play_time").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("listener_id"))
        )
        .withColumn(
            "weeks_since", (F.date_diff("week", "cohort_week") / WEEK_DAYS).cast("int")
        )
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count("*").alias("listeners"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("listeners") / F.col("cohort_size"))
    )
