"""Charts, totals and trends aggregated across all listeners."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import utc_date, week_start
from earshot.operators import charts, feed
from earshot.operators.joins import null_safe_join
from earshot.operators.plays import (
    WEEK_DAYS,
    filter_valid_times,
    with_known_track,
    with_play_date,
    with_play_time,
)
from earshot.operators.ranking import top_k, with_competition_rank
from earshot.schemas import TRACK_KEY
from earshot.session import materialize_to_parquet


def build_rolling_song_chart(
    plays: DataFrame, lookback_days: int = WEEK_DAYS, length: int = charts.CHART_LENGTH
) -> DataFrame:
    """Build a song chart for each date with plays, covering it and the prior ``lookback_days``.

    Totals are summed from daily counts. Distinct listener counts are not additive, so they are
    computed afterwards, and only for the songs that charted.
    """
    daily_listener_counts = materialize_to_parquet(
        with_play_date(plays)
        .groupBy("play_date", "song_name", "listener_id")
        .agg(F.count("*").alias("plays"))
    )
    totals = (
        daily_listener_counts.filter(F.col("song_name").isNotNull())
        .groupBy("play_date", "song_name")
        .agg(F.sum("plays").alias("plays"))
        .withColumn("as_of", _explode_date_range("play_date", 0, lookback_days))
        .groupBy("as_of", "song_name")
        .agg(F.sum("plays").alias("total"))
    )
    active_dates = daily_listener_counts.select(
        F.col("play_date").alias("as_of")
    ).distinct()
    top_songs = charts.rank_top_n(totals, "song_name", length, ["as_of"]).join(
        active_dates, "as_of"
    )
    top_song_dates = top_songs.withColumn(
        "play_date", _explode_date_range("as_of", -lookback_days, 0)
    )
    return (
        null_safe_join(
            daily_listener_counts, top_song_dates, ["play_date", "song_name"]
        )
        .groupBy("as_of", "rank", "song_name", "total")
        .agg(F.count_distinct("listener_id").alias("listeners"))
    )


def compute_chart_movement(plays: DataFrame, length: int = 100) -> DataFrame:
    """Return each calendar week's top tracks with previous rank, peak rank and weeks on chart."""
    totals = (
        with_known_track(plays)
        .groupBy(week_start("play_time").alias("week_start"), *TRACK_KEY)
        .agg(F.count("*").alias("total"))
    )
    track_window = Window.partitionBy(*TRACK_KEY).orderBy("week_start")
    charted_last_week = F.lag("week_start").over(track_window) == F.date_sub(
        "week_start", WEEK_DAYS
    )
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    status = (
        F.when(F.col("weeks_on_chart") == 1, "new")
        .when(previous_rank.isNull(), "returning")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        top_k(totals, ["week_start"], [F.desc("total"), *TRACK_KEY], length)
        .select(
            "week_start",
            "rank",
            *TRACK_KEY,
            "total",
            F.when(charted_last_week, F.lag(rank).over(track_window)).alias(
                "previous_rank"
            ),
            F.min(rank).over(track_window).alias("peak_rank"),
            F.row_number().over(track_window).alias("weeks_on_chart"),
        )
        .withColumn("status", status)
    )


def rank_credited_artists(pages: DataFrame) -> DataFrame:
    """Rank all artists credited on the polled plays, with separate lead and guest play counts."""
    plays = (
        filter_valid_times(with_play_time(feed.flatten_with_credits(pages)))
        .drop("played_at")
        .distinct()
    )
    is_lead = F.col("artist_name").eqNullSafe(F.get("credits", 0))
    totals = (
        plays.withColumn(
            "artist_name", F.explode(F.array_distinct(F.array_compact("credits")))
        )
        .groupBy("artist_name")
        .agg(
            F.count_if(is_lead).alias("lead_plays"),
            F.count_if(~is_lead).alias("guest_plays"),
            F.count_distinct("listener_id").alias("listeners"),
            F.count("*").alias("total"),
        )
    )
    return with_competition_rank(totals, [], "total").drop("total")


def find_trending_tracks(
    plays: DataFrame, lookback_days: int = 14, min_ratio: int = 3, min_plays: int = 5
) -> DataFrame:
    """Find dates on which a track's plays reached ``min_ratio`` times its trailing daily mean.

    The mean covers the preceding ``lookback_days``. The first ``lookback_days`` of the history
    are excluded, since every track would look new without a full baseline.
    """
    first_date = plays.agg(utc_date(F.min("play_time"))).scalar()
    lookback_window = (
        Window.partitionBy(*TRACK_KEY)
        .orderBy(F.unix_date("play_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        with_play_date(with_known_track(plays))
        .groupBy("play_date", *TRACK_KEY)
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("listener_id").alias("listeners"),
        )
        .withColumn(
            "prior_plays", F.coalesce(F.sum("plays").over(lookback_window), F.lit(0))
        )
        .filter(F.col("plays") >= min_plays)
        .filter(lookback_days * F.col("plays") >= min_ratio * F.col("prior_plays"))
        .filter(F.date_diff("play_date", first_date) >= lookback_days)
    )


def compute_monthly_totals(plays: DataFrame) -> DataFrame:
    """Roll up plays and distinct listeners by month, artist and song, including a grand total."""
    group_cols = ["month_start", "artist_name", "song_name"]
    level = (
        F.when(F.grouping("month_start") == 1, "all")
        .when(F.grouping("artist_name") == 1, "month")
        .when(F.grouping("song_name") == 1, "artist")
        .otherwise("song")
    )
    # Pre-aggregate per listener, because a rollup duplicates each row for every grouping level.
    return (
        plays.withColumn("month_start", F.trunc(utc_date("play_time"), "month"))
        .groupBy(*group_cols, "listener_id")
        .agg(F.count("*").alias("plays"))
        .rollup(*group_cols)
        .agg(
            level.alias("level"),
            F.sum("plays").alias("plays"),
            F.count_distinct("listener_id").alias("listeners"),
        )
        .select("level", *group_cols, "plays", "listeners")
    )


def _explode_date_range(date_col: str, start_offset: int, end_offset: int) -> Column:
    """Generate one row per date between two day offsets from ``date_col``, both inclusive."""
    return F.explode(
        F.array(
            *(
                F.date_add(date_col, offset)
                for offset in range(start_offset, end_offset + 1)
            )
        )
    )
