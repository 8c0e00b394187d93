"""Sequence analysis of each listener's plays: sessions, repeats, bursts and transitions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from earshot.functions.times import HOUR, shift_timestamp, week_start
from earshot.operators import sessions
from earshot.operators.graphs import symmetrize_edges
from earshot.operators.joins import null_safe_join
from earshot.operators.ordered import (
    SLICE_COLUMN,
    SlicedWindow,
    slice_by_time,
    with_previous_play,
)
from earshot.operators.plays import with_known_track, with_play_date
from earshot.operators.ranking import top_k
from earshot.operators.sessions import SESSION_GAP
from earshot.schemas import TRACK_KEY
from earshot.session import materialize_to_parquet

NEXT_TRACK = ("next_song", "next_artist")

_LOWER_MEDIAN = "percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_ms)"
# Cap durations (at over 30,000 years) to avoid overflow when converting to microseconds.
_MAX_DURATION_MS = 10**15
_INTEGER_DECIMAL_TYPE = "decimal(18, 0)"


def sessionize_plays(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each listener's numbered sessions with time range, play and distinct artist counts.

    A shared account may never be idle, so one session can contain most of its plays. To handle
    this skew, spans are assigned to sessions first and artists are then counted with a groupBy.
    """
    artist_spans = sessions.spans(plays, gap, "artist_name")
    session_spans = sessions.with_session_no(
        sessions.merge_intervals(artist_spans, "span"), gap
    )
    join_keys = ["listener_id", "span"]
    return (
        null_safe_join(
            artist_spans, session_spans.select(*join_keys, "session_no"), join_keys
        )
        .groupBy("listener_id", "session_no")
        .agg(
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            F.sum("plays").alias("plays"),
            F.count_distinct("artist_name").alias("artists"),
        )
    )


def find_repeat_runs(plays: DataFrame, min_plays: int = 3) -> DataFrame:
    """Return runs of at least ``min_plays`` consecutive plays of the same track.

    Runs are detected within time slices. Only a slice's first and last runs can cross its
    boundaries, so only those are merged per listener; interior runs stay partitioned by slice.
    """
    slice_window = Window.partitionBy("listener_id", SLICE_COLUMN).orderBy(
        "play_time", *map(F.asc_nulls_last, TRACK_KEY)
    )
    is_boundary = (
        F.lag(SLICE_COLUMN).over(slice_window).isNull()
        | F.lead(SLICE_COLUMN).over(slice_window).isNull()
    )
    partial_runs = (
        _with_run_number(
            slice_by_time(plays, "play_time").withColumn("at_edge", is_boundary),
            slice_window,
        )
        .groupBy("listener_id", SLICE_COLUMN, "run_no", *TRACK_KEY)
        .agg(
            F.min("play_time").alias("first_play"),
            F.max("play_time").alias("last_play"),
            F.count("*").alias("plays"),
            F.bool_or("at_edge").alias("at_edge"),
        )
        .filter(F.col("at_edge") | (F.col("plays") >= min_plays))
        .withColumn("inside", F.when(~F.col("at_edge"), F.col(SLICE_COLUMN)))
        .withColumnRenamed("run_no", "piece_no")
    )
    merge_window = Window.partitionBy("listener_id", "inside").orderBy(
        SLICE_COLUMN, "piece_no"
    )
    numbered_runs = _with_run_number(
        partial_runs, merge_window, may_continue=F.col("piece_no") == 1
    )
    runs = with_known_track(
        sessions.merge_intervals(numbered_runs, "inside", "run_no", *TRACK_KEY)
    )
    return runs.filter(F.col("plays") >= min_plays).select(
        "listener_id", "first_play", *TRACK_KEY, "last_play", "plays"
    )


def detect_bursts(
    plays: DataFrame, period: timedelta = HOUR, max_plays: int = 60
) -> DataFrame:
    """Return the dates on which a listener exceeded ``max_plays`` within a rolling ``period``.

    Each play emits +1 at its timestamp and -1 one period later, so the rolling count is a running
    sum. A sliding window frame would instead rescan the period for every play.
    """
    events = F.array(
        F.struct("play_time", F.lit(1).alias("change")),
        F.struct(
            shift_timestamp("play_time", period).alias("play_time"),
            F.lit(-1).alias("change"),
        ),
    )
    delta = F.col("change")
    rolling_count = F.col("before") + F.col("change")
    deltas_by_time = (
        plays.select("listener_id", F.inline(events))
        .groupBy("listener_id", "play_time")
        .agg(F.sum(delta).alias("change"), F.count_if(delta > 0).alias("entering"))
    )
    running_window = SlicedWindow(["listener_id"], ["play_time"])
    return (
        running_window.sum_before(
            slice_by_time(materialize_to_parquet(deltas_by_time), "play_time"),
            delta,
            "before",
        )
        .filter((F.col("entering") > 0) & (rolling_count > max_plays))
        .transform(with_play_date)
        .groupBy("listener_id", "play_date")
        .agg(
            F.sum("entering").alias("burst_plays"),
            F.max(rolling_count).alias("peak_load"),
            F.min_by("play_time", F.struct(-rolling_count, "play_time")).alias(
                "peak_at"
            ),
        )
    )


def extract_transitions(
    plays: DataFrame, key_cols: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each listener's transitions from a ``previous`` key to a different ``next`` key.

    Both are structs of ``key_cols``. Plays with a null in any key column are skipped.
    """
    return (
        with_previous_play(plays.dropna(subset=list(key_cols)), key_cols, gap)
        .select("listener_id", "previous", F.struct(*key_cols).alias("next"))
        .filter(F.col("previous") != F.col("next"))
    )


def count_transitions(
    plays: DataFrame, key_cols: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count :func:`extract_transitions` rows per ``(previous, next)`` pair across all listeners."""
    transitions = extract_transitions(plays, key_cols, gap)
    return transitions.groupBy("previous", "next").agg(
        F.count("*").alias("transitions")
    )


def build_artist_edges(plays: DataFrame) -> DataFrame:
    """Build symmetric edges weighted by how many listeners transitioned between two artists.

    Counting listeners rather than transitions keeps shared or looping accounts from dominating.
    """
    endpoints = [F.col("previous.artist_name"), F.col("next.artist_name")]
    return symmetrize_edges(
        extract_transitions(plays, ["artist_name"])
        .groupBy(F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst"))
        .agg(F.count_distinct("listener_id").alias("weight"))
    )


def rank_next_tracks(
    plays: DataFrame, length: int = 5, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Rank each track's most frequent next tracks, with their share of its outgoing transitions."""
    transition_counts = (
        count_transitions(plays, TRACK_KEY, gap)
        .select("previous.*", "next.*", "transitions")
        .toDF(*TRACK_KEY, *NEXT_TRACK, "transitions")
    )
    outgoing_totals = transition_counts.groupBy(*TRACK_KEY).agg(
        F.sum("transitions").alias("leaving")
    )
    share = (F.col("transitions") / F.col("leaving")).alias("share")
    top_transitions = top_k(
        transition_counts, TRACK_KEY, [F.desc("transitions"), *NEXT_TRACK], length
    )
    return null_safe_join(top_transitions, outgoing_totals, TRACK_KEY).select(
        *TRACK_KEY, "rank", *NEXT_TRACK, "transitions", share
    )


def estimate_track_durations(
    plays: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Estimate each track's duration in seconds and the share of plays skipped before halfway.

    The stores have no durations, so the median time until the next play is used as a proxy. This
    is unreliable for multi-device accounts, so listeners are weighted equally per track: the
    duration is the median of per-listener medians, and the skip share is the mean of their shares.
    ``listeners`` and ``timed_plays`` give the sample size. Tracks with no timed plays are omitted.
    """
    listener_track_cols = ["listener_id", *TRACK_KEY]
    play_count = F.col("count")
    elapsed = F.floor(
        (F.unix_micros("play_time") - F.unix_micros("previous_time")) / 1_000_000
    )
    # Pre-aggregate within slices to bound the row count for a shared account's most played track.
    gap_counts = (
        with_previous_play(plays, TRACK_KEY, gap, keep_slice=True)
        .select("listener_id", SLICE_COLUMN, "previous.*", elapsed.alias("seconds"))
        .transform(with_known_track)
        .groupBy(*listener_track_cols, SLICE_COLUMN, "seconds")
        .count()
    )
    listener_track_window = Window.partitionBy(*listener_track_cols)
    # Use decimals so that sums of shares do not depend on the order of addition.
    share = play_count.cast(_INTEGER_DECIMAL_TYPE) / F.sum(play_count).over(
        listener_track_window
    ).cast(_INTEGER_DECIMAL_TYPE)
    histogram = (
        gap_counts.withColumns(
            {
                "vote": _is_median_bucket(play_count, listener_track_window),
                "share": share,
            }
        )
        .groupBy(*TRACK_KEY, "seconds")
        .agg(
            F.count_if("vote").alias("votes"),
            F.sum(play_count).alias("count"),
            F.sum("share").alias("share"),
        )
    )
    track_window = Window.partitionBy(*TRACK_KEY)
    seconds = F.col("seconds")
    skipped_share = F.when(
        2 * seconds < F.col("usual_seconds"), F.col("share")
    ).otherwise(0)
    return (
        histogram.withColumn(
            "median", F.when(_is_median_bucket(F.col("votes"), track_window), seconds)
        )
        .withColumn("usual_seconds", F.max("median").over(track_window))
        .groupBy(*TRACK_KEY, "usual_seconds")
        .agg(
            F.sum("votes").alias("listeners"),
            F.sum(play_count).alias("timed_plays"),
            (F.sum(skipped_share).cast("double") / F.sum("share").cast("double")).alias(
                "skip_share"
            ),
        )
    )


def compute_weekly_listening_time(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute listening seconds per listener and week, counting overlapping time once.

    Each play uses its track's ``duration_ms`` from ``catalog`` and is assigned to the week it
    starts in. Missing durations are flagged as ``estimated`` and imputed with the catalog's lower
    median, or 0 if the catalog has no durations.
    """
    durations = materialize_to_parquet(
        catalog.select(*TRACK_KEY, "duration_ms").dropna()
    )
    (median_ms,) = durations.agg(F.expr(_LOWER_MEDIAN)).first()
    catalog_duration_ms = F.col("duration_ms")
    start_micros = F.unix_micros("play_time")
    group_cols = ["listener_id", "week_start"]
    duration_ms = F.least(
        F.coalesce(catalog_duration_ms, F.lit(int(median_ms or 0))),
        F.lit(_MAX_DURATION_MS),
    )
    intervals = null_safe_join(plays, durations, TRACK_KEY, "left").select(
        "listener_id",
        week_start("play_time").alias("week_start"),
        "play_time",
        (start_micros + 1000 * duration_ms).alias("end"),
        catalog_duration_ms.isNull().alias("estimated"),
    )
    sliced_intervals = slice_by_time(materialize_to_parquet(intervals), "play_time")
    with_prior_end = SlicedWindow(group_cols, ["play_time"]).max_before(
        sliced_intervals, F.col("end"), "covered"
    )
    non_overlapping_micros = F.greatest(
        F.col("end") - F.greatest(start_micros, "covered"), F.lit(0)
    )
    return with_prior_end.groupBy(*group_cols).agg(
        F.count("*").alias("plays"),
        F.count_if("estimated").alias("estimated_plays"),
        (F.sum(non_overlapping_micros) / 1_000_000).alias("listening_seconds"),
    )


def _is_median_bucket(count: Column, window: WindowSpec) -> Column:
    """Flag the one row in each partition's ``seconds`` histogram that contains the upper median."""
    running_window = window.orderBy("seconds").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.sum(count).over(running_window)
    total = F.sum(count).over(full_window)
    return (2 * running_total > total) & (2 * (running_total - count) <= total)


def _with_run_number(
    df: DataFrame, window: WindowSpec, may_continue: Column | bool = True
) -> DataFrame:
    """Add a 1-based ``run_no`` that identifies each run of consecutive rows with the same track."""
    track = F.struct(*TRACK_KEY)
    continues_run = F.lag(track).over(window).eqNullSafe(track) & may_continue
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("starts", ~continues_run)
        .withColumn("run_no", F.count_if("starts").over(running_window))
        .drop("starts")
    )
