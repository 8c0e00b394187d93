"""Next-track suggestions from a first-order Markov model with popularity backoff."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.analytics.catalogue import count_track_plays
from earshot.operators.joins import null_safe_join
from earshot.operators.ordered import with_previous_play
from earshot.operators.plays import (
    filter_before_date,
    filter_from_date,
    with_known_track,
)
from earshot.operators.ranking import top_k
from earshot.operators.sessions import SESSION_GAP
from earshot.schemas import PLAY_KEY, TRACK_KEY
from earshot.session import materialize_to_parquet

_PREVIOUS_TRACK = ("last_song", "last_artist")


def suggest_next_tracks(plays: DataFrame, cut: date, length: int = 5) -> DataFrame:
    """Backtest suggestions for each play on or after ``cut`` that continues a session.

    Suggestions are the previous track's most frequent successors before ``cut``, including
    repeats, backing off to its artist's top tracks and then to the overall top tracks.
    """
    lagged_plays = materialize_to_parquet(
        with_previous_play(with_known_track(plays), TRACK_KEY, SESSION_GAP)
        .select(*PLAY_KEY, "previous.*")
        .toDF(*PLAY_KEY, *_PREVIOUS_TRACK)
    )
    transitions = lagged_plays.filter(F.col("last_song").isNotNull())
    transition_counts = (
        filter_before_date(transitions, cut)
        .groupBy(*_PREVIOUS_TRACK, *TRACK_KEY)
        .agg(F.count("*").alias("plays"))
    )
    track_counts = materialize_to_parquet(
        count_track_plays(filter_before_date(lagged_plays, cut))
    )
    top_successors = _collect_top_tracks(
        transition_counts, _PREVIOUS_TRACK, length, "after_track"
    )
    top_by_artist = _collect_top_tracks(
        track_counts, ["artist_name"], length, "by_artist"
    )
    top_overall = _collect_top_tracks(track_counts, [], length, "overall").scalar()

    holdout = null_safe_join(
        filter_from_date(transitions, cut), top_successors, _PREVIOUS_TRACK, "left"
    )
    holdout = null_safe_join(
        holdout, top_by_artist.toDF("last_artist", "by_artist"), ["last_artist"], "left"
    )
    candidate_lists = F.array_compact(F.array("after_track", "by_artist", top_overall))
    suggestions = F.slice(F.array_distinct(F.flatten(candidate_lists)), 1, length)
    return holdout.select(
        "listener_id", "play_time", *TRACK_KEY, suggestions.alias("suggestions")
    )


def _collect_top_tracks(
    counts: DataFrame, by: Sequence[str], length: int, output_col: str
) -> DataFrame:
    """Collect each group's top ``length`` tracks into an array, by descending ``plays``."""
    ranked = F.sort_array(
        F.collect_list(F.struct("rank", F.struct(*TRACK_KEY).alias("track")))
    )
    top_tracks = top_k(counts, by, [F.desc("plays"), *TRACK_KEY], length)
    return top_tracks.groupBy(*by).agg(ranked["track"].alias(output_col))
