"""Hand-computed boundary tests for sessions, repeats, bursts, transitions and track durations."""

import random

import pytest

from earshot.analytics import habits
from tests.builders import (
    make_timestamp,
    make_df,
    january_date,
    january_timestamp,
    plays,
    collect_rows,
)
from tests.shuffles import find_shuffles

pytestmark = pytest.mark.usefixtures("spark")


def make_play_rows(*events, who=1):
    """Build single-artist play rows for listener ``who`` from ``(offset_seconds, song)`` pairs."""
    return [
        (who, song, "Ash", january_timestamp(1, seconds)) for seconds, song in events
    ]


def test_session_ends_only_when_gap_exceeds_thirty_minutes():
    rows = [
        *make_play_rows((0, "a"), (1800, "b"), (3600.000001, "c")),
        (1, None, None, january_timestamp(1)),
    ]
    sessions_df = habits.sessionize_plays(plays(*rows))
    assert collect_rows(sessions_df, "session_no", "plays", "artists") == [
        (1, 3, 1),
        (2, 1, 1),
    ]


def test_repeat_run_requires_three_plays_and_ends_at_null_song():
    songs = ["a", "a", None, "a", "a", "a", "b", "b", None, None, None]
    runs_df = habits.find_repeat_runs(
        plays(*make_play_rows(*((i * 40_000, song) for i, song in enumerate(songs))))
    )
    assert collect_rows(runs_df, "first_play", "song_name", "plays") == [
        (make_timestamp(january_timestamp(1, 120_000)), "a", 3)
    ]


def test_burst_requires_61_plays_in_under_an_hour():
    sixty_plays = [(minute * 60, "a") for minute in range(60)]
    rows = [
        *make_play_rows(*sixty_plays, (3600, "a")),
        *make_play_rows(*sixty_plays, (3599, "a"), (3599, "b"), who=2),
    ]
    assert collect_rows(habits.detect_bursts(plays(*rows))) == [
        (2, january_date(1), 2, 62, make_timestamp(january_timestamp(1, 3599)))
    ]


def test_transitions_skip_null_songs_and_repeats_and_break_ties_by_name():
    events = [
        (0, "a"),
        (1, "a"),
        (2, None),
        (3, "c"),
        (5000, "a"),
        (6800, "b"),
        (8601, "a"),
    ]
    ranked_df = habits.rank_next_tracks(plays(*make_play_rows(*events)), length=1)
    assert collect_rows(
        ranked_df, "song_name", "next_song", "transitions", "share"
    ) == [("a", "b", 1, 0.5)]


@pytest.mark.parametrize("devices", [0, 10])
def test_duration_and_skip_estimates_are_robust_to_multi_device_account(devices):
    def simulate_device(who, offset):
        events = []
        for cycle in range(20):
            for song, seconds in [("long", 300 if cycle % 4 else 20), ("short", 120)]:
                events.append((offset, song))
                offset += seconds
        return make_play_rows(*events, (offset, None), who=who)

    rng = random.Random(1)
    rows = [row for listener_id in range(60) for row in simulate_device(listener_id, 0)]
    rows += [
        row for _ in range(devices) for row in simulate_device(99, rng.uniform(0, 400))
    ]
    rows += make_play_rows((0, "rare"), (77.9, None), who=70)
    actual = collect_rows(
        habits.estimate_track_durations(plays(*rows)),
        "song_name",
        "usual_seconds",
        "skip_share",
    )
    assert [row[:2] for row in actual] == [("long", 300), ("rare", 77), ("short", 120)]
    assert [row[2] for row in actual] == pytest.approx(
        [0.25, 0, 0], abs=1 / 61 if devices else 0
    )


def test_track_durations_use_upper_medians_and_shuffle_play_gaps_once(shuffles):
    gaps_by_listener = {
        1: [10, 200, 200, 300] * 20,
        2: [20, 100],
        3: [400],
        4: [30, 30, 500],
    }
    rows = [
        row
        for listener_id, gaps in gaps_by_listener.items()
        for hour, gap in enumerate(gaps)
        for row in make_play_rows(
            (3600 * hour, "a"), (3600 * hour + gap, None), who=listener_id
        )
    ]
    durations_df = habits.estimate_track_durations(plays(*rows))
    all_shuffles = [*shuffles, *find_shuffles(durations_df)]
    assert (
        sum({"listener_id", "seconds"} <= shuffle.columns for shuffle in all_shuffles)
        == 1
    )
    skip_share = pytest.approx((1 / 4 + 1 / 2 + 0 + 2 / 3) / 4)
    assert collect_rows(durations_df) == [("a", "Ash", 200, 4, 86, skip_share)]


def test_listening_time_counts_overlaps_once_and_assigns_plays_to_start_week():
    durations = [("a", "Ash", 100_500), ("b", "Ash", 10_000), ("unknown", "Ash", None)]
    catalog_df = make_df(
        "song_name string, artist_name string, duration_ms bigint", durations
    )
    week_seconds = 7 * 86_400
    events = [
        (0, "a"),
        (20, "b"),
        (100, "b"),
        (500, None),
        (week_seconds - 1, "a"),
        (week_seconds, "unknown"),
    ]
    weekly_df = habits.compute_weekly_listening_time(
        plays(*make_play_rows(*events)), catalog_df
    )
    assert collect_rows(weekly_df) == [
        (1, january_date(1), 5, 1, 220.5),
        (1, january_date(8), 1, 1, 10.0),
    ]
