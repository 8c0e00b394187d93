"""Boundary tests with hand-computed results for fans, discoveries, recaps, streaks and activity."""

import pytest

from earshot.analytics import listeners
from tests.builders import (
    make_timestamp,
    make_history,
    january_date,
    january_timestamp,
    plays,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_activity_history(days_by_listener):
    rows = [
        (listener_id, None, None, january_timestamp(day))
        for listener_id, days in days_by_listener
        for day in days
    ]
    return make_history(*rows, (9, "Rain", "Ash", "never"))


@pytest.mark.parametrize(
    ("audience", "fans"), [(100, [(0, 1)]), (101, [(0, 1), (1, 2), (2, 2)])]
)
def test_top_fans_cutoff_rounds_up_and_keeps_ties(audience, fans):
    play_counts = [3, 2, 2, *[1] * (audience - 3)]
    rows = [
        (listener_id, None, "Ash", january_timestamp(1, i))
        for listener_id, count in enumerate(play_counts)
        for i in range(count)
    ]
    result_df = listeners.find_top_fans(
        plays(*rows, (0, "Rain", None, january_timestamp(1)))
    )
    assert collect_rows(result_df, "listener_id", "rank") == fans


def test_discoveries_exclude_artist_played_one_microsecond_before_window():
    history_df = make_history(
        (1, "Rain", "Ash", january_timestamp(1, -0.000001)),
        (1, "Rain", "Ash", january_timestamp(2)),
        (1, "Rain", "Birch", "never"),
        *((1, song, "Birch", january_timestamp(1)) for song in (None, "Fog", "Fog")),
    )
    assert collect_rows(
        listeners.find_discovered_artists(history_df, january_date(8))
    ) == [(1, "Birch", make_timestamp(january_timestamp(1)), "Fog", 2)]


def test_yearly_recap_splits_at_year_boundary_and_ignores_null_names_in_rankings():
    rows = [(1, None, None, january_timestamp(1, seconds)) for seconds in (-1, 0, 1)]
    rows += [
        (1, "b", "Birch", january_timestamp(2)),
        (1, "a", "Cedar", january_timestamp(2)),
    ]
    assert collect_rows(listeners.build_yearly_recap(plays(*rows))) == [
        (1, 2023, 1, 1, 0, None, None, None, january_date(0)),
        (1, 2024, 4, 2, 2, "Birch", "a", 0.25, january_date(1)),
    ]


def test_streak_stays_current_through_next_day_and_earliest_wins_ties():
    result_df = listeners.compute_streaks(
        make_activity_history([(1, [1, 2, 8, 9, 11]), (2, [8])]), january_date(10)
    )
    assert collect_rows(result_df) == [
        (1, 2, 2, january_date(1), 2),
        (2, 1, 1, january_date(8), 0),
    ]


def test_weekday_hour_counts_split_at_utc_midnight_and_earliest_peak_wins_ties():
    result_df = listeners.count_plays_by_weekday_hour(
        plays(
            (1, None, None, january_timestamp(8, -1)),
            (1, None, None, january_timestamp(8)),
        )
    )
    assert collect_rows(result_df) == [
        (1, 1, 0, 1, 0.5, True),
        (1, 7, 23, 1, 0.5, False),
    ]


def test_active_listener_windows_span_exactly_7_and_28_days():
    result_df = listeners.count_active_listeners(
        make_activity_history([(1, [1]), (2, [7, 8, 28, 29])])
    )
    assert collect_rows(result_df) == [
        (january_date(1), 1, 1, 1, 1),
        (january_date(7), 1, 1, 2, 2),
        (january_date(8), 0, 1, 1, 2),
        (january_date(28), 0, 1, 1, 2),
        (january_date(29), 0, 1, 1, 1),
    ]


def test_cohorts_start_on_mondays_and_omit_inactive_weeks():
    result_df = listeners.compute_cohort_retention(
        make_activity_history([(1, [1, 15]), (2, [7]), (3, [8])])
    )
    assert collect_rows(result_df) == [
        (january_date(1), 0, 2, 2, 1),
        (january_date(1), 2, 1, 2, 0.5),
        (january_date(8), 0, 1, 1, 1),
    ]
