"""Test cross-listener charts, totals and name clusters against hand-computed boundary cases."""

import pytest

from earshot.analytics import catalogue, trends
from tests.builders import (
    make_history,
    item,
    january_date,
    january_timestamp,
    make_page,
    pages,
    plays,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_plays(*counts):
    """Build a plays DataFrame from ``(day, song, number of listeners)`` tuples."""
    return plays(
        *(
            (listener_id, song, "Ash", january_timestamp(day))
            for day, song, n in counts
            for listener_id in range(n)
        )
    )


def test_rolling_chart_spans_eight_days_and_breaks_ties_by_name():
    result_df = trends.build_rolling_song_chart(
        make_plays((1, "a", 2), (8, "b", 2), (9, None, 3)), length=1
    )
    assert collect_rows(result_df) == [
        (january_date(day), 1, song, 2, 2)
        for day, song in [(1, "a"), (8, "a"), (9, "b")]
    ]


def test_chart_movement_assigns_each_status():
    weekly_rankings = {1: "ab", 8: "ba", 15: "bc", 22: "a"}
    counts = [
        (day, song, 2 - position)
        for day, ranking in weekly_rankings.items()
        for position, song in enumerate(ranking)
    ]
    result_df = trends.compute_chart_movement(
        make_plays(*counts, (15, "d", 1)), length=2
    )
    movements = collect_rows(
        result_df, "week_start", "rank", "status", "peak_rank", "weeks_on_chart"
    )
    assert [row[2] for row in movements] == [
        "new",
        "new",
        "up",
        "down",
        "same",
        "new",
        "returning",
    ]
    assert movements[-1][3:] == (1, 3)


def test_artist_is_credited_once_per_play_and_stays_guest_when_lead_is_null():
    items = item("10:00", "a", "Ash", "Birch", "Ash"), item(
        "11:00", "b", None, "Cedar", "Ash"
    )
    result_df = trends.rank_credited_artists(
        pages(make_page(1, 1, *items, item("never")), make_page(1, 2, *items))
    )
    assert collect_rows(result_df) == [
        ("Ash", 1, 1, 1, 1),
        ("Birch", 0, 1, 1, 2),
        ("Cedar", 0, 1, 1, 2),
    ]


def test_trending_requires_five_plays_and_triple_the_prior_two_week_average():
    prior_counts = [(1, "level", 28), (1, "flat", 29), (14, "too soon", 9)]
    current_counts = [(15, "level", 6), (15, "flat", 6), (15, "few", 4), (15, "new", 5)]
    result_df = trends.find_trending_tracks(make_plays(*prior_counts, *current_counts))
    assert collect_rows(result_df, "song_name", "plays", "prior_plays") == [
        ("level", 6, 28),
        ("new", 5, 0),
    ]


def test_subtotals_are_distinguished_from_null_names():
    assert collect_rows(
        trends.compute_monthly_totals(make_plays((31, None, 2), (31, "a", 1)))
    ) == [
        ("all", None, None, None, 3, 2),
        ("artist", january_date(1), "Ash", None, 3, 2),
        ("month", january_date(1), None, None, 3, 2),
        ("song", january_date(1), "Ash", "a", 1, 1),
        ("song", january_date(1), "Ash", None, 2, 2),
    ]


def test_variants_group_under_most_played_spelling_with_ties_broken_by_name():
    counts = [(1, "Déjà vu", 2), (1, " DÉJÀ  VU", 1), (1, "déjà vu", 2), (1, " ", 5)]
    result_df = catalogue.count_normalized_track_plays(make_plays(*counts))
    assert collect_rows(result_df, "song_name", "plays", "spellings") == [
        ("Déjà vu", 5, 3)
    ]


def test_single_edit_matching_requires_at_least_eight_characters():
    names = [
        "Larchway",
        "Larchway",
        "Larchwax",
        "Larchwaxy",
        "Larchwa",
        "Lacrhway",
        "ASH",
        "Ash",
    ]
    result_df = catalogue.cluster_artist_spellings(
        make_history(*((1, None, artist, None) for artist in [*names, None]))
    )
    assert collect_rows(result_df) == [
        ("ASH", "ASH", 2),
        ("Ash", "ASH", 2),
        ("Lacrhway", "Lacrhway", 1),
        ("Larchwa", "Larchwa", 1),
        *((name, "Larchway", 3) for name in ("Larchwax", "Larchwaxy", "Larchway")),
    ]
