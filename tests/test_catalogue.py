"""Tests for grouping the versions of a song."""

from collections import Counter

from earshot.analytics import catalogue
from earshot.operators.plays import deduplicate_plays
from earshot.plans import music
from earshot.sources import snapshot
from tests.builders import make_history, collect_rows


def test_versions_are_grouped_per_artist_under_original_title(spark):
    tracks = [
        *[("RAIN - Live", "Ash")] * 2,
        *(("Rain", "Ash"), ("Rain (Part 2)", "Ash"), (None, "Ash"), ("Rain", None)),
        *(("Rain (Remix)", "Birch"), ("Rain [2011 Remaster]", "Birch")),
    ]
    plays_df = deduplicate_plays(
        make_history(
            *(
                (listener_id, *track, "10:00")
                for listener_id, track in enumerate(tracks)
            )
        )
    )
    assert collect_rows(catalogue.group_track_versions(plays_df)) == [
        ("Ash", "RAIN - Live", "Rain", "live", 2, 3, 2),
        ("Ash", "Rain", "Rain", "original", 1, 3, 2),
        ("Ash", "Rain (Part 2)", "Rain (Part 2)", "original", 1, 1, 1),
        ("Birch", "Rain (Remix)", "Rain", "remix", 1, 2, 2),
        ("Birch", "Rain [2011 Remaster]", "Rain", "reissue", 1, 2, 2),
    ]


def test_every_track_is_in_one_group_and_play_counts_sum_to_group_total(spark, folder):
    track_counts = Counter(
        collect_rows(snapshot.plays(spark, folder).dropna(), "artist_name", "song_name")
    )
    actual = collect_rows(music.song_version_groups(spark, folder))
    assert [(row[:2], row[4]) for row in actual] == sorted(track_counts.items())
    song_counts = Counter()
    for artist, _, song, _, play_count, _, _ in actual:
        song_counts[artist, song] += play_count
    assert all(row[5] == song_counts[row[0], row[2]] for row in actual)
    assert any(row[3] == "live" and row[6] > 1 for row in actual)
