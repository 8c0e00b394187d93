"""Tests that approximate queries match exact results within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from earshot.analytics import sketches
from earshot.operators import feed
from earshot.operators.plays import filter_valid_times
from earshot.plans import estimates
from earshot.schemas import PLAY_KEY, TRACK_KEY
from earshot.sources import snapshot
from tests.builders import collect_rows
from tests.test_sets import brute_force_neighbours


@pytest.fixture
def plays(spark, folder):
    return collect_rows(snapshot.plays(spark, folder))


@pytest.fixture
def crowd(spark):
    """Plays with one hot track and more listeners and tracks than any sketch stores exactly."""
    row_id = F.col("id")
    heavy_hitter = F.when(row_id < 100_000, "Hit").when(row_id < 100_600, "Riser")
    return spark.range(300_000).select(
        F.pmod(row_id, 150_000).alias("listener_id"),
        heavy_hitter.otherwise(row_id.cast("string")).alias("song_name"),
        F.when(row_id < 100_000, "Ash")
        .when(row_id < 200_000, "Birch")
        .alias("artist_name"),
        F.timestamp_seconds(row_id).alias("play_time"),
    )


def test_artist_reach(spark, folder, plays):
    audiences = defaultdict(set)
    for listener_id, _, artist, time in plays:
        for week in (time.date() - timedelta(days=time.weekday()), None):
            if artist is not None:
                audiences[artist, week].add(listener_id)
    actual = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_artist_reach(spark, folder))
    }
    exact = {group: len(listeners) for group, listeners in audiences.items()}
    assert actual == pytest.approx(exact, rel=0.05, abs=2)


def test_heavy_tracks(spark, folder):
    counts = Counter(
        collect_rows(
            snapshot.read_raw_history(spark, folder).select(*TRACK_KEY).dropna()
        )
    )
    actual = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_heavy_tracks(spark, folder))
    }
    assert actual.keys() >= {
        track for track, n in counts.items() if n >= 0.002 * counts.total()
    }
    for track, estimate in actual.items():
        assert counts[track] >= 0.001 * counts.total()
        assert abs(estimate - counts[track]) <= max(1, 0.0005 * counts.total())


def test_audience_overlap(spark, folder, plays):
    play_counts = Counter()
    audiences = defaultdict(set)
    for listener_id, _, artist, _ in plays:
        if artist is not None:
            play_counts[artist] += 1
            audiences[artist].add(listener_id)
    top_artists = sorted(
        sorted(play_counts, key=lambda artist: (-play_counts[artist], artist))[:50]
    )
    actual = collect_rows(estimates.approx_audience_overlap(spark, folder))
    assert [row[:2] for row in actual] == list(combinations(top_artists, 2))
    for a, b, union_size, intersection_size in actual:
        exact = (len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(crowd):
    reach = collect_rows(
        sketches.estimate_artist_reach(sketches.build_reach_sketches(crowd)),
        "listeners",
    )
    assert [listeners for (listeners,) in reach] == pytest.approx(
        [100_000] * 4, rel=0.05
    )
    (overlap,) = collect_rows(sketches.estimate_audience_overlap(crowd))
    assert overlap[2:] == pytest.approx((150_000, 50_000), abs=7500)
    heavy_hitters = dict(
        collect_rows(sketches.find_frequent_tracks(crowd), "song_name", "row_estimate")
    )
    assert heavy_hitters == pytest.approx({"Hit": 100_000, "Riser": 600}, abs=100)


def test_ingest_delay(spark, folder):
    items_df = filter_valid_times(
        feed.flatten_with_play_time(snapshot.pages(spark, folder))
    )
    first_seen = {
        row[:-1]: row[-1]
        for row in reversed(collect_rows(items_df, *PLAY_KEY, "fetched_at"))
    }
    delays = defaultdict(list)
    for play, fetched_at in first_seen.items():
        delays[fetched_at.date()].append((fetched_at - play[3]).total_seconds())
    actual = collect_rows(estimates.approx_ingest_delay(spark, folder))
    assert [row[:2] for row in actual] == [
        (day, p) for day in sorted(delays) for p in (50, 90, 99)
    ]
    for day, percentile, count, estimate in actual:
        exact = sorted(delays[day])
        min_rank = max(1, (percentile - 1) * count // 100)
        max_rank = math.ceil((percentile + 1) * count / 100)
        assert (
            count == len(exact)
            and exact[min_rank - 1] <= estimate <= exact[max_rank - 1]
        )


def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, folder, plays
):
    stored_keys = {(listener_id, time) for listener_id, _, _, time in plays}
    items_df = filter_valid_times(
        feed.flatten_with_play_time(snapshot.pages(spark, folder))
    )
    polled_keys = set(collect_rows(items_df, "listener_id", "play_time"))
    actual = collect_rows(estimates.approx_seen_plays(spark, folder))
    flagged_keys = {row[:2] for row in actual if row[2]}
    assert [row[:2] for row in actual] == sorted(polled_keys)
    assert {row[2] for row in actual} == {True, False}
    assert flagged_keys >= polled_keys & stored_keys
    assert len(flagged_keys - stored_keys) <= max(
        5, 0.02 * len(polled_keys - stored_keys)
    )


def test_similar_listeners(spark, folder, plays):
    artist_sets = defaultdict(set)
    for listener_id, _, artist, _ in plays:
        artist_sets[listener_id] |= {artist} - {None}
    artist_sets = {
        listener_id: artists
        for listener_id, artists in artist_sets.items()
        if len(artists) >= 5
    }
    actual = collect_rows(estimates.approx_similar_listeners(spark, folder))
    for listener_id, other_id, _, score in actual:
        assert listener_id != other_id
        assert score == len(artist_sets[listener_id] & artist_sets[other_id]) / len(
            artist_sets[listener_id] | artist_sets[other_id]
        )
    assert len({row[:2] for row in actual}) == len(actual)
    assert sum(row[3] for row in actual) >= 0.85 * sum(
        row[4] for row in brute_force_neighbours(artist_sets, 5)
    )
