"""Tests that models beat simple baselines on held-out plays, without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from earshot.models import embeddings, forecast, lapse, next_track, recommender
from earshot.models.segments import cluster_listeners
from earshot.operators.plays import filter_before_date, deduplicate_plays
from earshot.plans import estimates
from earshot.plans.dates import ARTIST_MODEL_CUT, LAPSE_CUT, TRACK_MODEL_CUT
from earshot.schemas import TRACK_KEY
from earshot.sources import snapshot
from tests.builders import make_timestamp, make_history, collect_rows


@pytest.fixture(scope="module")
def plays(spark, sample):
    """Return the sample's (listener, time, song, artist) tuples, sorted by listener and time."""
    return collect_rows(
        snapshot.plays(spark, sample), "listener_id", "play_time", *TRACK_KEY
    )


def steps(plays):
    """Return pairs of consecutive plays within a session, skipping plays with null names."""
    return [
        (play, next_play)
        for play, next_play in pairwise(play for play in plays if None not in play)
        if play[0] == next_play[0] and next_play[1] - play[1] <= timedelta(minutes=30)
    ]


def split_artists_at_cutoff(plays):
    """Split each listener's artists into those played before the cutoff and on or after it."""
    train_artists = defaultdict(set)
    test_artists = defaultdict(set)
    for listener_id, play_time, _, artist in plays:
        if artist is not None:
            (train_artists if play_time.date() < ARTIST_MODEL_CUT else test_artists)[
                listener_id
            ].add(artist)
    return train_artists, test_artists


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(dict)
    for listener_id, rank, artist, score in collect_rows(
        estimates.recommend_artists(spark, data_dir)
    ):
        assert rank == len(recommendations[listener_id]) + 1 and score <= min(
            recommendations[listener_id].values(), default=score
        )
        recommendations[listener_id][artist] = score
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, sample, plays):
    train_artists, test_artists = split_artists_at_cutoff(plays)
    listener_counts = Counter(
        artist for seen in train_artists.values() for artist in seen
    )
    popular_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    recommendations = collect_recommendations(spark, sample)
    assert all(
        len(recommendations[listener_id].keys() - seen) == 10
        for listener_id, seen in train_artists.items()
    )
    baseline_hits = sum(
        len(
            test_artists[listener_id].intersection(
                [artist for artist in popular_artists if artist not in seen][:10]
            )
        )
        for listener_id, seen in train_artists.items()
    )
    assert (
        sum(
            len(recommendations[listener_id].keys() & test_artists[listener_id])
            for listener_id in train_artists
        )
        >= 1.3 * baseline_hits
    )


def test_recommends_all_unseen_artists_when_few_remain(spark, awkward):
    plays = collect_rows(
        snapshot.plays(spark, awkward), "listener_id", "play_time", *TRACK_KEY
    )
    train_artists, _ = split_artists_at_cutoff(plays)
    recommendations = collect_recommendations(spark, awkward)
    for listener_id, seen in train_artists.items():
        unseen = set().union(*train_artists.values()) - seen
        assert recommendations[listener_id].keys() <= unseen and len(
            recommendations[listener_id]
        ) == min(10, len(unseen))


def test_lapse_predictions_meet_auc_threshold(spark, sample, plays):
    day_offsets = [
        (listener_id, (play_time.date() - LAPSE_CUT).days)
        for listener_id, play_time, _, _ in plays
    ]
    recent_counts = Counter(
        listener_id for listener_id, offset in day_offsets if -28 <= offset < 0
    )
    retained_ids = {
        listener_id for listener_id, offset in day_offsets if 0 <= offset < 14
    }
    predictions = collect_rows(estimates.predict_lapse(spark, sample))
    assert [row[:3] for row in predictions] == [
        (listener_id, recent_counts[listener_id], listener_id not in retained_ids)
        for listener_id in recent_counts
    ]
    lapsed_scores, retained_scores = (
        np.array([row[3] for row in predictions if row[2] is label])
        for label in (True, False)
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    assert (lapsed_scores[:, None] > retained_scores).mean() >= 0.75


def test_segments_are_compact_and_converged(spark, sample, plays):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for listener_id, play_time, _, _ in plays:
        hourly_counts[listener_id][play_time.hour] += 1
    assignments = collect_rows(estimates.listener_segments(spark, sample))
    eligible_listeners = [
        (listener_id, counts.sum())
        for listener_id, counts in hourly_counts.items()
        if counts.sum() >= 50
    ]
    assert [row[:2] for row in assignments] == eligible_listeners
    profiles = np.array(
        [hourly_counts[listener_id] / count for listener_id, count, _, _ in assignments]
    )
    segments = np.array([row[2] for row in assignments])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), segments]
    assert [row[3] for row in assignments] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("hours", [[], [9, 9], [1, 1, 1, 2, 2, 3, 4], range(7)])
def test_segment_count_is_capped_by_distinct_profiles(spark, hours):
    history_df = make_history(
        *(
            (listener_id, None, None, f"{hour:02d}:00")
            for listener_id, hour in enumerate(hours)
        )
    )
    assignments = collect_rows(
        cluster_listeners(deduplicate_plays(history_df), min_plays=1)
    )
    assert len(assignments) == len(hours)
    assert {row[2] for row in assignments} == set(range(min(6, len(set(hours)))))


def test_forecast_beats_seasonal_naive_baseline(spark, sample, plays):
    daily_counts = Counter(
        (artist, play_time.date())
        for _, play_time, _, artist in plays
        if artist is not None
    )
    train_artists = sorted(
        {artist for artist, day in daily_counts if day < ARTIST_MODEL_CUT}
    )
    forecast_dates = [ARTIST_MODEL_CUT + timedelta(days=offset) for offset in range(7)]
    predictions = collect_rows(estimates.forecast_artist_plays(spark, sample))
    assert [row[:3] for row in predictions] == [
        (artist, day, daily_counts[artist, day])
        for artist in train_artists
        for day in forecast_dates
    ]
    baseline_sse = sum(
        (daily_counts[artist, day - timedelta(weeks=1)] - actual) ** 2
        for artist, day, actual, _ in predictions
    )
    assert min(row[3] for row in predictions) >= 0
    assert (
        sum((predicted - actual) ** 2 for _, _, actual, predicted in predictions)
        <= 0.85 * baseline_sse
    )


def test_next_track_model_beats_popularity_baseline(spark, sample, plays):
    train_counts = Counter(
        play[2:]
        for play in plays
        if None not in play and play[1].date() < TRACK_MODEL_CUT
    )
    popular_tracks = [track for track, _ in train_counts.most_common(5)]
    predictions = collect_rows(estimates.next_track_model(spark, sample))
    test_plays = [play for _, play in steps(plays) if play[1].date() >= TRACK_MODEL_CUT]
    assert [row[:4] for row in predictions] == test_plays
    suggestions = [{tuple(track.values()) for track in row[4]} for row in predictions]
    assert all(
        len(tracks) == 5 and tracks <= train_counts.keys() for tracks in suggestions
    )
    model_hits = sum(
        play[2:] in tracks for play, tracks in zip(test_plays, suggestions, strict=True)
    )
    assert model_hits >= 3 * sum(play[2:] in popular_tracks for play in test_plays)


def test_suggestions_use_backoff_and_ignore_target_play(spark):
    tracks = [
        ("Rain", "Ash"),
        ("Fog", "Birch"),
        ("Hit", "Elm"),
        ("Hit", "Elm"),
        ("Dew", "Ash"),
    ]
    train_rows = [
        (1, *track, f"2024-08-01T10:0{minute}:00Z")
        for minute, track in enumerate(tracks)
    ]
    test_rows = [
        (2, "Rain", "Ash", "10:00"),
        (2, None, "Ash", "10:10"),
        (2, "New", "Fir", "10:30"),
    ]
    plays_df = deduplicate_plays(make_history(*train_rows, *test_rows))
    ((*_, suggestions),) = collect_rows(
        next_track.suggest_next_tracks(plays_df, make_timestamp("00:00").date())
    )
    assert [track["song_name"] for track in suggestions] == [
        "Fog",
        "Dew",
        "Rain",
        "Hit",
    ]


def test_consecutive_held_out_tracks_have_similar_embeddings(spark, sample, plays):
    train_counts = Counter(
        play[2:]
        for play in plays
        if None not in play and play[1].date() < TRACK_MODEL_CUT
    )
    embedding_rows = collect_rows(estimates.track_embeddings(spark, sample))
    assert [row[:3] for row in embedding_rows] == sorted(
        (*track, count) for track, count in train_counts.items() if count >= 5
    )
    vectors = np.array([row[3] for row in embedding_rows])
    track_index = {row[:2]: i for i, row in enumerate(embedding_rows)}
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    percentile_ranks = []
    for first, second in steps(plays):
        pair = {first[2:], second[2:]}
        if first[1].date() >= TRACK_MODEL_CUT and len(pair & track_index.keys()) == 2:
            similarities = vectors @ vectors[track_index[first[2:]]]
            percentile_ranks.append(
                (similarities < similarities[track_index[second[2:]]]).mean()
            )
    assert len(percentile_ranks) >= 500 and np.mean(percentile_ranks) >= 0.8


@pytest.mark.parametrize(
    ("model", "truth"),
    [
        (recommender.recommend_artists, []),
        (lapse.predict_lapse, ["lapsed"]),
        (forecast.forecast_artist_plays, ["plays"]),
        (embeddings.track_embeddings, []),
    ],
)
def test_plays_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, awkward, model, truth
):
    history_df = snapshot.read_parsed_history(spark, awkward)
    train_df = filter_before_date(history_df, LAPSE_CUT).repartition(5)
    full_history_predictions = collect_rows(model(history_df, LAPSE_CUT).drop(*truth))
    train_only_predictions = collect_rows(model(train_df, LAPSE_CUT).drop(*truth))
    assert (
        full_history_predictions and full_history_predictions == train_only_predictions
    )
