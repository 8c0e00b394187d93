"""Tests for graph algorithms against brute force and synthetic graphs with known structure."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from earshot import schemas
from earshot.analytics import networks
from earshot.analytics.habits import build_artist_edges
from earshot.operators import graphs
from earshot.plans import music
from earshot.session import materialize_to_parquet
from earshot.sources import snapshot
from tests.builders import make_timestamp, make_df, item, make_page, pages, collect_rows


def test_long_chains_are_single_components(spark):
    nodes = random.Random(1).sample(range(401), 401)
    chains = [nodes[:300], nodes[300:400], nodes[400:]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (nodes[0], nodes[0])
    ]
    components_df = graphs.connected_components(
        make_df("node int", [(node,) for node in nodes]),
        make_df("src int, dst int", edges * 2),
    )
    assert collect_rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_collaboration_graph_handles_artist_list_too_large_for_pairwise_edges(spark):
    artists = [f"Voice {i:05d}" for i in range(50_000)]
    artist_lists = [
        artists,
        [artists[7], artists[9], "Ash", None],
        ["Ash", "Birch", "Ash"],
        ["Cedar"],
    ]
    pages_df = pages(
        make_page(1, 1, *(item(None, None, *names) for names in artist_lists))
    )
    components = {
        row[0]: row[1:]
        for row in collect_rows(networks.find_collaboration_components(pages_df))
    }
    assert [components[name] for name in (artists[0], artists[9], "Ash", "Cedar")] == [
        ("Ash", 50_002, 49_999),
        ("Ash", 50_002, 50_000),
        ("Ash", 50_002, 3),
        ("Cedar", 1, 0),
    ]
    distance_counts = Counter(
        row[1:]
        for row in collect_rows(networks.compute_collaboration_distance(pages_df))
    )
    assert distance_counts == {
        (0, None): 1,
        (1, artists[7]): 50_000,
        (2, "Ash"): 1,
        (None, None): 1,
    }


def test_pagerank_matches_exact_stationary_distribution(spark, folder):
    plays = collect_rows(
        snapshot.plays(spark, folder), "listener_id", "play_time", "artist_name"
    )
    plays = [play for play in plays if play[2] is not None]
    artist_index = {
        artist: i for i, artist in enumerate(sorted({play[2] for play in plays}))
    }
    weights = np.zeros((len(artist_index), len(artist_index)))
    for (listener_id, time, artist), (
        next_listener_id,
        next_time,
        next_artist,
    ) in pairwise(plays):
        if (
            listener_id == next_listener_id
            and artist != next_artist
            and next_time - time <= timedelta(minutes=30)
        ):
            weights[artist_index[artist], artist_index[next_artist]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(artist_index), 0.15 / len(artist_index))
    exact = np.linalg.solve(
        np.eye(len(artist_index)) - 0.85 * transition_matrix.T, teleport
    )
    scores = dict(collect_rows(music.artist_pagerank(spark, folder)))
    assert scores == pytest.approx(
        dict(zip(artist_index, exact, strict=True)), rel=1e-7
    )


def test_known_communities_are_detected_despite_shared_account(spark):
    rng = random.Random(2)
    communities = [
        [f"{genre} {i}" for i in range(12)] for genre in ("Folk", "Jazz", "Punk")
    ]
    all_artists = [None, *(artist for community in communities for artist in community)]
    plays = [(99, "Rain", "Loner", make_timestamp("00:00"))]
    for listener_id in range(60):
        for minute in range(40 if listener_id else 1200):
            candidates = (
                communities[listener_id % 3]
                if listener_id and rng.random() < 0.9
                else all_artists
            )
            plays.append(
                (
                    listener_id,
                    "Rain",
                    rng.choice(candidates),
                    make_timestamp("00:00") + timedelta(minutes=minute),
                )
            )
    communities_df = networks.detect_artist_communities(
        make_df(schemas.PLAY_ARCHIVE, plays).toDF(*schemas.PLAY_KEY)
    )
    members = collect_rows(
        communities_df, "artist_name", "scene", "scene_size", "inside_share"
    )
    assert all(artist[:4] == community[:4] for artist, community, _, _ in members)
    assert Counter(size for _, _, size, _ in members) == {12: 36, 1: 1}
    assert all(share > 0.6 for artist, _, _, share in members if artist != "Loner")


def test_community_detection_converges_near_local_modularity_optimum(spark, sample):
    edges_df = materialize_to_parquet(build_artist_edges(snapshot.plays(spark, sample)))
    labels = dict(collect_rows(graphs.detect_communities(edges_df)))
    community_weights = defaultdict(Counter)
    volumes = Counter()
    for src, dst, weight in collect_rows(edges_df):
        community_weights[src][labels[dst]] += weight
        volumes[labels[src]] += weight
    total_weight = volumes.total()
    modularity = 0.0
    remaining_gain = 0.0
    for node, weights in community_weights.items():
        label, degree, share = (
            labels[node],
            weights.total(),
            weights.total() / total_weight,
        )
        gains = {
            c: weights[c] - share * (volumes[c] - degree * (c == label))
            for c in {label, *weights}
        }
        modularity += (weights[label] - share * volumes[label]) / total_weight
        remaining_gain += 2 * (max(gains.values()) - gains[label]) / total_weight
    assert modularity > 0.2 and remaining_gain < 0.002
