"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from earshot.llm import jaccard_join
from earshot.llm.arrays import lengths_to_offsets
from earshot.llm.jaccard_join import JaccardJoin
from earshot.llm.tiles import build_bitmaps
from tests.builders import collect_rows, collect_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    split_words,
)


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def generate_near_duplicates(rng):
    """Generate successively edited texts of varying lengths, plus many that share one passage."""
    texts = []
    shared_passage = generate_text(rng, "east", 60)
    for size in [*range(1, 30), *range(30, 200, 9)]:
        words = generate_text(rng, "north", size).split()
        for _ in range(7):
            texts.append(" ".join(words))
            start = rng.randrange(len(words) + 1)
            num_deleted = rng.randrange(2 + size // 8)
            words[start : start + num_deleted] = generate_text(
                rng, "south", rng.randrange(2)
            ).split()
    texts += [
        f"{shared_passage}\n{generate_text(rng, 'north', size)}" for size in range(40)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(4, 85, 1 << 19), (2, 50, 1500), (1, 80, 600)]
)
def test_pairs_and_connected_components_match_brute_force(width, percent, block):
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME \t text twice",
        *generate_near_duplicates(random.Random(width)),
    ]
    sets = [shingles(text, width) for text in texts]
    edges = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    component_ids = list(range(len(sets)))
    for a, b, _ in edges:
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [low if label == high else label for label in component_ids]

    join = JaccardJoin(
        make_documents(texts), width, percent / 100, block_shingles=block
    )
    assert collect_rows(join.classes()) == [
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            sum(doc_id in edge[:2] for edge in edges),
        )
        for doc_id, doc_shingles in enumerate(sets)
    ]
    representatives = [
        sets.index(doc_shingles) if doc_shingles else doc_id
        for doc_id, doc_shingles in enumerate(sets)
    ]
    assert collect_rows(join.membership(), "doc_id", "representative") == list(
        enumerate(representatives)
    )
    expected_pairs = [
        (a, b, n)
        for a, b, n in edges
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert len(expected_pairs) > 100 and collect_rows(join.pairs()) == expected_pairs


def test_threshold_is_inclusive_and_large_cluster_avoids_all_pairs_comparison(
    monkeypatch,
):
    words = [f"w{number}" for number in range(200)]
    tile_inputs = []
    original_per_tile = jaccard_join._per_tile
    monkeypatch.setattr(
        jaccard_join,
        "_per_tile",
        lambda *args: tile_inputs.append(args[0]) or original_per_tile(*args),
    )
    cluster = [[*words[100:], f"own{number}"] for number in range(3000)]
    texts = map(" ".join, [words[:20], words[:17], words[4:20], *cluster, words[112:]])
    components_df = JaccardJoin(
        make_documents(texts), 1, 0.85, block_shingles=30_000
    ).classes()
    expected = [(0, 1), (0, 1), (2, 0), *[(3, 3000)] * 3001]
    assert collect_rows(components_df, "component_id", "n_links") == expected
    tile_sizes = collect_values(tile_inputs[0].groupBy("tile").count(), "count")
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 2.1 * len(cluster)


def test_bitmap_hamming_distance_is_lower_bound_on_symmetric_difference():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 300, 80)).astype(np.uint64) for _ in range(30)]
    bitmaps = build_bitmaps(
        np.concatenate(sets), lengths_to_offsets([len(hashes) for hashes in sets])
    )
    for a, b in combinations(range(30), 2):
        hamming_distance = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum()
        assert 0 < hamming_distance <= len(np.setxor1d(sets[a], sets[b]))


def test_deduplication_keeps_one_row_per_component_and_preserves_columns():
    text = generate_text(random.Random(5), "north", 100)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (4, None),
        (None, "no id"),
    ]
    docs = make_documents_with_ids([*rows, (5, "one text"), (5, "another text")])
    deduplicated_df = JaccardJoin(docs).deduplicated()
    assert collect_values(deduplicated_df, "doc_id") == [1, 3, 4, 5]
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.exceptAll(docs).isEmpty()
    )


def test_empty_input_produces_no_components():
    assert JaccardJoin(make_documents([])).classes().collect() == []
