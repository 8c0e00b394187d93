"""Tests for branch-and-bound top-k search against brute-force scoring."""

import numpy as np
import pytest

from earshot.llm import ball_tree
from earshot.llm.top_k_search import build_index
from tests.builders import make_df, collect_rows
from tests.llm.corpus import with_conflicting_columns


def vectors(rows):
    return with_conflicting_columns(
        make_df("vec_id long, embedding array<double>", rows)
    )


def test_ranking_with_ties_is_exact_across_shards_rounds_and_blocks():
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (900, 5))
    matrix[::3] = matrix[0]
    expected = []
    for query_id in range(0, 900, 10):
        scores = matrix @ matrix[query_id]
        top_k = sorted((-int(scores[i]), i) for i in range(900) if i != query_id)[:7]
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    vectors_df = vectors(enumerate(matrix.tolist()))
    index = build_index(vectors_df, shard_values=400, leaf_size=4)
    assert index.shards > 8
    assert (
        collect_rows(
            index.search(vectors_df.filter("vec_id % 10 = 0"), 7, block_size=32)
        )
        == expected
    )


def test_bounds_prune_most_clustered_vectors_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(40, 8)), 100, axis=0) + rng.normal(
        0, 0.05, (4000, 8)
    )
    tree = ball_tree.build_ball_tree(np.arange(4000), matrix, leaf_size=16)
    exact_scores = np.sort(matrix[:1] @ matrix.T)[:, ::-1]

    def search(min_score):
        top_k = ball_tree.TopKSearch(np.arange(1), matrix[:1], np.array([min_score]), 5)
        top_k.run(tree, skip_own=False)
        return top_k

    assert search(-np.inf).scores == pytest.approx(exact_scores[:, :5])
    assert search(exact_scores[0, 0] + 5).scored < search(-np.inf).scored < 1000


def test_search_handles_invalid_duplicate_and_ragged_vectors():
    invalid_rows = [
        (10, None),
        (11, [1, None]),
        (12, [np.nan, 1]),
        (13, [-np.inf, 1]),
        (None, [9, 9]),
    ]
    vectors_df = vectors(
        [(1, [1, 2]), (1, [1, 2]), (1, [5, 5]), (2, [3]), (3, []), *invalid_rows]
    )
    assert collect_rows(
        build_index(vectors_df, shard_values=3).search(vectors_df, 20)
    ) == [
        (1, 1, 2, 3),
        (1, 2, 3, 0),
        (2, 1, 1, 3),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]


def test_empty_index_or_queries_return_no_rows():
    vectors_df = vectors([(1, [1.0])])
    empty_df = vectors([])
    assert build_index(empty_df).search(vectors_df, 3).collect() == []
    assert build_index(vectors_df).search(empty_df, 3).collect() == []
    assert collect_rows(
        build_index(vectors_df).search(vectors_df, 3, skip_own=False)
    ) == [(1, 1, 1, 1)]
