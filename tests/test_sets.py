"""Tests for set similarity and frequent itemsets against brute-force reference results."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from earshot.operators import itemsets, similarity
from tests.builders import make_df, collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def make_memberships(sets: dict[int, set]):
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    return make_df("owner bigint, member bigint", rows)


def brute_force_neighbours(
    sets: dict[int, set], k: int, min_shared: int = 1
) -> list[tuple]:
    rows = []
    for owner, members in sorted(sets.items()):
        candidates = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                neighbour,
                len(members & other_members),
            )
            for neighbour, other_members in sets.items()
            if neighbour != owner and len(members & other_members) >= min_shared
        )
        for rank, (negated_jaccard, neighbour, shared_count) in enumerate(
            candidates[:k], 1
        ):
            rows.append((owner, rank, neighbour, shared_count, -negated_jaccard))
    return rows


@pytest.mark.parametrize(("tile_pairs", "working_cells"), [(2048, 1 << 22), (12, 40)])
def test_exact_search_matches_brute_force_regardless_of_tiling(
    monkeypatch, tile_pairs, working_cells
):
    monkeypatch.setattr(similarity, "_WORKING_CELLS", working_cells)
    rng = random.Random(3)
    sets = {
        owner: {-1, *rng.sample(range(30), rng.randrange(12))} for owner in range(150)
    }
    sets[150] = set(range(-1, 400))
    result_df = similarity.find_exact_neighbours(
        make_memberships(sets), 5, 3, tile_pairs
    )
    assert collect_rows(result_df) == brute_force_neighbours(sets, 5, 3)


def test_tile_allocates_counters_only_for_observed_pairs():
    width = 1 << 22
    columns = {"entries": [[3 * width + 7]] * 3, "other_entries": [[5 * width - 1]] * 3}
    result_batch = next(
        similarity._find_tile_neighbours(
            0, 1, iter([pa.record_batch(columns)]), width, 5, 3
        )
    )
    assert [tuple(row.values()) for row in result_batch.to_pylist()] == [
        (0, 1, 7, width - 1, 3, 0.75)
    ]


def test_approximate_search_is_close_to_brute_force_with_small_cells():
    rng = random.Random(4)
    sets = {
        owner: {-1, *(owner % 30 * 20 + member for member in rng.sample(range(25), 10))}
        for owner in range(900)
    }
    neighbour_rows = collect_rows(
        similarity.find_approximate_neighbours(make_memberships(sets), 5, cell_size=16)
    )
    for owner, _, neighbour, _, jaccard in neighbour_rows:
        assert jaccard == len(sets[owner] & sets[neighbour]) / len(
            sets[owner] | sets[neighbour]
        )
    assert sum(row[4] for row in neighbour_rows) >= 0.85 * sum(
        row[4] for row in brute_force_neighbours(sets, 5)
    )


def test_identical_sets_are_split_into_bounded_cells():
    identical_sets_df = make_df(
        "owner bigint, members array<bigint>",
        [(owner, [1, 2]) for owner in range(2000)],
    )
    cells_per_owner, cell_sizes = map(
        Counter,
        zip(
            *collect_rows(similarity._assign_cells(identical_sets_df, 50)), strict=True
        ),
    )
    assert len(cells_per_owner) == 2000 and len(set(cells_per_owner.values())) == 1
    assert max(cell_sizes.values()) < 100


def test_frequent_itemsets_are_exact_with_baskets_containing_all_items(monkeypatch):
    monkeypatch.setattr(itemsets, "_MATRIX_CELLS", 1000)
    rng = random.Random(5)
    items = [f"item {i}" for i in range(40)]
    baskets = [
        set(rng.choices(items, range(40), k=rng.randint(1, 12))) for _ in range(300)
    ]
    baskets += [set(items)] * 9
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = itemsets.frequent_itemsets(
        make_df("basket int, item string", rows), len(baskets), 14, 3
    )
    assert collect_rows(result_df) == sorted(
        (list(itemset), support)
        for itemset, support in support_counts.items()
        if support >= 14
    )
