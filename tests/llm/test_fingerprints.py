"""Test sketch subtraction and peeling against exact set differences."""

import random

import pytest
from pyspark.sql import functions as F

from earshot.llm import fingerprints
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)


def split_paragraphs(text):
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def make_paragraph_text(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compare_versions(pairs, cells=96):
    versions = with_conflicting_columns(make_df("old string, new string", pairs))
    digests = {
        f"{side}_digests": fingerprints.paragraph_digests(side)
        for side in ("old", "new")
    }
    return fingerprints.with_changes(
        versions.withColumns(digests), "old", "new", cells=cells
    )


@pytest.mark.parametrize("cells", [3, 96])
def test_peeling_recovers_exact_paragraph_diff(cells):
    rng = random.Random(1)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS[:5] for new in EDGE_CASE_TEXTS]
    for _ in range(150):
        pairs.append(
            [
                make_paragraph_text(rng.choices(range(150), k=rng.randrange(120)))
                for _ in "ab"
            ]
        )
    rows = compare_versions(pairs, cells).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = split_paragraphs(row.old), split_paragraphs(row.new)
        assert row.changes.complete
        assert row.changes.removed == sorted(
            set(row.old_digests) - set(row.new_digests)
        )
        assert row.changes.added == sorted(set(row.new_digests) - set(row.old_digests))
        assert row.changes.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )


def test_sketch_size_scales_with_diff_size_not_text_length():
    pairs = [
        (make_paragraph_text(range(20_000)), make_paragraph_text(range(5, 20_005))),
        (make_paragraph_text(range(2000)), ""),
    ]
    small_diff, large_diff = (row.changes for row in compare_versions(pairs).collect())
    assert (small_diff.cells, len(small_diff.removed), len(small_diff.added)) == (
        96,
        5,
        5,
    )
    assert (large_diff.cells, len(large_diff.removed)) == (96 * 4**3, 2000)


def test_serialized_sketches_recover_small_diffs_and_flag_large_diffs_incomplete():
    texts = [make_paragraph_text(range(500)), make_paragraph_text(range(1, 500)), None]
    serialized = fingerprints.serialize_sketch(
        fingerprints.build_fingerprint("text")["sketch"]
    )
    full, shorter, empty = (
        row[0] for row in make_documents(texts).select(serialized).collect()
    )
    pairs_df = make_df(
        "a string, b string", [(full, shorter), (full, empty), (empty, empty)]
    )
    sketches = [fingerprints.deserialize_sketch(side) for side in "ab"]
    small_diff, large_diff, empty_diff = (
        x
        for (x,) in pairs_df.select(fingerprints.diff_sketches(*sketches, 96)).collect()
    )
    assert (small_diff.complete, len(small_diff.removed), small_diff.added) == (
        True,
        1,
        [],
    )
    assert not large_diff.complete and empty_diff.complete


def test_diff_avoids_python_udfs_and_shuffles_and_handles_empty_input():
    df = (
        compare_versions([])
        .union(compare_versions([("a", "b")]).repartition(1))
        .filter(F.rand() > 2)
    )
    assert df.collect() == [] and "Python" not in get_physical_plan(df)
    assert "Exchange" not in get_physical_plan(compare_versions([("a", "b")]))
