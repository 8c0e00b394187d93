"""Test the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import arrays
from earshot.llm.sampling import sample_by_label
from earshot.llm.sieve import split_by_bitmap_filter
from earshot.llm.word_cache import WordCache
from tests.builders import make_df, collect_rows, collect_values
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.text(" \t\n\x0b\x00\x1faAbZé🌙", max_size=30), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_respects_text_boundaries_in_sliced_array(texts):
    words, offsets = arrays.split_words(pa.array(["before", *texts])[1:])
    actual = arrays.to_list_array(words.cast(pa.string()), offsets).to_pylist()
    assert actual == [split_words(text) for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hash_strings_uses_every_byte_and_is_batch_independent(texts):
    texts = [
        *texts,
        *(text + "\x00" for text in texts),
        *(text[::-1] for text in texts),
    ]
    hashes = arrays.hash_strings(pa.array(texts)).tolist()
    assert hashes == [arrays.hash_strings(pa.array([text]))[0] for text in texts]
    assert len(set(hashes)) == len(set(texts))


def test_segment_sum_and_chunking_handle_empty_and_oversized_items():
    offsets = arrays.lengths_to_offsets([0, 2, 0, 1, 0])
    assert arrays.segment_sum(np.array([1, 2, 4]), offsets).tolist() == [0, 3, 0, 4, 0]
    slices = arrays.iter_chunk_slices(pa.array(["ab", "", "cd", "too long", "e"]), 4)
    assert list(slices) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_word_cache_respects_size_limit():
    cache = WordCache(str.encode, size=1000)
    assert all(cache[str(number)] == str(number).encode() for number in range(500))
    assert len(cache) < 10


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(5000).union(make_df("id long", [(None,)]))
    candidates_df, unmatched_df = split_by_bitmap_filter(
        df, spark.range(0, 5000, 50), "id"
    )
    candidate_ids = collect_values(candidates_df, "id")
    assert set(range(0, 5000, 50)) <= set(candidate_ids) and len(candidate_ids) < 105
    assert len(candidate_ids) + unmatched_df.count() == 5001


def test_sample_is_capped_per_label_and_ignores_duplicates_and_row_order():
    rows = [("big", f"text {number:05d}") for number in range(3000)]
    rows += [("tiny", "x" * 5000), ("blank", ""), (None, "unlabelled")]

    def collect_sample(rows):
        return collect_rows(
            sample_by_label(make_df("kind string, t string", rows), "kind", "t", 2000)
        )

    sample = collect_sample(rows)
    assert [label for label, _, _ in sample] == ["big"] * 100 + ["tiny"]
    assert sample == collect_sample(rows[::-1] + rows[:1] * 500)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, (1 << 64) - 1)))
def test_argsort_hashes_orders_keys_differing_only_in_low_bits(keys):
    order = arrays.argsort_hashes(np.array(keys, np.uint64))
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


@pytest.mark.parametrize(
    "keys", [[], [5], [3, 1, 3, 2, 1 << 63, 1, (1 << 63) + 1, 1 << 63, 0]]
)
def test_distinct_hashes_handles_slot_collisions(keys):
    hashes = np.array(keys, np.uint64)
    indices, inverse = arrays.distinct_hashes(hashes)
    assert len(indices) == len(set(keys)) and hashes[indices][inverse].tolist() == keys
