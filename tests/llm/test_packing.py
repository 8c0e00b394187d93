"""Tests for lossless sequence packing, best-fit bin packing and cached tokenization."""

import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import packing
from earshot.llm.bpe import resolve_tokenizer_path
from earshot.llm.word_cache import VectorizedWordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    make_documents_with_ids,
)


@pytest.fixture(scope="module")
def tokenizer():
    return packing.RankedTokenizer(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def reference_best_fit(sizes, length):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= length), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 33))
def test_best_fit_decreasing_matches_brute_force(sizes, length):
    row_indices = packing.best_fit_decreasing(np.array(sizes, int), length)
    assert sorted(np.bincount(row_indices, sizes)) == reference_best_fit(sizes, length)


@pytest.mark.parametrize("length", [128, 70_000])
def test_packed_rows_round_trip_every_document(tokenizer, paths, length):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>  two  spaces \n"]
    texts += [generate_text(rng, "south", rng.randrange(120)) for _ in range(600)]
    packed_df = packing.pack_sequences(
        make_documents(texts).repartition(2), tokenizer, length, shard_tokens=5000
    )
    table = packing.write_packed(packed_df, paths.target).toArrow().combine_chunks()
    ids = packing.to_matrix(table["input_ids"].chunk(0), length)
    positions = packing.to_matrix(table["position_ids"].chunk(0), length)
    segments = defaultdict(dict)
    for i, row in enumerate(table.to_pylist()):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        assert (ids[i, bounds[-1] :] == tokenizer.end_id).all()
        assert not positions[i, bounds[-1] :].any()
        spans = zip(
            row["doc_ids"], row["doc_offsets"], bounds[:-1], bounds[1:], strict=True
        )
        for doc_id, offset, start, stop in spans:
            assert positions[i, start:stop].tolist() == list(range(stop - start))
            segments[doc_id][offset] = ids[i, start:stop].tolist()
    for doc_id, text in enumerate(texts):
        tokens = [*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end_id]
        starts = range(0, len(tokens), length)
        assert segments[doc_id] == {
            start: tokens[start : start + length] for start in starts
        }
    assert table.group_by(["shard", "row"]).aggregate([]).num_rows == table.num_rows
    sizes = defaultdict(list)
    for row in table.select(["shard", "cu_seqlens"]).to_pylist():
        sizes[row["shard"]] += np.diff(row["cu_seqlens"]).tolist()
    loads = [
        load
        for shard_sizes in sizes.values()
        for load in reference_best_fit(shard_sizes, length)
    ]
    assert len(sizes) > 10 and sorted(table["n_tokens"].to_pylist()) == sorted(loads)


def test_duplicate_rows_and_null_ids_are_packed_without_shuffle(tokenizer):
    packed_df = packing.pack_sequences(
        make_documents_with_ids([(1, "a"), (1, "a"), (None, None)]).coalesce(1),
        tokenizer,
        8,
    )
    assert packed_df.select("doc_ids", "cu_seqlens").collect() == [
        ([1, 1, None], [0, 2, 4, 5])
    ]
    assert "Exchange" not in get_physical_plan(packed_df)


def test_empty_input_writes_no_rows(tokenizer, paths):
    assert (
        packing.write_packed(
            packing.pack_sequences(make_documents([]), tokenizer), paths.target
        ).count()
        == 0
    )


def test_uncached_words_are_encoded_once_in_one_batch():
    tokenizer = packing.RankedTokenizer(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    text = "".join(f" word{i}" for i in range(200))
    expected = [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id]
    tokenizer.encoding = Mock(wraps=tokenizer.encoding)
    for _ in range(2):
        assert tokenizer.ids_of(pa.array([text]))[0].tolist() == expected
    assert [call.args[0] for call in tokenizer.encoding.mock_calls if call.args[0]] == [
        text
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\0\x1c\x85\xa0\u2003\u3000'stl1.é€語😀", max_size=20), max_size=8
    )
)
def test_token_ids_match_full_text_encoding(tokenizer, texts):
    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id] for text in texts
    ]
    ids, lengths = tokenizer.ids_of(pa.array(texts, pa.string()))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("size", [0, 500, 5000])
def test_small_word_cache_never_returns_wrong_entry(size):
    rng = random.Random(2)
    cache = VectorizedWordCache(lambda words: words, size)
    for _ in range(30):
        words = pa.array(
            [b"%d" % rng.randrange(400) for _ in range(60)], pa.large_binary()
        )
        assert cache.of_each(words) == words


def test_long_whitespace_run_is_encoded_losslessly(tokenizer):
    text = "a" + " \n" * 1_000_000 + "b"
    ids, _ = tokenizer.ids_of(pa.array([text]))
    assert tokenizer.encoding.decode(ids[:-1].tolist()) == text
