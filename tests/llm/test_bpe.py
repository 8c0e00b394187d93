"""Test the backtracking encoder against reference BPE merging and the tokenizers library."""

import json
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm.arrays import to_list_array
from earshot.llm.backtracking import BacktrackingEncoder
from earshot.llm.bpe import BytePairCodec, resolve_tokenizer_path
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "　",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]
EDGE_CASE_FRAGMENTS += ["the", "Σ", "İ", "e", "́", "42", "!", "\x1c", "aaaa", "ᄀ", "ᅡ"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = resolve_tokenizer_path(request.param)
    return BytePairCodec(path), Tokenizer.from_file(str(path))


def assert_same_as_library(pair, texts):
    codec, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.ids_of(pa.array(texts))
    assert to_list_array(*ids).to_pylist() == expected
    assert codec.texts_of(*ids).to_pylist() == [
        reference.decode(x, False) for x in expected
    ]


def apply_reference_merges(word, merges):
    tokens = list(word)
    ranks = {merge: rank for rank, merge in enumerate(merges)}
    while candidates := [
        (ranks[bigram], i)
        for i, bigram in enumerate(pairwise(tokens))
        if bigram in ranks
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_backtracking_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, [3.0 ** -len(token) for token in tokens], k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    encoder = BacktrackingEncoder({token: i for i, token in enumerate(tokens)}, merges)
    for word in map("".join, product("ab", repeat=10)):
        assert [tokens[i] for i in encoder.encode(word)] == apply_reference_merges(
            word, merges
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join)
)
def test_encode_and_decode_match_library_for_arbitrary_text(pair, text):
    assert_same_as_library(pair, [text, ""])


def test_latin_character_tokenization_matches_library(pair):
    assert_same_as_library(
        pair, [f"A{c}b {c}{c} 1{c}! {c}" for c in map(chr, range(0x400))]
    )


def test_encodes_edge_case_text_columns_without_truncation(pair):
    codec, reference = pair
    encoded_df = make_documents(EDGE_CASE_TEXTS).select(
        "text", codec.encode().alias("ids"), codec.round_trip()
    )
    for text, ids, round_trip, decoded in encoded_df.select(
        "*", codec.decode()
    ).collect():
        assert (
            ids
            == round_trip.ids
            == reference.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded == round_trip.decoded == reference.decode(ids, False)
    assert make_documents([]).select(codec.encode()).collect() == []


def test_decode_skips_unknown_ids_and_replaces_invalid_bytes(pair):
    codec, reference = pair
    df = make_df(
        "ids array<int>", [(None,), ([],), ([64, None, -5, 10**6, 65],), ([127, 64],)]
    )
    actual = [text for (text,) in df.select(codec.decode()).collect()]
    assert actual == ["", "", reference.decode([64, 65]), reference.decode([127, 64])]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(resolve_tokenizer_path("byte_bpe_50k.json").read_text("utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        BytePairCodec(tmp_path / "other.json")
