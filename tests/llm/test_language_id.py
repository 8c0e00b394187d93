"""Test Kneser-Ney smoothing against its formula, and language identification on held-out texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import kneser_ney, language_id
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ["east", "north", "south"]


def make_labelled_texts(rows):
    return with_conflicting_columns(make_df("lang string, text string", rows))


def verdicts(identifier, texts):
    return [
        prediction
        for (prediction,) in make_documents(texts)
        .select(identifier.identify())
        .collect()
    ]


@pytest.fixture(scope="module")
def identifier():
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, lang, rng.randint(2, 200)))
        for lang in LANGUAGES * 100
    ]
    return language_id.fit(
        make_labelled_texts(
            [*rows, (None, "no label"), ("east", None), ("digits", "1 2")]
        )
    )


def test_char_ngrams_are_normalized_and_do_not_cross_text_boundaries():
    ngrams = kneser_ney.extract_char_ngrams(pa.array(["1. Ab, É!", "", "?", "c"]), 3)
    decoded = ["".join(map(chr, ngrams.distinct[i])) for i in ngrams.sequence]
    assert decoded == ["  a", " ab", "ab ", "b é", " é ", "  c", " c "]
    assert ngrams.has_letter.tolist() == [True, False, False, True]


def test_probabilities_match_kneser_ney_formula():
    rng = random.Random(2)
    train_text = generate_text(rng, "north", 300)
    test_text = generate_text(rng, "north", 50) + " zebra"
    counts = {
        3: Counter(f"  {train_text} "[i : i + 3] for i in range(len(train_text) + 1))
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def reference_probability(ngram):
        if not ngram:
            return 1 / 65536
        order_counts = counts[len(ngram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        lower_order_prob = reference_probability(ngram[1:])
        successor_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        mass = (
            max(order_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        )
        return mass / sum(successor_counts) if successor_counts else lower_order_prob

    train_ngrams, test_ngrams = (
        kneser_ney.extract_char_ngrams(pa.array([text]), 3)
        for text in (train_text, test_text)
    )
    model = kneser_ney.estimate_model(
        train_ngrams.distinct, np.bincount(train_ngrams.sequence)
    )
    actual = kneser_ney.compute_probabilities(
        model, kneser_ney.build_suffix_levels(test_ngrams.distinct)
    )
    assert actual == pytest.approx(
        [reference_probability("".join(map(chr, row))) for row in test_ngrams.distinct]
    )
    all_successors = np.array(
        [[ord("t"), ord("h"), code_point] for code_point in range(65536)], np.uint32
    )
    probabilities = kneser_ney.compute_probabilities(
        model, kneser_ney.build_suffix_levels(all_successors)
    )
    assert probabilities.sum() == pytest.approx(1)


def test_identifies_held_out_texts_and_rejects_unknown_language(identifier):
    rng = random.Random(3)
    expected = LANGUAGES * 100
    known = verdicts(
        identifier,
        [generate_text(rng, lang, rng.randint(3, 100)).upper() for lang in expected],
    )
    assert [prediction.lang for prediction in known] == expected
    assert not any(prediction.rejected for prediction in known)
    assert np.mean([prediction.score for prediction in known]) > 0.95
    unknown = verdicts(
        identifier, [generate_text(rng, "unknown", 10) for _ in range(50)]
    )
    assert all(
        prediction.rejected and prediction.lang in LANGUAGES for prediction in unknown
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(identifier):
    rng = random.Random(4)
    mostly_south = (
        f"{generate_text(rng, 'north', 5000)} {generate_text(rng, 'south', 200_000)}"
    )
    *edge_case_predictions, long_text_prediction = verdicts(
        identifier, [*EDGE_CASE_TEXTS, mostly_south]
    )
    assert long_text_prediction.lang == "south"
    for text, prediction in zip(EDGE_CASE_TEXTS, edge_case_predictions, strict=True):
        if any(character.isalpha() for character in text or ""):
            assert prediction.lang in LANGUAGES and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0.0, None, True)


def test_breaks_ties_alphabetically():
    tied_model = language_id.fit(
        make_labelled_texts([("b", "same words"), ("a", "same words")] * 2)
    )
    assert [(x.lang, x.score, x.rejected) for x in verdicts(tied_model, ["same"])] == [
        ("a", 0.5, False)
    ]


def test_untrained_model_returns_undetermined_and_rejects_only_blank_texts():
    untrained_model = language_id.fit(make_labelled_texts([]))
    predictions = verdicts(untrained_model, ["words", None])
    assert [(x.lang, x.rejected) for x in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert verdicts(untrained_model, []) == []
