"""Test domain classification and fitting sampling rates to a target mixture."""

import random

import numpy as np
import pytest

from earshot.llm import domains, mixing
from tests.builders import make_df, collect_rows, collect_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_documents_with_ids,
    with_conflicting_columns,
    split_words,
)

DOMAIN_NAMES = ["east", "north", "south"]
LABELS_SCHEMA = "doc_id long, domain string"
MEMBERS_SCHEMA = "n_tokens long, posteriors array<double>"


@pytest.fixture(scope="module")
def classifier():
    rng = random.Random(1)
    rows = [(name, generate_text(rng, name, 80)) for name in DOMAIN_NAMES * 40]
    rows += [(None, "no label"), ("east", None)]
    labels = [
        *((doc_id, name) for doc_id, (name, _) in enumerate(rows)),
        (None, "west"),
        (0, "east"),
    ]
    return domains.fit(
        make_documents(text for _, text in rows),
        with_conflicting_columns(make_df(LABELS_SCHEMA, labels)),
    )


def collect_rates(memberships, mixture):
    return np.array([rate for (rate,) in memberships.select(mixture.rate()).collect()])


def test_classifies_held_out_texts_and_normalizes_edge_case_posteriors(classifier):
    rng = random.Random(2)
    texts = [generate_text(rng, name, 50) for name in DOMAIN_NAMES * 30]
    rows = (
        make_documents([*texts, *EDGE_CASE_TEXTS])
        .select("text", classifier.membership())
        .collect()
    )
    assert [
        DOMAIN_NAMES[np.argmax(membership.posteriors)] for _, membership in rows[:90]
    ] == DOMAIN_NAMES * 30
    for text, membership in rows:
        assert membership.n_tokens == len(split_words(text))
        assert sum(membership.posteriors) == pytest.approx(1)


@pytest.mark.parametrize("max_rate", [1.5, float("inf")])
def test_fitted_rates_reach_targets_that_naive_rates_miss_with_soft_membership(
    max_rate,
):
    rng = np.random.default_rng(3)
    posteriors = rng.dirichlet([1.5, 0.7, 0.5], 2000)
    token_counts = rng.integers(0, 500, 2000)
    memberships = make_df(
        MEMBERS_SCHEMA, zip(token_counts.tolist(), posteriors.tolist(), strict=True)
    )
    memberships = memberships.selectExpr(
        "*", "'extra' AS pos", "'extra' AS col", "'extra' AS rate"
    )
    targets = np.array([30_000, 30_000, 40_000])
    domain_tokens = posteriors.T * token_counts
    mixture = mixing.fit_rates(
        memberships, DOMAIN_NAMES, {"east": 3, "north": 3, "south": 4}, 1e5, max_rate
    )
    rates = collect_rates(memberships, mixture)
    assert rates.min() == 0 and rates.max() <= max_rate
    assert domain_tokens @ rates == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx(targets, rel=0.01)
    assert domain_tokens @ (
        posteriors @ (targets / domain_tokens.sum(axis=1))
    ) != pytest.approx(targets, rel=0.2)


def test_default_rates_do_not_oversample_and_nulls_contribute_no_tokens():
    rows = [(100, [1, 0, 0])] * 3 + [(50, [0, 1, 0]), (None, [0, 1, 0]), (7, None)]
    memberships = make_df(MEMBERS_SCHEMA, rows)
    mixture = mixing.fit_rates(
        memberships, DOMAIN_NAMES, {"east": 1, "north": 1, "south": 5, "other": 9}
    )
    assert mixture.expected == pytest.approx([50, 50, 0])
    assert collect_rates(memberships, mixture) == pytest.approx([1 / 6] * 3 + [1, 1, 0])


def test_resampled_documents_match_target_proportions(classifier):
    rng = random.Random(4)
    doc_domains = ["north"] * 1200 + ["south"] * 200 + ["east"] * 100
    docs = make_documents([generate_text(rng, name, 40) for name in doc_domains])
    memberships = docs.select(classifier.membership().alias("member")).select(
        "member.*"
    )
    mixture = mixing.fit_rates(
        memberships, DOMAIN_NAMES, {"north": 1, "south": 1}, total_tokens=40_000
    )
    resampled_df = mixing.resample(docs, classifier, mixture)
    sampled_domains = [
        doc_domains[doc_id] for doc_id in collect_values(resampled_df, "doc_id")
    ]
    assert [sampled_domains.count(name) for name in DOMAIN_NAMES] == pytest.approx(
        [0, 500, 500], abs=50
    )
    assert resampled_df.columns == docs.columns
    assert collect_rows(resampled_df) == collect_rows(
        mixing.resample(docs.repartition(3), classifier, mixture)
    )


def test_resample_is_noop_without_labels_or_documents():
    untrained_model = domains.fit(
        make_documents(EDGE_CASE_TEXTS), make_df(LABELS_SCHEMA, [])
    )
    for rows in ([*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")], []):
        docs = make_documents_with_ids(rows)
        memberships = docs.select(untrained_model.membership().alias("member")).select(
            "member.*"
        )
        mixture = mixing.fit_rates(memberships, untrained_model.domains, {"north": 1})
        assert collect_rows(
            mixing.resample(docs, untrained_model, mixture)
        ) == collect_rows(docs)
