"""Test the filtered join against brute-force template matching. License notices are synthetic."""

import random

import pytest

from earshot.llm import licenses
from tests.builders import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    make_documents_with_ids,
)


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_filtered_join_matches_brute_force(percent):
    rng = random.Random(percent)
    vocabulary = [f"w{number}" for number in range(25)]

    def generate_phrase(max_words):
        return " ".join(
            rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(1, max_words))
        )

    templates = {generate_phrase(14): f"label {number % 5}" for number in range(12)} | {
        "...": "no words"
    }
    docs = [[generate_phrase(45) for _ in range(3)] for _ in range(100)]
    expected = sorted(
        (doc_id, block_index, template, label, overlap / len(template_words))
        for doc_id, blocks in enumerate(docs)
        for block_index, block in enumerate(blocks)
        for template, label in templates.items()
        for template_words in [set(template.split())]
        if 100 * (overlap := len(template_words & set(block.split())))
        >= percent * len(template_words)
    )
    matches_df = licenses.match_templates(
        make_documents(map(".\n".join, docs)), templates, percent / 100
    )
    assert expected and collect_rows(matches_df) == expected


def test_scan_reports_phrase_positions_and_detects_reworded_notices():
    texts = [
        "MIT\nlicense, cc-by CC BY; the Apache licenses é-mit license",
        "Permission is granted, free of charge, to any\nperson obtaining a copy of this\n"
        "program and associated documentation files.",
        "All done.\nRights were.\n\nReserved seats. émit license",
        "Licensed under CC BY-NC 4.0.",
    ]
    report = licenses.scan(make_documents(texts))
    assert collect_rows(
        report, "doc_id", "n_words", "places.start", "labels", "score"
    ) == [
        (0, 12, [2, 4, 0, 10], ["cc-by", "mit"], 1.0),
        (1, 19, [], ["mit"], 17 / 19),
        (2, 8, [], [], 0.0),
        (3, 7, [2], ["cc-by", "cc-by-nc"], 1.0),
    ]
    assert "Python" not in get_physical_plan(
        report
    ) and "NestedLoop" not in get_physical_plan(report)


def test_scan_returns_one_result_per_edge_case_row():
    trailing_notice_text = "filler " * 100_000 + "All rights reserved"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, trailing_notice_text]),
        (None, "mit license"),
        (None, "mit license"),
    ]
    actual = collect_rows(
        licenses.scan(make_documents_with_ids(rows)), "doc_id", "n_words", "labels"
    )
    assert [row[1] for row in actual[:5]] == [0, 0, 0, 1, 2]
    assert [row[2] for row in actual[:-3]] == [[]] * len(EDGE_CASE_TEXTS)
    assert actual[-3][1:] == (100_003, ["all-rights-reserved"])
    assert actual[-2:] == [(None, 2, ["mit"])] * 2


def test_empty_input_or_empty_patterns_produce_no_matches():
    assert licenses.scan(make_documents([])).collect() == []
    assert collect_rows(licenses.scan(make_documents(["mit license"]), {}, {})) == [
        (0, 2, [], [], 0.0)
    ]
