"""Tests for each corpus pipeline stage, using synthetic documents with known defects."""

import random

import pytest

import corpus_pipeline
from earshot.llm.queries import table
from earshot.session import materialize_to_parquet
from tests.builders import make_df, collect_values
from tests.llm.corpus import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_tables(data_dir, docs, labels):
    with_conflicting_columns(make_df(DOCUMENTS_SCHEMA, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(LABELS_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    languages = ["north", "south"] * 150
    texts = [
        generate_text(rng, language, rng.randint(60, 150)) for language in languages
    ]
    texts[1] = generate_text(rng, "south", 50_000)
    toxic_ids = set(range(200, 300))
    for i in toxic_ids:
        texts[i] += " stinker"
    docs = [(i, text, languages[i], None, None) for i, text in enumerate(texts)]
    invalid_texts = [None, "", "12 34", generate_text(rng, "unknown", 80)]
    docs += [(400 + i, text, None, "web", 0) for i, text in enumerate(invalid_texts)]
    docs += [
        (500, texts[0], "north", "web", 0),
        (501, f"{texts[2]} ing", None, "web", 0),
        docs[4],
    ]
    labels = [(i, 1, int(i in toxic_ids)) for i in range(0, 300, 3)] + [(5, None, None)]
    data_dir = write_tables(tmp_path, docs, labels)

    df = table(spark, data_dir, "documents")
    dropped_ids = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize_to_parquet(run_stage(spark, df, data_dir))
        assert filtered_df.dtypes == df.dtypes and filtered_df.exceptAll(df).isEmpty()
        dropped_ids.append(set(collect_values(df.exceptAll(filtered_df), "doc_id")))
        df = filtered_df
    assert dropped_ids[:2] == [{400, 401, 402, 403}, {4, 500, 501}]
    assert len(dropped_ids[2] ^ toxic_ids) <= 4
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, df, data_dir)
    assert collect_values(encoded_df, "doc_id") == collect_values(df, "doc_id")
    assert encoded_df.filter("n_tokens <> size(ids) OR n_tokens < 60").isEmpty()


@pytest.mark.parametrize("docs", [[], [(1, "one text", None, None, None), (None,) * 5]])
def test_pipeline_runs_without_labels_or_rows(spark, tmp_path, docs):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, docs, []))
    assert collect_values(result_df, "doc_id") == [row[0] for row in docs[:1]]
