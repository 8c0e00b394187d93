"""Query tests on sample data against reference SQL, the tokenizers library and held-out rows."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earshot.llm import plain_sql, queries
from earshot.llm.bpe import resolve_tokenizer_path
from tests.builders import collect_rows
from tests.comparison import assert_same_table


@pytest.fixture(scope="module")
def docs(spark, sample):
    return collect_rows(
        queries.table(spark, sample, "documents"), "doc_id", "text", "lang"
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_report, plain_sql.LICENSE_REPORT_SQL),
        (queries.nearest_vectors, plain_sql.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_classes, plain_sql.NEAR_DUPLICATE_CLUSTERS_SQL),
    ],
    ids=["licenses", "vectors", "duplicates"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(sql))
    assert_same_table(query(spark, sample).toArrow(), expected)


def test_token_digests_match_tokenizers_library(spark, sample, docs):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.WORD_TOKENIZER)))
    expected = []
    for doc_id, text, _ in docs:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert collect_rows(queries.compute_token_digests(spark, sample)) == expected


def test_language_prediction_is_accurate_on_held_out_rows(spark, sample, docs):
    predictions = collect_rows(
        queries.predict_languages(spark, sample), "doc_id", "held_out", "lang_pred"
    )
    assert [row[1] for row in predictions] == [
        zlib.crc32(b"%d" % doc[0]) % 4 == 2 for doc in docs
    ]
    correct = [
        row[2] == doc[2] for row, doc in zip(predictions, docs, strict=True) if row[1]
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_mixing_rates_match_domain_weights_and_keep_clean_documents(spark, sample):
    rates_df = queries.compute_mixing_rates(spark, sample)
    tokens = F.col("rate") * F.col("n_tokens")
    shares = [
        F.sum(tokens * F.col(f"p_{name}")) / F.sum(tokens)
        for name in queries.DOMAIN_WEIGHTS
    ]
    expected = list(queries.DOMAIN_WEIGHTS.values())
    assert list(rates_df.agg(*shares).first()) == pytest.approx(expected, abs=0.02)
    labeled_df = rates_df.join(
        queries.table(spark, sample, "labels").filter("quality = 1"), "doc_id"
    )
    (_, clean_retention), (_, toxic_retention) = collect_rows(
        labeled_df.groupBy("toxic").agg(F.avg(F.sign("copies")))
    )
    assert clean_retention > 0.97 and toxic_retention < 0.05
