"""Corpus preprocessing pipeline: language filtering, deduplication, domain mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the table directory. All stages except the last return unmodified rows of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import language_id, mixing
from earshot.llm.bpe import BytePairCodec, resolve_tokenizer_path
from earshot.llm.jaccard_join import JaccardJoin
from earshot.llm.queries import (
    DOMAIN_WEIGHTS,
    WORD_TOKENIZER,
    train_domain_classifier,
    table,
)
from earshot.session import materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return docs.filter(~language_id.fit(docs).identify()["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Drop rows with a null id."""
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to the target domain weights, or keep them all if there are no labels.

    Sampling rates are capped at 1 because upsampling would reintroduce duplicates.
    """
    classifier = train_domain_classifier(docs, table(spark, sf_dir, "labels"))
    memberships = materialize_to_parquet(
        docs.select(classifier.membership().alias("member")).select("member.*")
    )
    mixture = mixing.fit_rates(
        memberships, classifier.domains, DOMAIN_WEIGHTS, max_rate=1
    )
    return mixing.resample(docs, classifier, mixture)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` (none for null text) and its decoded text's SHA-256."""
    round_trip = BytePairCodec(resolve_tokenizer_path(WORD_TOKENIZER)).round_trip()
    return docs.select("doc_id", "lang", "source", round_trip.alias("coded")).select(
        "doc_id",
        "lang",
        "source",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("domain_mixing", mix_domains),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize_to_parquet(stage_fn(spark, docs, sf_dir))
    return docs
