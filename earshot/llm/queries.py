"""Queries that run the operators on a folder of tables with production settings.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import domains, language_id, licenses, mixing, packing, top_k_search
from earshot.llm.bpe import BytePairCodec, resolve_tokenizer_path
from earshot.llm.jaccard_join import JaccardJoin
from earshot.operators.joins import null_safe_join
from earshot.session import scratch_folder, materialize_to_parquet
from earshot.sources.snapshot import get_table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.tiktoken"
# Target fraction of tokens for each domain in the training mix.
DOMAIN_WEIGHTS = {"clean": 0.98, "low_quality": 0.02, "toxic": 0.0}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(get_table_path(folder, name))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from training."""
    docs = table(spark, folder, "documents")
    held_out = _is_held_out(4)
    prediction = language_id.fit(docs.filter(~held_out)).identify()
    return (
        docs.select("doc_id", held_out.alias("held_out"), prediction.alias("verdict"))
        .select("doc_id", "held_out", "verdict.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def compute_token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its ids and decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    round_trip_df = table(spark, folder, "documents").select(
        "doc_id", codec.round_trip().alias("coded")
    )
    serialized_ids = F.array_join(F.col("coded.ids").cast("array<string>"), " ")
    return round_trip_df.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document.

    ``base_labels`` lists phrase matches; ``labels`` also includes license template matches.
    """
    return licenses.scan(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_vectors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` neighbors by inner product for every twentieth vector id.

    Components are quantized in steps of 1/64.
    """
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = table(spark, folder, "embeddings").filter(
        top_k_search.is_finite_vector("embedding")
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    neighbors = top_k_search.build_index(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k
    )
    return neighbors.withColumn("score", F.col("score").try_cast("long"))


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame
) -> domains.DomainClassifier:
    """Train a classifier for toxic, low-quality and clean text on the labeled documents."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    )
    return domains.fit(docs, labels.select("doc_id", domain.alias("domain")))


def compute_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's sampling ``rate`` and ``copies`` to match ``DOMAIN_WEIGHTS``."""
    docs = table(spark, folder, "documents")
    classifier = train_domain_classifier(docs, table(spark, folder, "labels"))
    memberships = docs.select(
        "doc_id", "source", classifier.membership().alias("member")
    )
    memberships = materialize_to_parquet(
        memberships.select("doc_id", "source", "member.*")
    )
    rate = mixing.fit_rates(memberships, classifier.domains, DOMAIN_WEIGHTS).rate()
    posteriors = {
        name: F.col("posteriors")[index]
        for index, name in enumerate(classifier.domains)
    }
    return memberships.withColumn("rate", rate).select(
        "doc_id",
        "source",
        "n_tokens",
        *(
            posteriors.get(name, F.lit(0.0)).alias(f"p_{name}")
            for name in DOMAIN_WEIGHTS
        ),
        "rate",
        mixing.copies("rate", "doc_id").alias("copies"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.85 on four-word shingles."""
    return JaccardJoin(
        table(spark, folder, "documents"), width=4, threshold=0.85
    ).classes()


def build_packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, materialized in the shared scratch folder."""
    tokenizer = packing.RankedTokenizer(
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    packed_df = packing.pack_sequences(table(spark, folder, "documents"), tokenizer)
    return packing.write_packed(packed_df, scratch_folder(spark))


def _is_held_out(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 2
