"""Candidate generation for a similarity self-join: every similar pair falls within one group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.sieve import split_by_bitmap_filter
from earshot.operators.graphs import connected_components
from earshot.operators.joins import null_safe_join
from earshot.operators.ranking import first_per_group
from earshot.session import materialize_to_parquet


def deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per id, with its shingle set's ``representative`` and number of ``copies``."""
    versions = profiles.groupBy("doc_id").agg(
        F.min(F.struct("version", "size", "digest.low", "digest.high")).alias("chosen"),
        F.count("*").alias("rows"),
    )
    digest_or_id = F.when(F.col("size") > 0, F.col("low")).otherwise(F.col("doc_id"))
    docs = versions.select("doc_id", "rows", "chosen.*").withColumn("low", digest_or_id)
    set_key = ["size", "low", "high"]
    distinct_sets = docs.groupBy(*set_key).agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    )
    return null_safe_join(docs, distinct_sets, set_key).drop("low", "high")


def get_representative_entries(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Return the representatives' entries, shuffling only profiles that may be duplicates."""
    is_representative = F.col("doc_id") == F.col("representative")
    rows = profiles.select("doc_id", "version", "entries")
    possible_duplicates, passthrough = split_by_bitmap_filter(
        rows, members.filter(~is_representative | (F.col("rows") > 1)), "doc_id"
    )
    representatives = members.filter(is_representative).select("doc_id", "version")
    deduplicated = first_per_group(possible_duplicates, ["doc_id"], ["version"]).join(
        representatives, "doc_id", "semi"
    )
    return passthrough.union(materialize_to_parquet(deduplicated)).select(
        "doc_id", F.inline("entries")
    )


def assign_candidate_groups(entries: DataFrame) -> DataFrame:
    """Assign a candidate ``group`` to each entry that may have a match.

    This is a prefix filter over signatures ordered by frequency. Similar entries share more than
    ``spare`` signatures, so they still share one after each drops its ``spare`` most frequent.
    """
    entry_key = ["doc_id", "band", "guest"]
    entry_signatures = entries.select(
        *entry_key, "spare", F.explode("signatures").alias("signature")
    )
    shared_signatures = materialize_to_parquet(
        entry_signatures.groupBy("signature").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy(*entry_key).orderBy(
        F.desc("count"), "signature"
    )
    prefixes = materialize_to_parquet(
        null_safe_join(
            split_by_bitmap_filter(entry_signatures, shared_signatures, "signature")[0],
            shared_signatures,
            ["signature"],
        )
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") > F.col("spare"))
        .select(*entry_key, "signature", F.xxhash64("doc_id", "band").alias("node"))
    )
    hubs = prefixes.groupBy("signature").agg(
        F.min("node").alias("hub"), F.count("*").alias("n")
    )
    node_hubs = null_safe_join(prefixes, hubs.filter(F.col("n") > 1), ["signature"])
    node_hubs = materialize_to_parquet(
        node_hubs.select(*entry_key, "node", "hub").distinct()
    )
    edges = node_hubs.select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    components = connected_components(node_hubs.drop("hub").distinct(), edges)
    return components.select(
        "doc_id", "guest", F.xxhash64("component", "band").alias("group")
    )
