"""Track embeddings learned from play sequences by iterative random projection.

Each track is initialised with a random vector, which is repeatedly replaced by the weighted mean
of its neighbours in the transition graph (FastRP, Chen et al. 2019), so tracks played in similar
contexts get similar embeddings. Unlike Word2Vec, whose vocabulary and weights must fit on one
machine, this uses only joins and aggregations, and it is deterministic.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.analytics.catalogue import count_track_plays
from earshot.analytics.habits import extract_transitions
from earshot.operators.graphs import symmetrize_edges
from earshot.operators.joins import null_safe_join
from earshot.operators.plays import (
    filter_before_date,
    deduplicate_plays,
    with_known_track,
)
from earshot.schemas import TRACK_KEY
from earshot.session import cached, materialize_to_parquet

EMBEDDING_SCHEMA = (
    "song_name string, artist_name string, plays bigint, embedding array<double>"
)

# Self-loops preserve the embedding of a track that has no neighbours.
_SELF_LOOP_WEIGHT = 0.1
# Contributions are summed as fixed-point integers, so results do not depend on summation order.
_FIXED_POINT_UNIT = 1e-8


def track_embeddings(
    history: DataFrame, cut: date, size: int = 32, min_plays: int = 5, steps: int = 4
) -> DataFrame:
    """Embed tracks with at least ``min_plays`` before ``cut`` as ``size``-dim unit vectors."""
    plays = materialize_to_parquet(
        deduplicate_plays(with_known_track(filter_before_date(history, cut)))
    )
    tracks = materialize_to_parquet(
        count_track_plays(plays)
        .filter(F.col("plays") >= min_plays)
        .withColumn("src", F.xxhash64(*TRACK_KEY))
    )
    initial = _l2_normalize(_initial_embedding(size)).alias("embedding")
    vectors = materialize_to_parquet(tracks.select("src", "plays", initial))
    # Popular tracks neighbour almost every track, so down-weight them by sqrt(play count).
    weight = F.col("transitions") / F.sqrt("plays")
    contributions = (
        weight * F.col("embedding")[dim] / _FIXED_POINT_UNIT for dim in range(size)
    )
    total = F.array(
        *(F.sum(term.cast("long")).cast("double") for term in contributions)
    ).alias("total")
    normalized = _l2_normalize(F.col("total")).alias("embedding")
    with cached(_build_transition_edges(plays, tracks)) as edges:
        # Populate the cache so Spark knows the edge partitioning and shuffles only the vectors.
        edges.count()
        for _ in range(steps):
            totals = (
                edges.join(vectors, "src").groupBy(F.col("dst").alias("src")).agg(total)
            )
            vectors = materialize_to_parquet(
                totals.join(tracks, "src").select("src", "plays", normalized)
            )
    return tracks.join(vectors.drop("plays"), "src").drop("src")


def _build_transition_edges(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Build undirected edges weighted by ``transitions``, plus a self-loop for each track.

    Uses one partition per core, because each partition shuffles a partial sum per destination.
    """
    endpoints = F.xxhash64("previous.*").alias("one"), F.xxhash64("next.*").alias(
        "other"
    )
    pair_counts = (
        extract_transitions(plays, TRACK_KEY)
        .select(*endpoints)
        .groupBy(
            F.least("one", "other").alias("src"),
            F.greatest("one", "other").alias("dst"),
        )
        .agg(F.count("*").alias("transitions"))
    )
    edges = null_safe_join(
        symmetrize_edges(pair_counts),
        tracks.select(F.col("src").alias("dst")),
        ["dst"],
        "semi",
    )
    with_self_loops = edges.union(tracks.select("src", "src", F.lit(_SELF_LOOP_WEIGHT)))
    num_partitions = plays.sparkSession.sparkContext.defaultParallelism
    return with_self_loops.repartition(num_partitions, "src").sortWithinPartitions(
        "src"
    )


def _initial_embedding(size: int) -> Column:
    """Sum track and artist hashes, so a rarely played track starts near others by its artist."""

    def hash_component(dim: Column) -> Column:
        return F.xxhash64(*TRACK_KEY, dim).cast("double") + F.xxhash64(
            "artist_name", dim
        ).cast("double")

    return F.transform(F.sequence(F.lit(1), F.lit(size)), hash_component)


def _l2_normalize(vector: Column) -> Column:
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_squares: F.transform(vector, lambda x: x / F.sqrt(sum_squares)),
    )
