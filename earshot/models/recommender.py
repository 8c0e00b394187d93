"""Item-based nearest-neighbour recommendations of artists a listener has not played."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.analytics.habits import build_artist_edges
from earshot.operators.joins import null_safe_join
from earshot.operators.ordered import SlicedWindow, slice_by_quantile
from earshot.operators.plays import (
    filter_before_date,
    deduplicate_plays,
    filter_known_artists,
)
from earshot.operators.ranking import top_k
from earshot.session import materialize_to_parquet

NUM_NEIGHBOURS = 20

# Pseudo-count added to each artist's total edge weight to shrink affinities with low support.
_SHRINKAGE = 10
# Votes are summed as fixed-point integers, so ranks do not depend on summation order.
_FIXED_POINT_UNIT = 1e-9


def recommend_artists(
    history: DataFrame, cut: date, length: int = 10, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each listener's top ``length`` unplayed artists, or all of them if there are fewer.

    Each artist a listener has played votes for its ``neighbours`` nearest neighbours, weighted by
    log play count. Short lists are padded with popular artists, which have a score of 0. The cost
    is ``neighbours`` times the number of observed (listener, artist) pairs. Popular artists are
    linked to nearly every artist, so using all edges would score the listener-artist cross join.
    """
    pair_key = ["listener_id", "artist_name"]
    plays = materialize_to_parquet(
        deduplicate_plays(filter_known_artists(filter_before_date(history, cut)))
    )
    interactions = materialize_to_parquet(
        plays.groupBy(*pair_key).agg(F.count("*").alias("plays"))
    )
    vote = F.floor(F.log1p("plays") * F.col("affinity") / _FIXED_POINT_UNIT)
    model = materialize_to_parquet(find_artist_neighbours(plays, neighbours))
    votes = null_safe_join(interactions, model, ["artist_name"]).select(
        "listener_id", F.col("neighbour").alias("artist_name"), vote.alias("vote")
    )
    scored = (
        votes.unionByName(
            _get_popular_candidates(interactions, length), allowMissingColumns=True
        )
        .groupBy(*pair_key)
        .agg(
            (F.coalesce(F.sum("vote"), F.lit(0)) * _FIXED_POINT_UNIT).alias("score"),
            F.min("place").alias("place"),
        )
        .join(interactions, pair_key, "anti")
    )
    order = [F.desc("score"), F.asc_nulls_last("place"), "artist_name"]
    recommendations = top_k(scored, ["listener_id"], order, length)
    return recommendations.select("listener_id", "rank", "artist_name", "score")


def find_artist_neighbours(plays: DataFrame, neighbours: int) -> DataFrame:
    """Return each artist's top neighbours by transition weight, with their smoothed share of it."""
    edges = materialize_to_parquet(build_artist_edges(plays))
    strengths = edges.groupBy("src").agg(F.sum("weight").alias("strength"))
    affinity = F.col("weight") / (F.col("strength") + _SHRINKAGE)
    return (
        top_k(edges, ["src"], [F.desc("weight"), "dst"], neighbours)
        .join(strengths, "src")
        .select("src", "dst", affinity)
        .toDF("artist_name", "neighbour", "affinity")
    )


def _get_popular_candidates(interactions: DataFrame, length: int) -> DataFrame:
    """Return the top n + ``length`` artists by listener count for a listener who has played n.

    The extra n ensure that ``length`` candidates remain after excluding already played artists.
    """
    # A fractional hash salt breaks ties, so the long tail of equal counts can be split into slices.
    sort_key = F.pmod(F.hash("artist_name"), 1 << 16) / (1 << 16) - F.count("*")
    artists = materialize_to_parquet(
        interactions.groupBy("artist_name").agg(sort_key.alias("key"))
    )
    popularity_window = SlicedWindow(by=[], order=["key", "artist_name"])
    ranked_artists = popularity_window.number(
        slice_by_quantile(artists, "key"), "place", start=1
    )
    candidate_ranks = (
        interactions.groupBy("listener_id")
        .agg((F.count("*") + length).alias("depth"))
        .select("listener_id", F.explode(F.sequence(F.lit(1), "depth")).alias("place"))
    )
    return null_safe_join(candidate_ranks, ranked_artists.drop("key"), ["place"])
