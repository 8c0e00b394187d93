"""Artist similarity, listener similarity and artist association rules."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import week_start
from earshot.operators.itemsets import frequent_itemsets
from earshot.operators.plays import filter_valid_times, filter_known_artists
from earshot.operators.similarity import (
    find_approximate_neighbours,
    find_exact_neighbours,
)
from earshot.session import materialize_to_parquet


def find_similar_artists(
    history: DataFrame, length: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return each artist's exact nearest neighbours by audience overlap."""
    artist_listeners = _get_memberships(
        history, owner="artist_name", member="listener_id"
    )
    return find_exact_neighbours(artist_listeners, length, min_shared).toDF(
        "artist_name", "rank", "similar_artist", "shared_listeners", "similarity"
    )


def find_similar_listeners(
    history: DataFrame, length: int = 5, min_artists: int = 5
) -> DataFrame:
    """Return each listener's approximate nearest neighbours by artist set similarity."""
    listener_artists = _get_memberships(
        history, owner="listener_id", member="artist_name"
    )
    return (
        find_approximate_neighbours(listener_artists, length, min_artists)
        .select("owner", "neighbour", "rank", "similarity")
        .toDF("listener_id", "neighbour_id", "rank", "similarity")
    )


def mine_association_rules(
    history: DataFrame,
    min_percent: float = 1,
    min_baskets: int = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules with one or two antecedent artists and one consequent artist.

    A basket is the set of artists one listener played in one calendar week. A rule's artists must
    co-occur in at least ``min_percent`` percent of baskets and at least ``min_baskets`` baskets.
    """
    basket = F.struct("listener_id", week_start("play_time").alias("week"))
    valid_plays = filter_valid_times(filter_known_artists(history))
    basket_items = materialize_to_parquet(
        valid_plays.select(basket, "artist_name").toDF("basket", "item").distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    min_support = max(math.ceil(basket_count * min_percent / 100), min_baskets)
    itemsets = materialize_to_parquet(
        frequent_itemsets(basket_items, basket_count, min_support, max_size=3)
    )
    item_counts = itemsets.filter(F.array_size("items") == 1).select(
        F.get("items", 0), "baskets"
    )
    confidence = F.col("baskets") / F.col("with_others")
    return (
        itemsets.withColumn("consequent", F.explode("items"))
        .withColumn("others", F.array_remove("items", F.col("consequent")))
        .join(itemsets.toDF("others", "with_others"), "others")
        .join(item_counts.toDF("consequent", "with_consequent"), "consequent")
        .filter(confidence >= min_confidence)
        .select(
            F.get("others", 0).alias("artist_a"),
            F.get("others", 1).alias("artist_b"),
            "consequent",
            "baskets",
            confidence.alias("confidence"),
            (confidence / (F.col("with_consequent") / basket_count)).alias("lift"),
        )
    )


def _get_memberships(history: DataFrame, owner: str, member: str) -> DataFrame:
    valid_plays = filter_valid_times(filter_known_artists(history))
    return valid_plays.select(owner, member).toDF("owner", "member").distinct()
