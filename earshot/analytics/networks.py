"""Graph analytics on artists, with edges from shared credits or listener transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.analytics.habits import build_artist_edges, count_transitions
from earshot.operators import feed, graphs
from earshot.operators.joins import null_safe_join
from earshot.operators.plays import filter_known_artists
from earshot.session import checkpoint, materialize_to_parquet


def compute_artist_pagerank(plays: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute artist PageRank, weighting edges by the number of within-session transitions."""
    edges = count_transitions(plays, ["artist_name"]).select(
        "previous.*", "next.*", "transitions"
    )
    artists = (
        filter_known_artists(plays)
        .select(F.col("artist_name").alias("node"))
        .distinct()
    )
    scores = graphs.pagerank(
        artists, materialize_to_parquet(edges.toDF("src", "dst", "weight")), damping
    )
    return scores.toDF("artist_name", "score")


def find_collaboration_components(pages: DataFrame) -> DataFrame:
    """Find the collaboration graph's connected components, each labelled by its minimum name."""
    artist_sets = _get_credited_artist_sets(pages)
    artists = graphs.count_neighbours(artist_sets.drop("first"))
    # Linking each artist to the first in its set gives the same components as linking all pairs.
    edges = artist_sets.select("first", "node").toDF("src", "dst")
    members = checkpoint(graphs.connected_components(artists, edges))
    component_sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    return (
        null_safe_join(members, component_sizes, ["component"])
        .select("node", "component", "size", "neighbours")
        .toDF("artist_name", "component", "component_size", "collaborators")
    )


def compute_collaboration_distance(pages: DataFrame) -> DataFrame:
    """Compute each artist's shortest-path distance from the artist with the most collaborators."""
    artist_sets = _get_credited_artist_sets(pages).drop("first")
    hub = (
        graphs.count_neighbours(artist_sets)
        .orderBy(F.desc("neighbours"), "node")
        .limit(1)
    )
    artists = artist_sets.select("node").distinct()
    distances = artists.join(graphs.shortest_paths(hub, artist_sets), "node", "left")
    return distances.withColumnRenamed("node", "artist_name")


def detect_artist_communities(plays: DataFrame) -> DataFrame:
    """Detect densely connected communities in the artist transition graph.

    Each community (``scene``) is named after its artist with the highest weighted degree.
    ``inside_share`` is the fraction of an artist's edge weight within their own community.
    Isolated artists form singleton communities.
    """
    edges = materialize_to_parquet(build_artist_edges(plays))
    labels = graphs.detect_communities(edges)
    labelled_edges = null_safe_join(
        edges, labels.toDF("dst", "beside"), ["dst"]
    ).withColumnRenamed("src", "node")
    internal_weight = F.when(
        F.col("beside") == F.col("community"), F.col("weight")
    ).otherwise(0)
    members = checkpoint(
        null_safe_join(labelled_edges, labels, ["node"])
        .groupBy(F.col("node").alias("artist_name"), "community")
        .agg(F.sum("weight").alias("links"), F.sum(internal_weight).alias("inside"))
    )
    communities = members.groupBy("community").agg(
        F.min_by("artist_name", F.struct(-F.col("links"), "artist_name")).alias(
            "scene"
        ),
        F.count("*").alias("scene_size"),
    )
    artists = filter_known_artists(plays).select("artist_name").distinct()
    return artists.join(
        null_safe_join(members, communities, ["community"]), "artist_name", "left"
    ).select(
        "artist_name",
        F.coalesce("scene", "artist_name").alias("scene"),
        F.coalesce("scene_size", F.lit(1)).alias("scene_size"),
        F.coalesce("links", F.lit(0)).alias("links"),
        (F.col("inside") / F.col("links")).alias("inside_share"),
    )


def _get_credited_artist_sets(pages: DataFrame) -> DataFrame:
    """Return one row per artist per distinct credit set; ``first`` is the set's minimum name."""
    artist_names = F.sort_array(F.array_distinct(F.array_compact("credits"))).alias(
        "credits"
    )
    group_hash = F.unhex(F.sha2(F.to_json("credits"), 256))
    return materialize_to_parquet(
        feed.flatten_with_credits(pages)
        .select(artist_names)
        .distinct()
        .withColumns({"group": group_hash, "first": F.get("credits", 0)})
        .select("group", "first", F.explode("credits").alias("node"))
    )
