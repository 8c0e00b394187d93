"""Entity resolution for song and artist names, so that charts count name variants together.

Names are normalized after plays are aggregated by exact name, so string processing scales with
the size of the catalogue rather than the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions import evaluate_once
from earshot.functions.names import normalize_name, folded
from earshot.functions.titles import ORIGINAL, split_version
from earshot.operators.graphs import connected_components
from earshot.operators.joins import null_safe_join
from earshot.operators.plays import filter_known_artists, with_known_track
from earshot.schemas import TRACK_KEY
from earshot.session import checkpoint, materialize_to_parquet


def count_track_plays(plays: DataFrame) -> DataFrame:
    """Count ``plays`` per track by exact song and artist name."""
    return with_known_track(plays).groupBy(*TRACK_KEY).agg(F.count("*").alias("plays"))


def count_normalized_track_plays(plays: DataFrame) -> DataFrame:
    """Count plays per track, ignoring case, spacing and Unicode form.

    Each track is reported under its most played spelling.
    """
    normalized_keys = {
        "song_key": folded(F.col("song_name")),
        "artist_key": folded(F.col("artist_name")),
    }
    return (
        count_track_plays(plays)
        .withColumns(normalized_keys)
        .filter((F.col("song_key") != "") & (F.col("artist_key") != ""))
        .groupBy(*normalized_keys)
        .agg(
            F.min(F.struct(-F.col("plays"), *TRACK_KEY)).alias("usual"),
            F.sum("plays").alias("plays"),
            F.count("*").alias("spellings"),
        )
        .select(
            *normalized_keys,
            "usual.song_name",
            "usual.artist_name",
            "plays",
            "spellings"
        )
    )


def group_track_versions(plays: DataFrame) -> DataFrame:
    """Group each artist's live, remixed, acoustic and reissued titles under a canonical ``song``.

    Returns one row per track, so the result can be joined to plays. ``song`` is the most played
    spelling of the original title, or of the base title if only alternate versions were played.
    ``song_plays`` and ``titles`` are totals for the whole group.
    """
    group_cols = ["artist_name", "song_key"]
    tracks = checkpoint(
        count_track_plays(plays)
        .withColumn("title", evaluate_once(split_version(F.col("song_name"))))
        .select(
            *TRACK_KEY,
            "plays",
            "title.*",
            folded(F.col("title.base")).alias("song_key")
        )
    )
    title_sort_key = F.struct(F.col("version") != ORIGINAL, -F.col("plays"), "base")
    songs = tracks.groupBy(*group_cols).agg(
        F.min_by("base", title_sort_key).alias("song"),
        F.sum("plays").alias("song_plays"),
        F.count("*").alias("titles"),
    )
    return null_safe_join(tracks, songs, group_cols).select(
        "artist_name", "song_name", "song", "version", "plays", "song_plays", "titles"
    )


def cluster_artist_spellings(history: DataFrame, min_length: int = 8) -> DataFrame:
    """Map each artist name to the most frequent spelling in its cluster.

    Names are linked if they match after normalizing case, surrounding spaces and Unicode form, or
    if they have at least ``min_length`` characters and an edit distance of 1. Fuzzy matching on
    shorter names would too often merge different artists.
    """
    name_counts = materialize_to_parquet(
        filter_known_artists(history)
        .groupBy("artist_name")
        .agg(F.count("*").alias("uses"))
        .withColumn("node", normalize_name(F.col("artist_name")))
    )
    fuzzy_match_keys = (
        name_counts.select("node").filter(F.length("node") >= min_length).distinct()
    )
    members = checkpoint(
        connected_components(name_counts, _build_single_edit_edges(fuzzy_match_keys))
    )
    clusters = members.groupBy("component").agg(
        F.min_by("artist_name", F.struct(-F.col("uses"), "artist_name")).alias(
            "canonical_name"
        ),
        F.count("*").alias("cluster_size"),
    )
    return null_safe_join(members, clusters, ["component"]).select(
        "artist_name", "canonical_name", "cluster_size"
    )


def _build_single_edit_edges(keys: DataFrame) -> DataFrame:
    """Build edges connecting exactly the keys at edit distance 1, without pairwise comparison.

    Generates every single-character deletion of each key. A deletion that equals another key
    indicates an insertion. Keys that match after a deletion at the same position differ by a
    substitution, and linking each to the group's minimum key is enough to connect them.
    """
    node, position = F.col("node"), F.col("place")
    deletion_variant = F.concat(
        F.left(node, position - 1), F.substr(node, position + 1)
    )
    deletions = keys.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length(node)))
    ).select(node.alias("src"), "place", deletion_variant.alias("rest"))
    insertion_edges = null_safe_join(
        deletions, keys.select(node.alias("rest"), node.alias("dst")), ["rest"]
    )
    representatives = (
        deletions.groupBy("place", "rest")
        .agg(F.min("src").alias("dst"), F.count("*").alias("keys"))
        .filter(F.col("keys") > 1)
    )
    substitution_edges = null_safe_join(deletions, representatives, ["place", "rest"])
    return insertion_edges.select("src", "dst").union(
        substitution_edges.select("src", "dst")
    )
