"""Song and artist analytics across all listeners: trends, name matching, affinity and graphs."""

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import affinity, catalogue, habits, networks, trends
from earshot.sources import snapshot


def rolling_weekly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trailing-week song chart as of the end of each day."""
    return trends.build_rolling_song_chart(snapshot.plays(spark, folder))


def chart_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly top 100 tracks with previous rank, peak rank and weeks on the chart."""
    return trends.compute_chart_movement(snapshot.plays(spark, folder))


def credited_artists_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all credited artists, including featured artists that the stored plays omit."""
    return trends.rank_credited_artists(snapshot.pages(spark, folder))


def trending_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a track's play count spiked relative to the previous two weeks."""
    return trends.find_trending_tracks(snapshot.plays(spark, folder))


def monthly_play_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and distinct listeners by month, artist and song, with subtotals."""
    return trends.compute_monthly_totals(snapshot.plays(spark, folder))


def track_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five tracks most often played after each track."""
    return habits.rank_next_tracks(snapshot.plays(spark, folder))


def track_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each track's duration and skip rate from the intervals between plays."""
    return habits.estimate_track_durations(snapshot.plays(spark, folder))


def folded_track_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays per track after normalizing case, whitespace and Unicode form."""
    return catalogue.count_normalized_track_plays(snapshot.plays(spark, folder))


def song_version_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each artist's live, remixed, acoustic and reissued versions by song."""
    return catalogue.group_track_versions(snapshot.plays(spark, folder))


def artist_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Map misspellings and variants of artist names to a canonical name."""
    return catalogue.cluster_artist_spellings(snapshot.read_raw_history(spark, folder))


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each artist's five most similar artists by audience overlap."""
    return affinity.find_similar_artists(snapshot.read_parsed_history(spark, folder))


def artist_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules between artists played by the same listener in the same week."""
    return affinity.mine_association_rules(snapshot.read_parsed_history(spark, folder))


def artist_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank over the graph of listening transitions between artists."""
    return networks.compute_artist_pagerank(snapshot.plays(spark, folder))


def artist_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of artists played together far more often than with other artists."""
    return networks.detect_artist_communities(snapshot.plays(spark, folder))


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of artists linked by shared track credits."""
    return networks.find_collaboration_components(snapshot.pages(spark, folder))


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each artist's degrees of separation from the most connected artist."""
    return networks.compute_collaboration_distance(snapshot.pages(spark, folder))
