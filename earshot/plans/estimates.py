"""Approximate queries and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import affinity, sketches
from earshot.jobs import summaries
from earshot.models import forecast, lapse, next_track, recommender, segments
from earshot.plans.dates import ARTIST_MODEL_CUT, LAPSE_CUT, TRACK_MODEL_CUT
from earshot.plans.rehearsal import TrialRun
from earshot.sources import snapshot


def approx_artist_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily sketches and use them to estimate each artist's weekly and overall listeners."""
    target = TrialRun(spark, folder).target
    daily_sketches = summaries.write_reach_summaries(
        snapshot.read_parsed_history(spark, folder), target
    )
    return sketches.estimate_artist_reach(daily_sketches)


def approx_heavy_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent tracks in the history, using memory independent of catalogue size."""
    return sketches.find_frequent_tracks(snapshot.read_raw_history(spark, folder))


def approx_ingest_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 latency from play to poll."""
    return sketches.compute_ingest_latency(snapshot.pages(spark, folder))


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of listeners shared by each pair of the 50 most played artists."""
    return sketches.estimate_audience_overlap(
        snapshot.read_parsed_history(spark, folder)
    )


def approx_seen_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Write a Bloom filter of the history and check polled plays against the filter alone."""
    bloom_filter = summaries.write_key_filter(
        snapshot.read_parsed_history(spark, folder),
        TrialRun(spark, folder).target,
        expected_keys=snapshot.read_raw_history(spark, folder).count(),
    )
    return sketches.probe_bloom_filter(snapshot.pages(spark, folder), bloom_filter)


def approx_similar_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Find each listener's five approximate nearest neighbours by listening taste."""
    return affinity.find_similar_listeners(snapshot.read_parsed_history(spark, folder))


def recommend_artists(
    spark: SparkSession,
    folder: str,
    cut: date = ARTIST_MODEL_CUT,
    neighbours: int = recommender.NUM_NEIGHBOURS,
) -> DataFrame:
    """Recommend ten artists to each listener that they had not played before ``cut``.

    ``neighbours`` is the number of most closely related artists that the model keeps per artist.
    """
    history = snapshot.read_parsed_history(spark, folder)
    return recommender.recommend_artists(history, cut, neighbours=neighbours)


def predict_lapse(
    spark: SparkSession,
    folder: str,
    cut: date = LAPSE_CUT,
    training_weeks: int = lapse.TRAINING_WEEKS,
) -> DataFrame:
    """Predict each recently active listener's probability of no plays for two weeks from ``cut``.

    The model is trained on the outcomes of ``training_weeks`` earlier weeks.
    """
    return lapse.predict_lapse(
        snapshot.read_parsed_history(spark, folder), cut, training_weeks
    )


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listeners into six segments by the hours of the day at which they listen."""
    return segments.cluster_listeners(snapshot.plays(spark, folder))


def forecast_artist_plays(
    spark: SparkSession, folder: str, cut: date = ARTIST_MODEL_CUT
) -> DataFrame:
    """Return each artist's forecast and actual daily plays for the week starting at ``cut``."""
    return forecast.forecast_artist_plays(
        snapshot.read_parsed_history(spark, folder), cut
    )


def next_track_model(
    spark: SparkSession, folder: str, cut: date = TRACK_MODEL_CUT
) -> DataFrame:
    """Suggest five next tracks at each step of the play sequence from ``cut`` onwards."""
    return next_track.suggest_next_tracks(snapshot.plays(spark, folder), cut)


def track_embeddings(
    spark: SparkSession, folder: str, cut: date = TRACK_MODEL_CUT
) -> DataFrame:
    """Write track embeddings, giving similar vectors to tracks played together before ``cut``."""
    target = TrialRun(spark, folder).target
    return summaries.write_embeddings(
        snapshot.read_parsed_history(spark, folder), target, cut
    )
