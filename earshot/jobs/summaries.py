"""Jobs that precompute sketches and embeddings so later queries can avoid scanning the history."""

from datetime import date

from pyspark.sql import DataFrame

from earshot.analytics import sketches
from earshot.models.embeddings import EMBEDDING_SCHEMA, track_embeddings
from earshot.sources.tables import Table


def write_reach_summaries(history: DataFrame, target: str) -> DataFrame:
    """Write a sketch of distinct listeners per artist and day."""
    return _overwrite_table(
        target, sketches.REACH_SKETCH_SCHEMA, sketches.build_reach_sketches(history)
    )


def write_key_filter(
    history: DataFrame, target: str, expected_keys: int | None = None
) -> DataFrame:
    """Write a Bloom filter of the history's keys. ``expected_keys`` defaults to the row count."""
    num_keys = history.count() if expected_keys is None else expected_keys
    return _overwrite_table(
        target,
        sketches.BLOOM_FILTER_SCHEMA,
        sketches.build_bloom_filter(history, num_keys),
    )


def write_embeddings(history: DataFrame, target: str, cut: date) -> DataFrame:
    """Write an embedding for each track, trained on the plays before ``cut``."""
    return _overwrite_table(target, EMBEDDING_SCHEMA, track_embeddings(history, cut))


def _overwrite_table(target: str, schema: str, df: DataFrame) -> DataFrame:
    table = Table(df.sparkSession, target, schema)
    table.replace(df)
    return table.read()
