"""Readers for a snapshot, a point-in-time copy of the feeds and stores.

A snapshot folder contains one Parquet file or folder per table, named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.operators.plays import deduplicate_plays, with_play_time


def read_raw_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the live play history, with timestamps as unparsed strings."""
    return _read(spark, snapshot_dir, "play_history", schemas.PLAY_HISTORY)


def read_parsed_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the live play history and add the parsed ``play_time`` column."""
    return with_play_time(read_raw_history(spark, snapshot_dir))


def plays(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read deduplicated plays from the live play history."""
    return deduplicate_plays(read_parsed_history(spark, snapshot_dir))


def read_archive(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the play archive, which stores play times as timestamps."""
    return _read(spark, snapshot_dir, "play_archive", schemas.PLAY_ARCHIVE)


def raw_log(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the unparsed CSV log records."""
    return _read(spark, snapshot_dir, "play_log", schemas.PLAY_LOG)


def pages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the polled pages, one row per delivery."""
    return _read(spark, snapshot_dir, "feed_pages", schemas.FEED_PAGES)


def read_backfill_pages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the pages that were refetched by paginating backwards."""
    return _read(spark, snapshot_dir, "backfill_pages", schemas.BACKFILL_PAGES)


def read_responses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the unparsed poll responses."""
    return _read(spark, snapshot_dir, "feed_payloads", schemas.FEED_PAYLOADS)


def read_recipients(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the recipient address for each listener's weekly digest."""
    return _read(spark, snapshot_dir, "recipients", schemas.RECIPIENTS)


def erasure_requests(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the account data erasure requests."""
    return _read(spark, snapshot_dir, "erasure_requests", schemas.ERASURE_REQUESTS)


def get_table_path(snapshot_dir: str, table: str) -> str:
    """Return the path of a table within a snapshot."""
    return f"{snapshot_dir}/{table}.parquet"


def _read(spark: SparkSession, snapshot_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(get_table_path(snapshot_dir, table))
