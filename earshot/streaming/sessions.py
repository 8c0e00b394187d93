"""Streaming sessionization of plays that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.times import shift_timestamp, week_start, is_within_gap
from earshot.operators import sessions
from earshot.operators.plays import with_play_time
from earshot.session import cached, materialize_to_parquet
from earshot.sources import landing
from earshot.sources.history import DistinctPlaysTable
from earshot.sources.tables import KeyedTable
from earshot.streaming.runner import start

_SESSION_KEY = ["listener_id", "first_play"]


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of sessions, including ongoing ones, partitioned by end ``week``."""
    schema = (
        "listener_id bigint, first_play timestamp, last_play timestamp, plays bigint"
    )
    return KeyedTable(spark, path, f"{schema}, week date", _SESSION_KEY, "week")


def stream_listening_sessions(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    gap: timedelta = sessions.SESSION_GAP,
    drain: bool = False,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Maintain a table of sessions, extending and merging them as archived plays land.

    Lateness is unbounded, so there is no watermark to close a session window. Instead, new plays
    are merged with stored sessions that fall within ``gap`` of them.
    """
    table = sessions_table(spark, target)
    seen_plays = DistinctPlaysTable(spark, f"{target}/_seen")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            sessions.spans(seen_plays.add(batch_df, label), gap).drop("span")
        ) as spans:
            table.upsert(_compute_session_changes(table.read(), spans, gap), label)

    stream_df = with_play_time(
        landing.ARCHIVED_PLAYS.stream(spark, source, batch_bytes)
    )
    return start(stream_df, write_batch, checkpoint, drain)


def _compute_session_changes(
    stored_df: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge in ``spans`` and return changed sessions, flagging superseded ones as ``removed``."""
    bounds_df = materialize_to_parquet(
        spans.groupBy("listener_id").agg(
            F.min("first_play").alias("earliest"), F.max("last_play").alias("latest")
        )
    )
    (first_week,) = bounds_df.agg(
        F.unix_date(week_start(shift_timestamp(F.min("earliest"), -gap)))
    ).first()
    candidates = (
        stored_df.filter(F.col("week") >= F.date_from_unix_date(F.lit(first_week)))
        .join(bounds_df, "listener_id")
        .filter(
            is_within_gap("last_play", "earliest", gap)
            & is_within_gap("latest", "first_play", gap)
        )
        .select(*spans.columns)
    )
    numbered_df = sessions.with_session_no(candidates.unionByName(spans), gap)
    merged_df = sessions.merge_intervals(numbered_df, "session_no").drop("session_no")
    signed_df = merged_df.withColumn("sign", F.lit(1)).unionByName(
        candidates.withColumn("sign", F.lit(-1))
    )
    changes = (
        signed_df.groupBy(*spans.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )
    return changes.withColumns(
        {"removed": F.col("sign") < 0, "week": week_start("last_play")}
    )
