"""Streaming notifications for first listens and alerts for consecutive poll failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.names import nulls_last
from earshot.functions.times import week_start
from earshot.operators import feed
from earshot.operators.ordered import SlicedWindow, slice_by_time
from earshot.operators.plays import filter_valid_times, filter_known_artists
from earshot.session import cached, materialize_to_parquet
from earshot.sources import landing
from earshot.sources.tables import KeyedTable, Table
from earshot.streaming.runner import start

_LISTENER_ARTIST_KEY = ["listener_id", "artist_name"]
_POLLS_SCHEMA = "listener_id bigint, fetched_at timestamp, ok boolean"


def first_listens_table(spark: SparkSession, path: str) -> Table:
    """Open the first-listen notifications table, with one row per listener and new artist."""
    schema = (
        "listener_id bigint, artist_name string, page_seq bigint, play_time timestamp, "
        "song_name string"
    )
    return Table(spark, path, schema)


def alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the alerts table: one row per failure run, with null ``recovered_at`` while ongoing."""
    schema = (
        "listener_id bigint, first_failed_at timestamp, last_failed_at timestamp, "
        "failures bigint, recovered_at timestamp, week date"
    )
    return KeyedTable(spark, path, schema, ["listener_id", "first_failed_at"], "week")


def stream_new_artists(
    history: DataFrame,
    source: str,
    target: str,
    checkpoint: str,
    drain: bool = False,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Append a notification when a listener first plays an artist that is not in their history.

    A listener's pages must land in order. Known listener-artist pairs are seeded from the history
    only on the first start, so later loads of the same pages cannot suppress a notification.
    """
    spark = history.sparkSession
    notifications = first_listens_table(spark, target)
    known_artists = Table(
        spark, f"{target}/_known", "listener_id bigint, artist_name string"
    )
    known_artists.append(
        filter_known_artists(history).select(*_LISTENER_ARTIST_KEY).distinct(),
        "history",
    )

    def write_batch(items: DataFrame, label: str) -> None:
        first_play = F.min(F.struct("page_seq", "play_time", *nulls_last("song_name")))
        candidates = materialize_to_parquet(
            items.groupBy(*_LISTENER_ARTIST_KEY)
            .agg(first_play.alias("first"))
            .select(*_LISTENER_ARTIST_KEY, "first.*")
        )
        # Unlike the anti-join, this semi-join can run in the scan stage when the batch is small.
        existing_pairs = (
            known_artists.read()
            .union(notifications.read().select(*_LISTENER_ARTIST_KEY))
            .join(candidates, _LISTENER_ARTIST_KEY, "semi")
        )
        notifications.append(
            candidates.join(existing_pairs, _LISTENER_ARTIST_KEY, "anti"), label
        )

    items = feed.flatten_with_play_time(
        landing.PAGES.stream(spark, source, batch_bytes)
    )
    return start(
        filter_valid_times(filter_known_artists(items)), write_batch, checkpoint, drain
    )


def stream_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    min_failures: int = 3,
    drain: bool = False,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Open an alert after ``min_failures`` consecutive failed polls, and close it on a success.

    A listener's responses must land in fetch order. Their last successful poll and subsequent
    failures are persisted between batches. A retried upload can still turn the latest poll into a
    success; if that drops the failure count below the threshold, the alert is retracted.
    """
    alerts = alerts_table(spark, target)
    poll_state = Table(spark, f"{target}/_open", _POLLS_SCHEMA)

    def write_batch(responses: DataFrame, label: str) -> None:
        with cached(_extract_polls(responses.union(poll_state.read()))) as polls:
            failure_runs = _aggregate_failure_runs(polls).filter(
                F.col("failures") >= min_failures - 1
            )
            alerts.upsert(
                failure_runs.withColumn("removed", F.col("failures") < min_failures),
                label,
            )
            poll_state.replace(polls.filter(F.col("recovered_at").isNull()), label)

    raw_df = landing.RESPONSES.stream(spark, source, batch_bytes)
    parsed_df = feed.parse_responses(raw_df, item_type="string")
    outcomes = parsed_df.select(
        "listener_id", "fetched_at", F.col("items").isNotNull().alias("ok")
    )
    return start(outcomes, write_batch, checkpoint, drain)


def _extract_polls(responses: DataFrame) -> DataFrame:
    """Return one row per poll, with the time of the listener's next success as ``recovered_at``."""
    polls = responses.groupBy("listener_id", "fetched_at").agg(
        F.bool_or("ok").alias("ok")
    )
    descending_window = SlicedWindow(["listener_id"], [F.desc("fetched_at")])
    negated_success_micros = F.when(F.col("ok"), -F.unix_micros("fetched_at"))
    sliced_df = slice_by_time(polls, "fetched_at", descending=True)
    next_success_df = descending_window.max_before(
        sliced_df, negated_success_micros, "nearest"
    )
    return next_success_df.withColumn(
        "recovered_at", F.timestamp_micros(-F.col("nearest"))
    )


def _aggregate_failure_runs(polls: DataFrame) -> DataFrame:
    return (
        polls.filter(~F.col("ok"))
        .groupBy("listener_id", "recovered_at")
        .agg(
            F.min("fetched_at").alias("first_failed_at"),
            F.max("fetched_at").alias("last_failed_at"),
            F.count("*").alias("failures"),
        )
        .withColumn("week", week_start("first_failed_at"))
    )
