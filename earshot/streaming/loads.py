"""Streaming page ingestion: all plays, plays after the watermark, or deduplicated plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot.jobs.loads import append_after_watermark
from earshot.operators import feed, marks
from earshot.operators.plays import filter_valid_times
from earshot.schemas import PLAY_KEY
from earshot.session import cached
from earshot.sources import landing
from earshot.sources.history import History, DistinctPlaysTable
from earshot.sources.quarantine import Quarantine, build_item_rejects
from earshot.streaming.runner import start


def stream_all_plays(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    drain: bool = False,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Append all items with a valid timestamp to the history, including late and duplicate ones."""
    history = History(spark, target)
    quarantine_table = Quarantine(spark, quarantine)

    def write_batch(items: DataFrame, label: str) -> None:
        quarantine_table.add(build_item_rejects(items), label)
        history.append(filter_valid_times(items), label)

    items = feed.flatten_with_play_time(
        landing.PAGES.stream(spark, source, batch_bytes)
    )
    return start(items, write_batch, checkpoint, drain)


def stream_new_plays(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    drain: bool = False,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Append items newer than the listener's watermark over their history and earlier pages.

    A listener's pages must land in order. Watermarks are stored with the history instead of in
    keyed streaming state, so they never expire, survive a checkpoint reset and are shared with
    batch loads. This also avoids skew from shuffling all of a busy listener's pages to one task.
    """
    history = History(spark, target)
    quarantine_table = Quarantine(spark, quarantine)

    def write_batch(pages: DataFrame, label: str) -> None:
        with cached(
            marks.with_running_watermark(pages, history.marks())
        ) as watermarked_df:
            append_after_watermark(watermarked_df, history, quarantine_table, label)

    return start(
        landing.PAGES.stream(spark, source, batch_bytes), write_batch, checkpoint, drain
    )


def stream_each_play_once(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    drain: bool = False,
    batch_bytes: int | None = None,
) -> StreamingQuery:
    """Maintain a table of distinct plays, regardless of how late a play or its duplicate arrives.

    With unbounded lateness, streaming state would have to retain every play indefinitely. The table
    already does, so each batch is deduplicated against the stored plays for the dates it covers.
    """
    items = feed.flatten_with_play_time(
        landing.PAGES.stream(spark, source, batch_bytes)
    )
    return start(
        items.select(*PLAY_KEY),
        DistinctPlaysTable(spark, target).add,
        checkpoint,
        drain,
    )
