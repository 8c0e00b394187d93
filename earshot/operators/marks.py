"""Incremental loading by high watermark.

A listener's *watermark* (the ``mark`` column) is the time up to which their plays are loaded.
A load appends rows past the watermark and drops the rest, even plays that were never stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators import feed
from earshot.operators.joins import null_safe_join
from earshot.operators.plays import filter_valid_times
from earshot.schemas import PAGE_KEY


def get_latest_watermarks(df: DataFrame) -> DataFrame:
    """Return each listener's latest valid play time as ``mark``, or null if they have none."""
    return df.groupBy("listener_id").agg(F.max("play_time").alias("mark"))


def last_valid_record() -> Column:
    """Aggregate to the last valid record in log order, which may not have the latest time."""
    is_valid = F.col("row_index").isNotNull() & F.col("play_time").isNotNull()
    return F.max(F.when(is_valid, F.struct("batch_id", "row_index", "play_time")))


def get_log_tail_watermarks(records: DataFrame) -> DataFrame:
    """Return each listener's ``last`` valid record, its time as ``mark``, and ``last_batch``."""
    last_record = last_valid_record()
    last_batch = F.max("batch_id").alias("last_batch")
    return records.groupBy("listener_id").agg(
        last_record.alias("last"), last_record["play_time"].alias("mark"), last_batch
    )


def with_watermark(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add the listener's watermark to each row as ``mark``, null for listeners not in the store."""
    return null_safe_join(df, watermarks, ["listener_id"], "left")


def is_past_watermark(
    timestamp: Column, watermark: Column, inclusive: bool = False
) -> Column:
    """Check whether the watermark is null or before ``timestamp`` (or equal, if ``inclusive``)."""
    return watermark.isNull() | (
        timestamp >= watermark if inclusive else timestamp > watermark
    )


def filter_past_watermark(df: DataFrame, inclusive: bool = False) -> DataFrame:
    """Keep rows with a valid play time past their watermark, and drop the ``mark`` column."""
    return (
        filter_valid_times(df)
        .filter(is_past_watermark(F.col("play_time"), F.col("mark"), inclusive))
        .drop("mark")
    )


def filter_new_rows(
    batch: DataFrame, watermarks: DataFrame, inclusive: bool = False
) -> DataFrame:
    """Return the rows to append from a batch. Duplicates within the batch are kept."""
    return filter_past_watermark(with_watermark(batch, watermarks), inclusive)


def with_running_watermark(pages: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Deduplicate pages and add the watermark each would have if they were loaded sequentially.

    A load advances the watermark to the latest time in its input, whether or not that row was
    appended. The watermark is therefore a running maximum, so pages can be processed in parallel.
    The maximum is computed over the page keys, so the items are shuffled only once.
    """
    page_max_times = pages.select(
        *PAGE_KEY, F.array_max(feed.item_times()).alias("latest")
    )
    running_max = feed.PRECEDING_PAGES_WINDOW.max_before(
        feed.slice_pages(page_max_times), F.col("latest"), "polled"
    )
    page_watermarks = with_watermark(running_max, watermarks).select(
        *PAGE_KEY, F.greatest("mark", "polled").alias("mark")
    )
    return feed.deduplicate_pages(pages.select(*PAGE_KEY, "items")).join(
        page_watermarks, list(PAGE_KEY)
    )


def build_load_audit(watermarked_pages: DataFrame) -> DataFrame:
    """Count items by load outcome for each page from :func:`with_running_watermark`."""
    pages_with_times = watermarked_pages.withColumn(
        "times", F.coalesce(feed.item_times(), F.array())
    )
    appended_count = F.array_size(
        F.filter("times", lambda ts: is_past_watermark(ts, F.col("mark")))
    )
    return pages_with_times.select(
        *PAGE_KEY,
        F.col("mark").alias("mark_before"),
        feed.item_count().alias("offered"),
        (feed.item_count() - F.array_size("times")).alias("unreadable"),
        appended_count.alias("appended"),
        (F.array_size("times") - appended_count).alias("dropped"),
        F.greatest("mark", F.array_max("times")).alias("mark_after"),
    )
