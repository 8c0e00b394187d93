"""Audits of the feed and the stores for missing, duplicate, malformed or stale data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import evaluate_once
from earshot.functions.mail import usable_address
from earshot.functions.names import blank_to_null
from earshot.functions.responses import parse_any_object
from earshot.functions.times import HOUR, timestamp_literal, slot_start, time_slot
from earshot.operators import feed, marks
from earshot.operators.joins import null_safe_join, union_all
from earshot.operators.log_records import parse_records
from earshot.operators.ordered import slice_by_quantile
from earshot.operators.plays import (
    filter_to_batch_dates,
    merge_with_source_flags,
    filter_valid_times,
    with_play_date,
    with_play_time,
)
from earshot.schemas import PAGE_KEY, PLAY_KEY, TRACK_KEY
from earshot.session import checkpoint, materialize_to_parquet

FULL_PAGE_SIZE = 20

# Maps the first character of a JSON value to its type. Any other character starts a number.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_duplicate_keys(history: DataFrame) -> DataFrame:
    """Return the ``(listener_id, played_at)`` keys that occur in more than one row.

    ``variants`` is 1 for exact duplicates and higher when different tracks share the key.
    """
    key_cols = ["listener_id", "played_at"]
    return (
        history.groupBy(*key_cols, *TRACK_KEY)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("variants"))
        .filter(F.col("copies") > 1)
    )


def store_marks(
    history: DataFrame, archive: DataFrame, raw_log: DataFrame
) -> DataFrame:
    """Return each listener's watermark in each store.

    If ``log_tail`` is earlier than ``log_latest``, the next load will write duplicate plays.
    """
    valid_time = F.when(F.col("problem").isNull(), F.col("play_time"))
    log_watermarks = (
        parse_records(raw_log)
        .groupBy("listener_id")
        .agg(marks.last_valid_record()["play_time"], F.max(valid_time))
        .toDF("listener_id", "log_tail", "log_latest")
    )
    history_watermarks = marks.get_latest_watermarks(history).withColumnRenamed(
        "mark", "history_mark"
    )
    archive_watermarks = marks.get_latest_watermarks(with_play_time(archive)).toDF(
        "listener_id", "archive_mark"
    )
    return history_watermarks.join(archive_watermarks, "listener_id", "full").join(
        log_watermarks, "listener_id", "full"
    )


def find_plays_missed_by_watermark(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Return polled plays missing from the history that watermark-based loads will never append."""
    join_keys = ["listener_id", "play_time"]
    polled_plays = (
        filter_valid_times(feed.flatten_with_play_time(pages))
        .groupBy(*PLAY_KEY)
        .agg(F.min("fetched_at").alias("first_fetched_at"))
    )
    watermarked_plays = marks.with_watermark(
        polled_plays, marks.get_latest_watermarks(history)
    )
    candidates = checkpoint(
        watermarked_plays.filter(F.col("play_time") <= F.col("mark"))
    )
    existing_keys = (
        filter_to_batch_dates(history, candidates).select(*join_keys).distinct()
    )
    return candidates.join(existing_keys, join_keys, "anti").select(
        *PLAY_KEY, "mark", "first_fetched_at"
    )


def find_poll_gaps(pages: DataFrame, page_size: int = FULL_PAGE_SIZE) -> DataFrame:
    """Return coverage gaps where a full page starts after the previous page's latest play."""
    page_ranges = checkpoint(
        pages.withColumn("times", feed.item_times())
        .select(
            *PAGE_KEY,
            (feed.item_count() >= page_size).alias("full"),
            F.array_min("times").alias("earliest"),
            F.array_max("times").alias("latest"),
        )
        .distinct()
    )
    sliced_pages = slice_by_quantile(
        page_ranges.filter(F.col("latest").isNotNull()), "page_seq"
    )
    return (
        feed.PRECEDING_PAGES_WINDOW.max_before(
            sliced_pages, F.struct("page_seq", "latest"), "previous"
        )
        .filter(F.col("full") & (F.col("earliest") > F.col("previous.latest")))
        .select(
            *PAGE_KEY,
            F.col("previous.page_seq").alias("previous_page_seq"),
            F.col("previous.latest").alias("gap_start"),
            F.col("earliest").alias("gap_end"),
        )
    )


def estimate_poll_interval_loss(
    plays: DataFrame,
    pages: DataFrame,
    intervals: Sequence[int] = (1, 2, 3, 6, 12, 24),
    page_size: int = FULL_PAGE_SIZE,
) -> DataFrame:
    """Estimate the plays lost to page overflow for each polling interval, given in hours.

    A multi-device account returns several pages per poll. The page count is the account's average
    in ``pages``, defaulting to 1 if it is absent. Results are lower bounds: the history already
    excludes plays that actual polls missed, and devices are assumed to be equally active.
    """
    poll_slot = time_slot("fetched_at", feed.POLL_INTERVAL).alias("poll")
    pages_per_poll = (
        pages.groupBy("listener_id", poll_slot)
        .agg(F.count_distinct("page_seq").alias("pages"))
        .groupBy("listener_id")
        .agg(F.floor(F.avg("pages") + 0.5).alias("pages"))
    )
    missed_plays = F.greatest(
        F.col("plays") - page_size * F.coalesce("pages", F.lit(1)), F.lit(0)
    )
    simulated_polls = (
        plays.groupBy("listener_id", time_slot("play_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("plays"))
        .withColumn("interval_hours", F.explode(F.lit(list(intervals))))
        .groupBy(
            "interval_hours",
            "listener_id",
            F.floor(F.col("hour") / F.col("interval_hours")),
        )
        .agg(F.sum("plays").alias("plays"))
    )
    return (
        null_safe_join(simulated_polls, pages_per_poll, ["listener_id"], "left")
        .groupBy("interval_hours")
        .agg(
            F.count("*").alias("useful_polls"),
            F.count_if(missed_plays > 0).alias("overflowing_polls"),
            F.count_distinct(F.when(missed_plays > 0, F.col("listener_id"))).alias(
                "listeners_affected"
            ),
            F.sum(missed_plays).alias("missed_plays"),
            (F.sum(missed_plays) / F.sum("plays")).alias("missed_share"),
        )
    )


def preview_load(pages: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Count the polled items per listener that the next load would append to each store.

    ``watermarks`` is the output of :func:`store_marks`. The history and the archive ingest every
    delivery of a page, while the log deduplicates redelivered pages.
    """
    play_time = F.col("play_time")

    def count_past_watermark(watermark_col: str, inclusive: bool = False) -> Column:
        return F.sum(
            marks.is_past_watermark(play_time, F.col(watermark_col), inclusive).cast(
                "int"
            )
            * F.col("count")
        )

    delivery_counts = (
        filter_valid_times(feed.flatten_with_play_time(pages))
        .groupBy(*PAGE_KEY, "pos", "play_time")
        .count()
    )
    return (
        marks.with_watermark(delivery_counts, watermarks)
        .groupBy("listener_id")
        .agg(
            F.sum("count").alias("readable_items"),
            count_past_watermark("history_mark").alias("to_history"),
            count_past_watermark("archive_mark", inclusive=True).alias("to_archive"),
            F.count_if(marks.is_past_watermark(play_time, F.col("log_tail"))).alias(
                "to_log"
            ),
        )
    )


def find_address_problems(recipients: DataFrame, history: DataFrame) -> DataFrame:
    """Return listeners whose digest email address is missing, invalid or shared."""
    normalized_address = F.lower(usable_address(F.col("recipient")))
    addresses = recipients.withColumn("inbox", normalized_address)
    address_counts = addresses.groupBy("inbox").agg(F.count("inbox").alias("sharers"))
    problem = (
        F.when(F.col("recipient").isNull(), "no_address")
        .when(F.col("inbox").isNull(), "unusable_address")
        .when(F.col("sharers") > 1, "shared_address")
    )
    return (
        history.select("listener_id")
        .distinct()
        .join(
            null_safe_join(addresses, address_counts, ["inbox"]), "listener_id", "left"
        )
        .select("listener_id", "recipient", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def summarize_feed_health(responses: DataFrame) -> DataFrame:
    """Count responses, listeners and items by polling slot and outcome."""
    return (
        feed.parse_responses(responses, item_type="string")
        .groupBy(
            slot_start("fetched_at", feed.POLL_INTERVAL).alias("slot_start"), "outcome"
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("listener_id").alias("listeners"),
            F.sum(feed.item_count()).alias("item_count"),
        )
    )


def field_profile(responses: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per ``path`` and ``json_type`` in object payloads.

    Paths have the form ``$.items[].track.name``. Values are exploded one level at a time to their
    full depth, so the profile includes fields that no schema declares.
    """
    response_cols = ["payload_id", "fetched_at"]
    is_container = F.col("json_type").isin("object", "array")
    type_lookup = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    first_char = F.substring(F.to_json("value"), 1, 1)
    json_type = F.coalesce(F.try_element_at(type_lookup, first_char), F.lit("number"))
    path_segment = F.coalesce(F.concat(F.lit("."), "key"), F.lit("[]"))
    root = evaluate_once(parse_any_object(F.col("payload"))).alias("value")
    values = responses.select(*response_cols, F.lit("$").alias("path"), root).dropna(
        subset="value"
    )
    levels = []
    while not levels or not levels[-1].filter(is_container).isEmpty():
        typed_values = values.withColumn("json_type", json_type)
        container_value = F.when(is_container, F.col("value")).alias("inside")
        levels.append(
            materialize_to_parquet(
                typed_values.select(
                    *response_cols, "path", "json_type", container_value
                )
            )
        )
        children = responses.sparkSession.tvf.variant_explode(F.col("inside").outer())
        exploded = levels[-1].lateralJoin(children)
        values = exploded.select(
            *response_cols, F.concat("path", path_segment).alias("path"), "value"
        )
    return (
        union_all(levels)
        .groupBy("path", "json_type")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("payload_id").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def profile_data_quality(history: DataFrame, now: datetime) -> DataFrame:
    """Count missing names, invalid or future timestamps, and duplicate rows per listener."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    play_time = F.col("play_time")
    return (
        history.groupBy(*PLAY_KEY)
        .agg(F.count("*").alias("copies"))
        .groupBy("listener_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count_rows_where(blank_to_null("song_name").isNull()).alias("missing_song"),
            count_rows_where(blank_to_null("artist_name").isNull()).alias(
                "missing_artist"
            ),
            count_rows_where(play_time.isNull()).alias("unreadable_time"),
            count_rows_where(play_time > timestamp_literal(now)).alias("future_time"),
            (count_rows_where(play_time.isNotNull()) - F.count(play_time)).alias(
                "repeated_rows"
            ),
            F.min(play_time).alias("first_play"),
            F.max(play_time).alias("last_play"),
        )
    )


def reconcile_stores(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the dates on which the history and archive differ, for listeners present in both."""
    in_history = F.col("stored")
    in_archive = F.col("archived")
    daily_counts = (
        with_play_date(merge_with_source_flags(stored=history, archived=archive))
        .groupBy("listener_id", "play_date")
        .agg(
            F.count_if(in_history & in_archive).alias("in_both"),
            F.count_if(~in_archive).alias("history_only"),
            F.count_if(~in_history).alias("archive_only"),
        )
    )

    def has_plays_in_store(store_only_col: str) -> Column:
        play_count = F.col("in_both") + F.col(store_only_col)
        return F.max(play_count).over(Window.partitionBy("listener_id")) > 0

    return (
        daily_counts.withColumn(
            "compared",
            has_plays_in_store("history_only") & has_plays_in_store("archive_only"),
        )
        .filter(F.col("compared") & (F.col("history_only") + F.col("archive_only") > 0))
        .drop("compared")
    )
