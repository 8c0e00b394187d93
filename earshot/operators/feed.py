"""Flattening and pagination for the recently-played feed.

A *page* is a single poll response: a listener's latest plays as ``items``, usually newest first.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot import schemas
from earshot.functions import evaluate_once
from earshot.functions.responses import parse_response, response_outcome
from earshot.functions.times import (
    date_prefix,
    instant,
    timestamp_literal,
    written_date,
)
from earshot.operators.joins import null_safe_join
from earshot.operators.ordered import SlicedWindow, slice_by_quantile
from earshot.operators.plays import with_play_time
from earshot.operators.ranking import first_per_group
from earshot.schemas import PAGE_KEY, TRACK_KEY

POLL_INTERVAL = timedelta(hours=3)
LOOKBACK = timedelta(hours=2)

PRECEDING_PAGES_WINDOW = SlicedWindow(by=["listener_id"], order=["page_seq"])


def item_count() -> Column:
    """Return a page's item count, including null items, or 0 if ``items`` is null."""
    return F.zeroifnull(F.array_size("items"))


def item_times() -> Column:
    """Return the timestamps of a page's items, dropping any that cannot be parsed."""
    return F.array_compact(F.transform("items.played_at", instant))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate redelivered pages by page key."""
    return pages.dropDuplicates(list(PAGE_KEY))


def slice_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and slice them for use with :data:`PRECEDING_PAGES_WINDOW`."""
    return slice_by_quantile(deduplicate_pages(pages), "page_seq", like=pages)


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest page for each listener."""
    return first_per_group(pages, ["listener_id"], [F.desc("page_seq")])


def flatten(pages: DataFrame, oldest_first: bool = False) -> DataFrame:
    """Explode items into rows of page columns, ``pos``, title, first artist and ``played_at``.

    Missing fields are null, and null items keep their position. ``oldest_first`` counts ``pos``
    from the end of the page; it reverses the items rather than sorting them.
    """
    page_cols = [name for name in pages.columns if name != "items"]
    items = F.reverse("items") if oldest_first else F.col("items")
    return pages.select(*page_cols, F.posexplode(items).alias("pos", "item")).select(
        *page_cols,
        "pos",
        F.col("item.track.name").alias("song_name"),
        F.get("item.track.artists", 0)["name"].alias("artist_name"),
        F.col("item.played_at").alias("played_at"),
    )


def flatten_with_play_time(pages: DataFrame) -> DataFrame:
    """Apply :func:`flatten` and add each item's ``play_time``."""
    return with_play_time(flatten(pages))


def flatten_with_date(pages: DataFrame) -> DataFrame:
    """Apply :func:`flatten` and add ``date_timestamp``, the date prefix of ``played_at``."""
    items = flatten(pages.select(*PAGE_KEY, "items"))
    return items.withColumn("date_timestamp", date_prefix("played_at"))


def flatten_with_credits(pages: DataFrame) -> DataFrame:
    """Return one row per item with ``credits``, the names of all its artists in order."""
    return pages.select("listener_id", F.explode("items").alias("item")).select(
        "listener_id",
        F.col("item.track.name").alias("song_name"),
        F.col("item.track.artists.name").alias("credits"),
        F.col("item.played_at").alias("played_at"),
    )


def flatten_with_row_index(pages: DataFrame) -> DataFrame:
    """Flatten each listener's deduplicated pages into one batch with ``play_time``, oldest first.

    ``row_index`` is the zero-based position in the batch. Only pages are sorted: an item's index
    is its page's offset plus its position within the page.
    """
    pages = slice_pages(pages.select(*PAGE_KEY, "items"))
    items = flatten(
        PRECEDING_PAGES_WINDOW.sum_before(pages, item_count(), "offset"),
        oldest_first=True,
    )
    row_index = (F.col("offset") + F.col("pos")).alias("row_index")
    return with_play_time(items.select(*PAGE_KEY, row_index, *TRACK_KEY, "played_at"))


def recent_items(
    pages: DataFrame, now: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return items played after ``now - lookback``, with their date and epoch seconds."""
    return (
        with_play_time(flatten_with_date(pages))
        .filter(F.col("play_time") > timestamp_literal(now - lookback))
        .withColumn("epoch_seconds", F.unix_seconds("play_time"))
        .drop("play_time")
        .distinct()
    )


def cursors(pages: DataFrame, day: date) -> DataFrame:
    """Return each page's pagination cursor and whether an older page is needed to cover ``day``."""
    last_played_at = _last_played_at()
    return pages.select(
        *PAGE_KEY,
        written_date(last_played_at).alias("last_date"),
        (written_date(last_played_at) == day).alias("needs_older"),
        F.unix_seconds(instant(last_played_at)).alias("before_cursor"),
    ).distinct()


def items_covering(pages: DataFrame, day: date) -> DataFrame:
    """Return each listener's items with their dates, back to the first page ending outside ``day``.

    No sort is needed: the lower bound is the maximum ``page_seq`` among pages that end outside
    the day. Pages whose last ``played_at`` is null do not affect the bound.
    """
    lower_bounds = (
        pages.filter(date_prefix(_last_played_at()) != day.isoformat())
        .groupBy("listener_id")
        .agg(F.max("page_seq").alias("stop"))
    )
    in_range = F.col("stop").isNull() | (F.col("page_seq") >= F.col("stop"))
    covering_pages = null_safe_join(
        pages, lower_bounds, ["listener_id"], "left"
    ).filter(in_range)
    return flatten_with_date(covering_pages).distinct()


def parse_responses(payloads: DataFrame, item_type: str = schemas.ITEM) -> DataFrame:
    """Parse each raw response into ``outcome`` and ``items`` (null unless the response is a page).

    Callers that only count items can pass ``string`` as ``item_type``, which accepts any value.
    """
    response = F.col("response")
    return (
        payloads.withColumn(
            "response", evaluate_once(parse_response(F.col("payload"), item_type))
        )
        .withColumns(
            {"outcome": response_outcome(response), "items": response["items"]}
        )
        .drop("response")
    )


def _last_played_at() -> Column:
    return F.try_element_at("items.played_at", F.lit(-1))
