"""Tests for feed flattening, pagination, validation and the three watermark rules."""

from datetime import date

import pytest

from earshot import schemas
from earshot.operators import feed, log_records, marks, validation
from tests.builders import (
    make_timestamp,
    collect_times,
    make_df,
    make_history,
    item,
    make_page,
    pages,
    collect_rows,
    text,
    collect_values,
)

pytestmark = pytest.mark.usefixtures("spark")

YESTERDAY = "2024-08-21T23:59:59Z"


def test_flatten_keeps_first_artist_and_every_item_position():
    no_artist_item = {"track": {"name": "Home", "artists": []}, "played_at": YESTERDAY}
    items = [
        item("10:00", "Rain", "Ash", "Birch"),
        no_artist_item,
        None,
        item("x", "Fog", None, "Fir"),
    ]
    pages_df = pages(make_page(1, 0, *items), make_page(2, 0))
    assert collect_rows(
        feed.flatten(pages_df, oldest_first=True),
        "pos",
        *schemas.TRACK_KEY,
        "played_at",
    ) == [
        (0, "Fog", None, "x"),
        (1, None, None, None),
        (2, "Home", None, YESTERDAY),
        (3, "Rain", "Ash", text("10:00")),
    ]


def test_row_index_spans_deduplicated_pages_oldest_first():
    newer_page = make_page(1, 90, "12:00", None, "11:00")
    batch_df = feed.flatten_with_row_index(
        pages(
            newer_page, make_page(1, 7, "10:00", "09:00"), make_page(1, 8), newer_page
        )
    )
    times = [text(time) for time in ("09:00", "10:00", "11:00", None, "12:00")]
    assert collect_rows(batch_df, "row_index", "played_at") == list(enumerate(times))


def test_pagination_stops_at_first_page_ending_outside_target_day():
    pages_df = pages(
        make_page(1, 5, "12:00"),
        make_page(1, 4, "11:00", None),
        make_page(1, 3, "10:00", YESTERDAY),
        make_page(1, 2, "09:00"),
        make_page(1, 1, YESTERDAY),
    )
    items_df = feed.items_covering(pages_df, date(2024, 8, 22))
    assert collect_values(items_df, "page_seq") == [3, 3, 4, 4, 5]


def test_lookback_excludes_cursor_and_has_no_upper_bound():
    recent_df = feed.recent_items(
        pages(make_page(1, 1, "13:00", "10:01", "10:00")), now=make_timestamp("12:00")
    )
    assert collect_values(recent_df, "pos") == [0, 1]


def test_exclusive_inclusive_and_log_tail_watermarks():
    batch_df = feed.flatten_with_play_time(
        pages(make_page(1, 1, "11:00", "11:00", "10:00", "09:00", "never"))
    )
    watermarks_df = marks.get_latest_watermarks(
        make_history((1, "a", "b", "10:00"), (1, "a", "b", "08:00"))
    )
    lines = [
        (1, 1, f"0,a,b,{text('10:00')}"),
        (1, 1, f"1,a,b,{text('08:00')}"),
        (1, 2, "0,a,b,"),
    ]
    records_df = log_records.filter_valid_records(
        log_records.parse_records(make_df(schemas.PLAY_LOG, lines))
    )
    all_times = ["09:00", "10:00", "11:00", "11:00"]
    assert (
        collect_times(marks.filter_new_rows(batch_df, watermarks_df)) == all_times[2:]
    )
    assert (
        collect_times(marks.filter_new_rows(batch_df, watermarks_df, inclusive=True))
        == all_times[1:]
    )
    assert (
        collect_times(
            marks.filter_new_rows(batch_df, marks.get_log_tail_watermarks(records_df))
        )
        == all_times
    )
    other_watermarks_df = marks.get_latest_watermarks(
        make_history((2, "a", "b", "12:00"))
    )
    assert (
        collect_times(marks.filter_new_rows(batch_df, other_watermarks_df)) == all_times
    )


def test_empty_batch_is_logged_without_raising_in_strict_mode(caplog):
    pages_df = pages(
        make_page(1, 1), make_page(1, 2, "10:00"), make_page(1, 3, "10:00")
    )
    assert collect_values(validation.validate(pages_df, strict=True), "status") == [
        "empty",
        "ok",
        "ok",
    ]
    assert "batches that hold no plays: 1" in caplog.text


def test_duplicate_key_raises_only_in_strict_mode():
    pages_df = pages(
        make_page(4, 9, "11:00", None, "11:00", "11:00", item(None), "10:00")
    )
    assert collect_rows(validation.validate(pages_df)) == [
        (4, 9, 6, 2, "duplicate_key")
    ]
    with pytest.raises(validation.DuplicateKeyError, match="page 9 of listener 4"):
        validation.validate(pages_df, strict=True)
