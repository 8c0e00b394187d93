"""Audit and listing tests with hand-computed results. Addresses and corrupt text are synthetic."""

import pytest

from earshot import schemas
from earshot.analytics import audits
from earshot.jobs import reports, upkeep
from earshot.operators import feed
from earshot.operators.plays import number_plays
from tests.builders import (
    make_timestamp,
    make_df,
    make_history,
    item,
    january_date,
    january_timestamp,
    make_page,
    pages,
    make_payload,
    plays,
    collect_rows,
    text,
)

pytestmark = pytest.mark.usefixtures("spark")


def make_responses(*rows):
    """Build a feed response DataFrame from ``(listener_id, time, payload)`` tuples."""
    indexed_rows = [
        (i, listener_id, make_timestamp(time), payload)
        for i, (listener_id, time, payload) in enumerate(rows)
    ]
    return make_df(schemas.FEED_PAYLOADS, indexed_rows)


def test_duplicate_keys_are_matched_on_raw_text_including_nulls():
    rows = [(1, song, "Ash", "10:00") for song in ("Rain", "Rain", None)]
    rows += [
        (1, "Rain", "Ash", "2024-08-22T10:00:00Z"),
        *[(1, "Rain", "Ash", None)] * 2,
    ]
    duplicates_df = audits.find_duplicate_keys(
        make_history(*rows, (2, "Rain", "Ash", "10:00"))
    )
    assert collect_rows(duplicates_df) == [(1, text("10:00"), 3, 2), (1, None, 2, 1)]


def test_log_tail_watermark_can_precede_latest_play():
    lines = [
        (1, f"9,,,{text('12:00')}"),
        (2, f"0,,,{text('10:00')}"),
        (3, f"x,,,{text('13:00')}"),
    ]
    watermarks_df = audits.store_marks(
        make_history((1, None, None, "never")),
        make_df(schemas.PLAY_ARCHIVE, [(2, None, None, make_timestamp("09:00"))]),
        make_df(schemas.PLAY_LOG, [(2, *line) for line in lines]),
    )
    assert collect_rows(watermarks_df) == [
        (1, *[None] * 4),
        (
            2,
            None,
            make_timestamp("09:00"),
            make_timestamp("10:00"),
            make_timestamp("12:00"),
        ),
    ]


def test_play_is_missed_only_if_timestamp_is_absent_and_before_watermark():
    pages_df = pages(
        make_page(1, 1, "12:00", item("11:00", "Fog"), "10:00"),
        make_page(2, 1, "10:00"),
    )
    missed_df = audits.find_plays_missed_by_watermark(
        pages_df, make_history((1, "Rain", "Ash", "11:00"))
    )
    assert collect_rows(missed_df) == [
        (
            1,
            "Rain",
            "Ash",
            make_timestamp("10:00"),
            make_timestamp("11:00"),
            make_timestamp("23:00"),
        )
    ]


def test_poll_gap_requires_full_page_starting_after_previous_timestamped_page():
    next_items = {
        1: ["11:00"] * 19 + [None],
        2: ["11:00"] * 19,
        3: ["11:00"] * 19 + ["10:00"],
    }
    rows = [
        make_page(listener_id, seq, *items)
        for listener_id in next_items
        for seq, items in [(1, ["10:00"]), (2, [])]
    ]
    gaps_df = audits.find_poll_gaps(
        pages(
            *rows,
            *(
                make_page(listener_id, 3, *items)
                for listener_id, items in next_items.items()
            ),
        )
    )
    assert collect_rows(gaps_df) == [
        (1, 3, 1, make_timestamp("10:00"), make_timestamp("11:00"))
    ]


@pytest.mark.parametrize("devices", [0, 10])
def test_poll_interval_loss_is_robust_to_multi_device_account(devices):
    hourly_counts = {1: 20, 2: 23, 9: 15 * devices}
    rows = [
        (listener_id, None, None, january_timestamp(1, i))
        for listener_id, count in hourly_counts.items()
        for i in range(count)
    ]
    pages_df = pages(
        make_page(2, 1), make_page(2, 1), *(make_page(9, seq) for seq in range(devices))
    )
    rows.append((1, None, None, january_timestamp(1, 3600)))
    loss_df = audits.estimate_poll_interval_loss(plays(*rows), pages_df, [1, 2])
    losses = collect_rows(
        loss_df, "interval_hours", "listeners_affected", "missed_plays"
    )
    assert losses == [(1, 1, 3), (2, 2, 4)]


def test_shared_address_check_ignores_case_and_surrounding_whitespace():
    recipients = [
        (1, "a@mail.example"),
        (7, " A@Mail.example "),
        (2, " "),
        (3, "b@mail.example"),
    ]
    history_df = make_history(
        *((listener_id, None, None, None) for listener_id in (1, 2, 3, 4))
    )
    problems_df = audits.find_address_problems(
        make_df(schemas.RECIPIENTS, recipients), history_df
    )
    expected = [(1, "shared_address"), (2, "unusable_address"), (4, "no_address")]
    assert collect_rows(problems_df, "listener_id", "problem") == expected


def test_feed_health_counts_by_three_hour_window_and_rejects_spoofed_end_marker():
    health_df = audits.summarize_feed_health(
        make_responses(
            *[(1, "02:59", make_payload(item("01:00"), None))] * 2,
            (1, "03:00", make_payload()),
            (2, "03:00", '{"error": {}}'),
            (2, "05:59", '{"items":[{}]},{"_end":true}] junk'),
        )
    )
    assert collect_rows(health_df) == [
        (make_timestamp("00:00"), "page", 2, 1, 4),
        *(
            (make_timestamp("03:00"), outcome, 1, 1, 0)
            for outcome in ("empty", "error", "malformed")
        ),
    ]


def test_field_profile_counts_nulls_and_empty_containers_at_any_depth():
    payloads = [
        '{"\\u0061": [[1, 2.5], [], null]}',
        ' {"a": {"": "x"}}',
        "[{}]",
        '{"a": 1} 2',
        None,
    ]
    profile_df = audits.field_profile(
        make_responses(*((1, "10:00", payload) for payload in payloads))
    )
    assert collect_rows(
        profile_df, "path", "json_type", "occurrences", "responses"
    ) == [
        ("$", "object", 2, 2),
        ("$.a", "array", 1, 1),
        ("$.a", "object", 1, 1),
        ("$.a.", "string", 1, 1),
        ("$.a[]", "array", 2, 1),
        ("$.a[]", "null", 1, 1),
        ("$.a[][]", "number", 2, 1),
    ]


def test_quality_profile_counts_rows_and_does_not_flag_now_as_future():
    rows = [
        (1, "", None, "10:00"),
        (1, "", None, "2024-08-22T12:00:00+02"),
        (1, " ", "a", "10:01"),
    ]
    profile_df = audits.profile_data_quality(
        make_history(*rows, *[(1, "b", "a", "never")] * 2), make_timestamp("10:00")
    )
    assert collect_rows(profile_df) == [
        (1, 5, 2, 2, 2, 1, 1, make_timestamp("10:00"), make_timestamp("10:01"))
    ]


def test_only_listeners_in_both_stores_are_reconciled():
    common_rows = [(1, None, None, january_timestamp(day)) for day in (1, 2)]
    history_df = make_history(
        *common_rows,
        (1, "", None, january_timestamp(2)),
        (2, "Rain", "Ash", january_timestamp(2)),
    )
    diff_df = audits.reconcile_stores(
        history_df,
        make_history(
            *common_rows, *common_rows, (1, "Fog", None, january_timestamp(3))
        ),
    )
    assert collect_rows(diff_df) == [
        (1, january_date(2), 1, 1, 0),
        (1, january_date(3), 0, 0, 1),
    ]


def test_cursor_uses_local_date_and_truncates_fractional_seconds():
    last_played_at = {
        1: "2024-01-02T00:00:00.9+02",
        2: "2024-01-01T23:59:59Z",
        3: "2024-01-02T25",
        4: None,
    }
    cursors_df = feed.cursors(
        pages(
            *(
                make_page(1, seq, "10:00", played_at)
                for seq, played_at in last_played_at.items()
            )
        ),
        january_date(2),
    )
    assert [row[2:] for row in collect_rows(cursors_df)] == [
        (january_date(2), True, 1704146400),
        (january_date(1), False, 1704153599),
        (january_date(2), True, None),
        (None, None, None),
    ]


def test_listings_and_exports_break_ties_by_name_with_nulls_last(paths):
    rows = [(1, song, "Ash", "2024-01-01T02:00:00.5+02") for song in (None, "b", "")]
    rows.append((1, ' "a",\n', "Ash", january_timestamp(2)))
    listing_df = number_plays(plays(*rows), "position", start=1, newest_first=True)
    assert collect_rows(listing_df, "position", "song_name") == [
        *enumerate([rows[3][1], "", "b", None], 1)
    ]
    exported_df = upkeep.export_log(make_history(*rows, *rows), paths.target)
    assert collect_rows(exported_df, "row_index", "song_name", "played_at") == [
        *(
            (i, song, "2024-01-01T00:00:00.500000Z")
            for i, song in enumerate([None, "b", None])
        ),
        (3, rows[3][1], "2024-01-02T00:00:00.000000Z"),
    ]


def test_closed_week_excludes_plays_after_last_day():
    history_df = make_history(
        (1, "Rain", "Ash", january_timestamp(9, -0.000001)),
        (1, "Rain", "Ash", january_timestamp(9)),
    )
    for closed, total in [(False, 2), (True, 1)]:
        chart_df = reports.weekly_chart(
            history_df, "songs", january_date(8), closed=closed
        )
        assert collect_rows(chart_df) == [(1, 1, "Rain", total)]
        assert (
            f"with {total} listens"
            in reports.weekly_digests(history_df, january_date(8), closed).first().body
        )
