"""Tests for weekly charts, the digest and the outbox. The email addresses are synthetic."""

import base64
import email
import email.policy
from datetime import date

import pytest

from earshot import schemas
from earshot.jobs import reports
from earshot.plans import reports as plans
from earshot.plans.index import read_reference_sql
from earshot.sources import snapshot
from earshot.sources.history import History
from tests.builders import make_df, make_history, make_page, pages, collect_rows
from tests.comparison import run_sql

AS_OF = date(2024, 8, 22)


@pytest.fixture
def week(spark):
    return make_history(
        (1, "Old", "Ash", "2024-08-14T23:59:59.999Z"),
        (1, "Old", "Ash", "2024-08-15T01:00:00+02"),
        (1, "Home", "Ash", "2024-08-14T06:00:00-18:00"),
        (1, "Home", "Ash", "2024-08-16T10:00:00.100Z"),
        (1, "Home", "Ash", "2024-08-16T10:00:00.100Z"),
        (1, "Home", "Ash", "2024-08-16T10:00:00.1Z"),
        (1, "Home", "Birch", "2024-08-17T11:00:00.000Z"),
        (1, "home", "Birch", "2024-08-18T12:00:00.000Z"),
        (1, None, "Cedar", "2024-08-19T13:00:00.000Z"),
        (1, "Rain", None, "2024-08-20T14:00:00.000Z"),
        (1, "Rain", "Ash", "2024-08-23T09:00:00.000Z"),
        (2, None, None, "10:00"),
    )


def test_song_chart_counts_plays_by_title_on_or_after_cutoff(week):
    assert collect_rows(reports.weekly_chart(week, "songs", AS_OF)) == [
        (1, 1, "Home", 3),
        (1, 2, "Rain", 2),
        (1, 3, "home", 1),
        (1, 4, None, 0),
        (2, 1, None, 0),
    ]


def test_chart_window_and_length_are_configurable(week):
    chart_df = reports.weekly_chart(week, "artists", AS_OF, days=5, length=2)
    assert collect_rows(chart_df) == [
        (1, 1, "Birch", 2),
        (1, 2, "Ash", 1),
        (2, 1, None, 0),
    ]


def test_digest_includes_both_headings_and_omits_missing_entries(week):
    expected_body = (
        "ARTISTS\n1. Ash with 3 songs played\n2. Birch with 2 songs played\n"
        "3. Cedar with 1 songs played\n\n"
        "SONGS\n1. Home with 3 listens\n2. Rain with 2 listens\n3. home with 1 listens"
    )
    assert collect_rows(reports.weekly_digests(week, AS_OF)) == [
        (1, expected_body),
        (2, "ARTISTS\n\nSONGS"),
    ]


def test_archive_charts_support_display_labels(spark, awkward):
    songs_df = plans.archive_top_songs(spark, awkward, display=True)
    artists_df = plans.archive_top_artists(spark, awkward, display=True)
    assert songs_df.columns[2:] == ["Song", "Song Count"]
    assert artists_df.columns[2:] == ["Artist", "Artist Song Count"]


def test_each_message_decodes_to_listener_digest(spark, folder):
    digests = run_sql(read_reference_sql("weekly_digest"), folder).to_pylist()
    address_by_listener = dict(collect_rows(snapshot.read_recipients(spark, folder)))
    expected = {
        row["listener_id"]: (address, reports.SENDER, reports.SUBJECT, row["body"])
        for row in digests
        if (address := (address_by_listener.get(row["listener_id"]) or "").strip(" "))
        and "\n" not in address
    }
    outbox_rows = collect_rows(plans.weekly_email_outbox(spark, folder))
    assert outbox_rows and [row[0] for row in outbox_rows] == sorted(expected)
    for listener_id, *fields, encoded in outbox_rows:
        message_bytes = base64.urlsafe_b64decode(encoded)
        message = email.message_from_bytes(message_bytes, policy=email.policy.default)
        decoded = (
            message["To"],
            message["From"],
            message["Subject"],
            message.get_content(),
        )
        assert tuple(fields) == decoded == expected[listener_id]


def test_outbox_rerun_keeps_at_most_one_message_per_listener_and_date(
    spark, week, paths, with_stops
):
    def write_outbox(as_of, address):
        recipients_df = make_df(schemas.RECIPIENTS, [(1, address)])
        reports.write_outbox(week, recipients_df, paths.target, paths.other, as_of)

    previous_day = date(2024, 8, 21)
    with_stops(lambda: write_outbox(previous_day, "a@mail.example"))
    write_outbox(previous_day, "b@mail.example")
    write_outbox(AS_OF, "c@mail.example")
    write_outbox(AS_OF, " ")
    outbox_df = reports.outbox_table(spark, paths.target).read()
    assert collect_rows(outbox_df, "as_of", "recipient") == [
        (previous_day, "b@mail.example")
    ]
    assert collect_rows(reports.skipped_table(spark, paths.other).read()) == [
        (1, " ", "unusable_address", AS_OF),
        (2, None, "no_address", previous_day),
        (2, None, "no_address", AS_OF),
    ]


def test_load_and_report_is_idempotent(spark, paths):
    pages_df = pages(make_page(1, 1, "11:00", "10:00"))
    for _ in range(2):
        charts_df = reports.load_and_report(
            pages_df, paths.target, paths.quarantine, AS_OF
        )
        assert collect_rows(charts_df) == [
            (1, "artists", 1, "Ash", 2),
            (1, "songs", 1, "Rain", 2),
        ]
    assert History(spark, paths.target).read().count() == 2


def test_rebuilding_one_week_overwrites_only_that_week(spark, paths):
    def make_two_week_history(song):
        sunday = "2024-08-18T23:59:59Z"
        monday = "2024-08-19T00:00:00Z"
        return make_history((1, song, None, sunday), (1, song, None, monday))

    reports.rebuild_weekly_charts(make_two_week_history("Old"), paths.target)
    charts_df = reports.rebuild_weekly_charts(
        make_two_week_history("New"), paths.target, week=AS_OF
    )
    expected = [(date(2024, 8, 12), "Old"), (date(2024, 8, 19), "New")]
    assert collect_rows(charts_df, "week_start", "name") == expected
