"""Tests for load jobs: appends, quarantining, crash recovery and idempotency.

The malformed responses and records are synthetic.
"""

import csv
import json
from pathlib import Path

import pytest

from earshot import schemas
from earshot.analytics import audits
from earshot.jobs import loads
from earshot.operators.log_records import filter_malformed_records, parse_records
from earshot.sources import landing, snapshot
from earshot.sources.archive import Archive
from earshot.sources.csv_log import CsvLog, read_raw_log
from earshot.sources.history import History
from earshot.sources.quarantine import Quarantine
from tests.awkward import BAD_RECORDS, SONGS
from tests.builders import (
    make_timestamp,
    collect_times,
    make_df,
    make_history,
    item,
    make_page,
    pages,
    make_payload,
    collect_rows,
    text,
    collect_values,
)


@pytest.fixture
def stored(spark, paths):
    """Return a history table with a single play for listener 1, at 10:00."""
    loads.import_history(make_history((1, "Old", "Ash", "10:00")), paths.target)
    return History(spark, paths.target)


@pytest.fixture
def quarantine(spark, paths):
    return Quarantine(spark, paths.quarantine)


def test_ingest_appends_all_valid_items_when_target_is_missing(spark, paths):
    landing.PAGES.land(pages(make_page(1, 1, "11:00", "never", "09:00")), paths.source)
    appended_df = loads.ingest(spark, paths.source, paths.target, paths.quarantine)
    assert collect_times(appended_df) == ["09:00", "11:00"]


def test_ingest_is_idempotent_across_crashes_and_reruns(
    spark, paths, stored, quarantine, with_stops
):
    def run_ingest():
        return loads.ingest(spark, paths.source, paths.target, paths.quarantine)

    overlapping_df = pages(
        make_page(1, 1, "11:00", "never", "10:00"), make_page(1, 2, "11:00")
    )
    landing.PAGES.land(overlapping_df, paths.source)
    assert collect_times(with_stops(run_ingest)) == ["11:00", "11:00"]
    assert run_ingest().isEmpty()
    landing.PAGES.land(pages(make_page(1, 3, "12:00", "10:30")), paths.source)
    assert collect_times(run_ingest()) == ["12:00"]
    assert collect_times(stored.read()) == ["10:00", "11:00", "11:00", "12:00"]
    ((*metadata, record),) = collect_rows(quarantine.read())
    assert (
        metadata == ["feed", "unreadable_time", 1, 1]
        and json.loads(record)["played_at"] == "never"
    )


def test_corrupt_file_fails_ingest_before_watermark_advances(spark, paths, stored):
    landing.PAGES.land(pages(make_page(1, 2, "12:00")), paths.source)
    Path(paths.source, "cut.json").write_text(
        '{"listener_id":1,"page_seq":1,"items":[{"tra'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        loads.ingest(spark, paths.source, paths.target, paths.quarantine)
    assert collect_times(stored.read()) == ["10:00"]


def test_catch_up_preserves_original_ledger_entries_on_rerun(paths, stored, with_stops):
    pending_df = pages(
        make_page(1, 1, "11:00", "10:00", None),
        make_page(1, 2),
        make_page(1, 3, "12:00", "10:30"),
    )

    def run_catch_up():
        return collect_rows(
            loads.catch_up(pending_df, paths.target, paths.other, paths.quarantine)
        )

    expected = [
        (1, 1, make_timestamp("10:00"), 3, 1, 1, 1, make_timestamp("11:00")),
        (1, 2, make_timestamp("11:00"), 0, 0, 0, 0, make_timestamp("11:00")),
        (1, 3, make_timestamp("11:00"), 2, 0, 1, 1, make_timestamp("12:00")),
    ]
    assert with_stops(run_catch_up) == run_catch_up() == expected
    assert collect_times(stored.read()) == ["10:00", "11:00", "12:00"]


def test_rejected_responses_are_quarantined_with_body_and_reason(
    paths, stored, quarantine, with_stops
):
    rejected_by_reason = {
        "duplicate_key": make_payload(item("13:00"), item("13:00", "Home")),
        "empty": make_payload(),
        "error": '{"error": {"status": 429}}',
        "malformed": '{"items": [',
    }
    bodies = [
        *rejected_by_reason.values(),
        make_payload(item("11:00"), item("never")),
        make_payload(item("11:00")),
    ]
    rows = [
        (payload_id, 1, make_timestamp("23:00"), body)
        for payload_id, body in enumerate(bodies)
    ]

    def run_load():
        responses_df = make_df(schemas.FEED_PAYLOADS, rows)
        return loads.load_responses(responses_df, paths.target, paths.quarantine)

    assert collect_rows(with_stops(run_load), "play_time", "payload_id") == [
        (make_timestamp("11:00"), 4)
    ]
    assert run_load().isEmpty()
    *quarantined_responses, (item_reason, _) = collect_rows(
        quarantine.read(), "reason", "record"
    )
    assert (
        quarantined_responses == list(rejected_by_reason.items())
        and item_reason == "unreadable_time"
    )


def test_read_responses_quarantines_only_unparseable_pages(paths, quarantine):
    bodies = [make_payload(item("11:00")), make_payload(), "<html>", None]
    rows = [
        (payload_id, 1, make_timestamp("23:00"), body)
        for payload_id, body in enumerate(bodies)
    ]
    assert (
        loads.read_responses(
            make_df(schemas.FEED_PAYLOADS, rows), paths.quarantine
        ).count()
        == 1
    )
    assert collect_rows(quarantine.read(), "batch_id", "record") == [
        (2, "<html>"),
        (3, None),
    ]


def test_load_archive_reappends_play_at_watermark(spark, paths, quarantine):
    archive = Archive(spark, "spark_catalog.default.loaded_archive")
    archive.create(
        make_df(schemas.PLAY_ARCHIVE, [(1, "Rain", "Ash", make_timestamp("10:00"))]),
        paths.target,
    )
    pages_df = pages(make_page(1, 1, "11:00", "10:00", "09:00", "never"))
    first, second = (
        loads.load_archive(pages_df, archive.name, paths.quarantine) for _ in range(2)
    )
    assert (first.rows_written, collect_times(first.rows, "played_at")) == (
        2,
        ["10:00", "11:00"],
    )
    assert (second.rows_written, collect_times(second.rows, "played_at")) == (
        1,
        ["11:00"],
    )
    assert (archive.read().count(), quarantine.read().count()) == (4, 1)


def test_valid_and_quarantined_log_records_reconcile_with_input(
    spark, awkward, paths, quarantine
):
    raw_df = snapshot.raw_log(spark, awkward)
    valid_df = loads.read_log(raw_df, paths.quarantine)
    quarantined_df = quarantine.read().select("listener_id", "batch_id", "record")
    assert valid_df.count() + quarantined_df.count() == raw_df.count()
    assert quarantined_df.exceptAll(raw_df).isEmpty()


def test_load_log_appends_four_field_records_and_preserves_existing_ones(
    spark, paths, with_stops
):
    existing_rows = [
        (1, 40, f'3,"Old",Ash,{text("10:00")}'),
        *((1, 50, line) for line in BAD_RECORDS),
    ]
    loads.import_log(make_df(schemas.PLAY_LOG, existing_rows), paths.target)
    pages_df = pages(
        make_page(1, 1, *(item("11:00", song) for song in reversed(SONGS)), "10:00")
    )
    with_stops(lambda: loads.load_log(pages_df, paths.target, paths.quarantine))
    csv_log = CsvLog(spark, paths.target)
    import_commit, append_commit = csv_log.commits()
    assert collect_rows(csv_log.read([import_commit])) == collect_rows(
        make_df(schemas.PLAY_LOG, existing_rows)
    )
    records = []
    for path in Path(paths.target, append_commit.folder).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += [
                (listener_id, batch_id, *csv.reader([line]))
                for listener_id, batch_id, line in csv.reader(file)
            ]
    assert records == [
        ("1", "51", [str(i), song or "", "Ash", text("11:00")])
        for i, song in enumerate(SONGS, 1)
    ]
    empty_archive_df = make_df(schemas.PLAY_ARCHIVE, [])
    watermarks_df = audits.store_marks(
        make_history(), empty_archive_df, read_raw_log(spark, paths.target)
    )
    assert collect_times(watermarks_df, "log_tail") == ["11:00"]


def test_log_tails_update_incrementally_from_new_commits(spark, paths, monkeypatch):
    csv_log = CsvLog(spark, paths.target)
    csv_log.append(
        make_df(
            schemas.PLAY_LOG,
            [(listener_id, 1, f"0,,,{text('12:00')}") for listener_id in (1, 2)],
        )
    )
    csv_log.tails()
    latest_commit = csv_log.append(
        make_df(schemas.PLAY_LOG, [(1, 2, f"0,,,{text('10:00')}"), (2, 2, "")])
    )
    scanned_commits, original_read = [], csv_log.read
    monkeypatch.setattr(
        csv_log,
        "read",
        lambda commits: scanned_commits.extend(commits) or original_read(commits),
    )
    tails = collect_rows(csv_log.tails(), "listener_id", "mark", "last_batch")
    assert tails == [
        (1, make_timestamp("10:00"), 2),
        (2, make_timestamp("12:00"), 2),
    ] and scanned_commits == [latest_commit]


def test_log_file_import_isolates_truncated_records_and_supports_incremental_loads(
    spark, paths
):
    noon = text("12:00")
    malformed_lines = [",song,artist,time", '3,"cut', ""]
    malformed_lines += [f"x,Rain,Ash,{noon}", f"4,Rain,Ash,more,{noon}"]
    lines = [
        *malformed_lines[:2],
        f"5,Fog,Ash,{noon}",
        f'6,"a\nb",Ash,{noon}',
        *malformed_lines[2:],
    ]
    content_by_listener = {
        1: "\n".join([*lines, f"0,Rain,Ash,{text('10:00')}"]),
        2: f"0,Rain,Ash,{noon}\r\n",
    }
    for listener_id, content in content_by_listener.items():
        partition_dir = Path(paths.source, f"listener_id={listener_id}")
        partition_dir.mkdir(parents=True)
        (partition_dir / "plays.csv").write_bytes(content.encode())
    loads.import_log_files(spark, paths.source, paths.target)
    csv_log = CsvLog(spark, paths.target)
    assert collect_values(csv_log.records(), "song_name") == [
        "Fog",
        "Rain",
        "Rain",
        "a\nb",
    ]
    assert collect_values(
        filter_malformed_records(parse_records(csv_log.read())), "csv_line"
    ) == sorted(malformed_lines)
    pages_df = pages(make_page(1, 1, "11:00"), make_page(2, 1, "11:00"))
    assert collect_values(
        loads.load_log(pages_df, paths.target, paths.quarantine), "listener_id"
    ) == [1]
