"""Test that rewrites and merges are idempotent across failures and reruns."""

from datetime import date
from pathlib import Path

import pytest

from earshot import schemas
from earshot.jobs import loads, upkeep
from earshot.sources.archive import Archive
from earshot.sources.csv_log import CsvLog
from earshot.sources.history import History
from earshot.sources.quarantine import Quarantine
from tests.builders import (
    make_timestamp,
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

DAY = date(2024, 8, 22)
MONDAY = date(2024, 8, 19)


def test_canonical_table_is_overwritten_and_accounts_for_every_row(
    spark, paths, with_stops
):
    times = ["2024-08-22T10:00:00.1Z", "2024-08-22T10:00:00.100Z", None, None]
    history_df = make_history(*((1, "Rain", None, time) for time in times))
    with_stops(
        lambda: upkeep.write_canonical(history_df, paths.target, paths.quarantine)
    )
    canonical_df = upkeep.write_canonical(history_df, paths.target, paths.quarantine)
    assert collect_rows(canonical_df, "played_at", "copies") == [(times[1], 2)]
    assert Quarantine(spark, paths.quarantine).read().count() == 2
    assert any(Path(paths.target).glob("*/play_date=2024-08-22/*.parquet"))


def test_history_compaction_preserves_rows_and_high_water_marks(
    spark, paths, with_stops
):
    history = History(spark, paths.target)
    for time_str in ("11:00", "11:00", "never"):
        history.append(make_history((1, "Rain", None, time_str)))
    rows = collect_rows(history.read())
    high_water_marks = collect_rows(history.marks())
    with_stops(lambda: upkeep.compact_history(spark, paths.target))
    assert len(history.current()) == 1
    assert (collect_rows(history.read()), collect_rows(history.marks())) == (
        rows,
        high_water_marks,
    )


def test_archive_compaction_preserves_data_on_failure_and_is_idempotent(
    spark, paths, monkeypatch
):
    distinct_rows = [
        (1, song, "Ash", make_timestamp("10:00")) for song in ("Rain", "rain")
    ]
    distinct_rows.append((1, None, None, None))
    archive = Archive(spark, "spark_catalog.default.compacted_archive")
    archive.create(make_df(schemas.PLAY_ARCHIVE, distinct_rows * 2), paths.target)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Archive, "_move", lambda *_: 1 / 0)
        upkeep.compact_archive(spark, archive.name, f"{paths.other}-stopped")
    assert archive.read().count() == 6
    assert upkeep.compact_archive(spark, archive.name, f"{paths.other}'s first") == 3
    assert upkeep.compact_archive(spark, archive.name, f"{paths.other}-second") == 0
    assert collect_rows(archive.read().drop("play_week")) == distinct_rows
    archive.append(
        make_df(
            schemas.PLAY_ARCHIVE,
            [distinct_rows[0], (2, "", "", make_timestamp("2024-09-02T00:00Z"))],
        )
    )
    assert collect_values(archive.read(), "play_week") == [
        *[MONDAY] * 3,
        date(2024, 9, 2),
        None,
    ]


def test_consolidation_records_source_of_each_quarantined_row(spark, paths):
    consolidated_df = upkeep.consolidate(
        make_history((1, "", "Ash", "10:00"), (1, "Rain", "Ash", "never")),
        make_df(schemas.PLAY_ARCHIVE, [(1, "Rain", "Ash", None)]),
        make_df(schemas.PLAY_LOG, [(1, 1, f"0,,Ash,{text('10:00')}"), (1, 1, "")]),
        paths.target,
        paths.quarantine,
    )
    assert collect_rows(consolidated_df) == [
        (1, None, "Ash", make_timestamp("10:00"), DAY, MONDAY, True, False, True)
    ]
    quarantined_df = Quarantine(spark, paths.quarantine).read()
    assert collect_values(quarantined_df, "source") == ["archive", "history", "log"]


def test_merge_inserts_missing_plays_and_corrects_names_idempotently(
    spark, paths, with_stops
):
    history_df = make_history((1, "Rian", "Ash", "10:00"), (1, "Home", "Ash", "11:00"))
    upkeep.start_keyed_plays(history_df, paths.target, paths.quarantine)
    refetched_df = pages(
        make_page(1, 2, item("11:00", None), item("10:00", "Rain", None), "never"),
        make_page(1, 1, item("10:00", "Outdated"), item("09:00", "Fog")),
    )

    def merge():
        return upkeep.merge_refetched(refetched_df, paths.target, paths.quarantine)

    first_run_df = with_stops(merge)
    second_run_df = merge()
    assert collect_rows(first_run_df, *schemas.TRACK_KEY, "action") == [
        ("Fog", "Ash", "inserted"),
        ("Home", "Ash", "kept"),
        ("Rain", "Ash", "updated"),
    ]
    assert collect_rows(second_run_df) == [
        (*row[:-1], "kept") for row in collect_rows(first_run_df)
    ]
    assert collect_values(Quarantine(spark, paths.quarantine).read(), "source") == [
        "refetched"
    ]


def test_daily_counts_merge_late_and_overlapping_pages_exactly_once(
    spark, paths, with_stops
):
    history_df = make_history((1, "Rain", "Ash", "10:00"), (2, "Rain", None, "10:00"))
    upkeep.start_daily_counts(history_df, paths.target)

    def merge(*items):
        return collect_rows(
            upkeep.merge_daily_counts(
                pages(make_page(1, 1, *items)), history_df, paths.target
            )
        )

    unchanged_row = (2, DAY, None, 1, 0)
    assert with_stops(lambda: merge("11:00", "10:00")) == [
        (1, DAY, "Ash", 2, 1),
        unchanged_row,
    ]
    for _ in range(2):
        counts = merge("08:00", item("07:00", "Fog", None))
        assert counts == [(1, DAY, "Ash", 3, 2), (1, DAY, None, 1, 1), unchanged_row]


def test_repaired_log_ends_with_latest_play_and_supports_incremental_loads(
    spark, paths, with_stops
):
    early, late = text("10:00"), text("12:00")
    lines = [
        f'0,"Rain",Ash,{late}',
        f'1,"a,""b""",,{early}',
        f"2,Rain,Ash,{late[:19]}Z",
        '9,"cut',
    ]
    raw_rows = [(1, 7, line) for line in [*lines, f"3,,,{early}"]]
    loads.import_log(make_df(schemas.PLAY_LOG, raw_rows), paths.target)
    assert collect_values(CsvLog(spark, paths.target).tails(), "mark") == [
        make_timestamp("10:00")
    ]

    def repair():
        return collect_values(
            upkeep.repair_log(spark, paths.target, paths.quarantine), "csv_line"
        )

    expected = [f'0,"a,""b""",,{early}', f"1,,,{early}", f"2,Rain,Ash,{late}"]
    assert with_stops(repair) == repair() == expected
    assert collect_rows(
        Quarantine(spark, paths.quarantine).read(), "batch_id", "record"
    ) == [raw_rows[3][1:]]
    loaded_df = loads.load_log(
        pages(make_page(1, 1, "13:00", "11:00")), paths.target, paths.quarantine
    )
    assert collect_rows(loaded_df, "batch_id", "play_time") == [
        (1, make_timestamp("13:00"))
    ]


def test_track_attributes_keep_latest_values_regardless_of_run_order(
    spark, paths, with_stops
):
    def update(time_str, song="Rain", **attributes):
        payload = make_payload({"track": item(None, song)["track"] | attributes})
        responses_df = make_df(
            schemas.FEED_PAYLOADS, [(1, 1, make_timestamp(time_str), payload)]
        )
        return collect_rows(upkeep.update_tracks(responses_df, paths.target))

    with_stops(lambda: update("11:00", duration_ms=200, explicit=True))
    update("12:00", duration_ms=0, album={"name": None})
    update("10:00", duration_ms=900, album={"name": "Dusk"})
    update("11:00", duration_ms=150, explicit=False)
    assert update("09:00", "Fog") == [
        (
            "Fog",
            "Ash",
            None,
            None,
            None,
            make_timestamp("09:00"),
            make_timestamp("09:00"),
        ),
        (
            "Rain",
            "Ash",
            200,
            "Dusk",
            True,
            make_timestamp("10:00"),
            make_timestamp("12:00"),
        ),
    ]
