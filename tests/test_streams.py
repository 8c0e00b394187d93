"""Test streaming jobs per micro-batch: intermediate results and recovery after restarts."""

import re
import time
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.jobs.loads import import_history
from earshot.sources import landing
from earshot.sources.history import History, DistinctPlaysTable
from earshot.sources.quarantine import Quarantine
from earshot.sources.tables import Table
from earshot.streaming import counts, loads, notices, sessions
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
)


@pytest.fixture
def deliver(paths, with_stops):
    """Land rows and run a job from its checkpoint until drained, optionally injecting failures."""

    def run(job, df, source_format=landing.PAGES, inject_failures=False):
        def drain():
            job_paths = {"source": paths.source, "target": paths.target}
            job(**job_paths, checkpoint=paths.checkpoint, drain=True).awaitTermination()

        source_format.land(df, paths.source)
        return with_stops(drain) if inject_failures else drain()

    return run


def test_stream_all_plays_writes_each_input_row_exactly_once(spark, paths, deliver):
    job = partial(loads.stream_all_plays, spark, quarantine=paths.quarantine)
    deliver(job, pages(make_page(1, 1, "12:00", "12:00", "10:00")))
    deliver(
        job,
        pages(make_page(1, 2, "13:00", "12:00", "never", "01:00")),
        inject_failures=True,
    )
    stored_times = collect_times(History(spark, paths.target).read())
    assert stored_times == ["01:00", "10:00", "12:00", "12:00", "12:00", "13:00"]
    assert Quarantine(spark, paths.quarantine).read().count() == 1


def test_scheduled_stream_loads_immediately_and_stays_active(spark, paths):
    landing.PAGES.land(pages(make_page(1, 1, "12:00")), paths.source)
    query = loads.stream_all_plays(
        spark, paths.source, paths.target, paths.quarantine, paths.checkpoint
    )
    try:
        deadline = time.monotonic() + 120
        while query.isActive and not query.lastProgress and time.monotonic() < deadline:
            time.sleep(0.1)
        assert query.isActive and collect_times(
            History(spark, paths.target).read()
        ) == ["12:00"]
    finally:
        query.stop()


def test_high_water_marks_initialize_from_history_and_persist_while_idle(
    spark, paths, deliver
):
    import_history(make_history((2, "Old", "Ash", "05:00")), paths.target)
    job = partial(loads.stream_new_plays, spark, quarantine=paths.quarantine)
    first_page = make_page(1, 1, "12:00", "12:00", "10:00")
    deliver(job, pages(first_page))
    next_batch_df = pages(
        first_page,
        make_page(1, 2, "13:00", "12:00", "11:00"),
        make_page(2, 1, "06:00", "04:00"),
    )
    deliver(job, next_batch_df, inject_failures=True)
    stored_times = collect_times(History(spark, paths.target).read())
    assert stored_times == ["05:00", "06:00", "10:00", "12:00", "12:00", "13:00"]


def test_plays_are_deduplicated_across_checkpoints(spark, paths, deliver):
    job = partial(loads.stream_each_play_once, spark)
    deliver(
        job, pages(make_page(1, 2, "12:00", item("11:00", None))), inject_failures=True
    )
    paths.checkpoint = paths.other
    duplicates = ["2024-08-23T02:00:00+14", item("11:00", None)]
    deliver(job, pages(make_page(1, 1, *duplicates, "2020-01-01T03:00:00Z")))
    assert collect_times(DistinctPlaysTable(spark, paths.target).read()) == [
        "03:00",
        "11:00",
        "12:00",
    ]


def test_live_chart_removes_outranked_entries(spark, paths, deliver):
    job = partial(counts.stream_charts, spark, as_of=date(2024, 8, 22), length=1)
    table = counts.live_charts_table(spark, paths.target)
    columns = ("chart", "rank", "name", "total")
    deliver(job, pages(make_page(1, 1, item("11:00", "Fog"), "10:00")))
    assert collect_rows(table.read(), *columns) == [
        ("artists", 1, "Ash", 2),
        ("songs", 1, "Fog", 1),
    ]
    deliver(
        job, pages(make_page(1, 2, "12:00", item("11:00", "Fog"))), inject_failures=True
    )
    assert collect_rows(table.read(), *columns) == [
        ("artists", 1, "Ash", 3),
        ("songs", 1, "Rain", 2),
    ]


def test_window_accepts_plays_up_to_one_day_late(spark, paths, deliver):
    job = partial(counts.stream_windows, spark)
    next_day = "2024-08-23T11:59:00Z"
    deliver(
        job,
        pages(make_page(1, 1, "10:00"), make_page(3, 1, next_day, fetched=next_day)),
    )
    late_df = pages(
        *(
            make_page(listener_id, 2, "11:59", "11:58", fetched=next_day)
            for listener_id in (1, 2, 2)
        )
    )
    deliver(job, late_df, inject_failures=True)
    assert collect_rows(
        counts.artist_windows_table(spark, paths.target).read().drop("day")
    ) == [
        (make_timestamp("09:00"), "Ash", 3, 2),
        (make_timestamp("2024-08-23T09:00:00Z"), "Ash", 1, 1),
    ]


def test_counts_do_not_depend_on_batch_size(spark, paths):
    polls = [
        make_page(listener_id, seq, f"1{seq}:00", "10:00")
        for listener_id, seq in [(1, 2), (2, 1), (1, 1)]
    ]
    for poll in polls:
        landing.PAGES.land(pages(poll, poll).coalesce(1), paths.source)

    def run_streams(name, **options):
        root = f"{paths.target}/{name}"
        job_paths = {
            job: [paths.source, f"{root}/{job}", f"{root}/{job}-state"] for job in "ab"
        }
        as_of = date(2024, 8, 22)
        counts.stream_charts(
            spark, *job_paths["a"], as_of, drain=True, **options
        ).awaitTermination()
        counts.stream_windows(
            spark, *job_paths["b"], drain=True, **options
        ).awaitTermination()
        charts = counts.live_charts_table(spark, job_paths["a"][1])
        windows = counts.artist_windows_table(spark, job_paths["b"][1])
        return (
            len(windows.commits()),
            collect_rows(charts.read()),
            collect_rows(windows.read()),
        )

    single_batch = run_streams("whole")
    multi_batch = run_streams("cut", batch_bytes=1)
    assert (single_batch[0], multi_batch[0]) == (1, 3) and single_batch[
        1:
    ] == multi_batch[1:]


def test_late_play_merges_two_sessions(spark, paths, deliver):
    def make_plays(*times):
        return make_df(
            schemas.PLAY_ARCHIVE,
            [(1, None, "Ash", make_timestamp(time_str)) for time_str in times],
        )

    job = partial(sessions.stream_listening_sessions, spark)
    table = sessions.sessions_table(spark, paths.target)
    deliver(
        job,
        make_plays("02:00", "10:00", "11:00", "15:00", "20:00"),
        landing.ARCHIVED_PLAYS,
    )
    assert table.read().count() == 5
    deliver(
        job,
        make_plays("10:00", "10:30", "14:40"),
        landing.ARCHIVED_PLAYS,
        inject_failures=True,
    )
    assert collect_rows(table.read(), "first_play", "last_play", "plays") == [
        (make_timestamp("02:00"), make_timestamp("02:00"), 1),
        (make_timestamp("10:00"), make_timestamp("11:00"), 3),
        (make_timestamp("14:40"), make_timestamp("15:00"), 2),
        (make_timestamp("20:00"), make_timestamp("20:00"), 1),
    ]


def test_first_listen_is_emitted_once(spark, paths, deliver):
    job = partial(notices.stream_new_artists, make_history((1, "Rain", "Ash", "never")))
    deliver(job, pages(make_page(1, 1, "12:00", item("11:00", "Fog", "Birch"))))
    second_page = make_page(
        1, 2, item("13:00", None, "Cedar"), item("09:00", "Dew", "Birch")
    )
    deliver(job, pages(second_page), inject_failures=True)
    assert collect_rows(notices.first_listens_table(spark, paths.target).read()) == [
        (1, "Birch", 1, make_timestamp("11:00"), "Fog"),
        (1, "Cedar", 2, make_timestamp("13:00"), None),
    ]


def test_small_batch_is_broadcast_without_shuffling_stored_rows(
    spark, deliver, monkeypatch
):
    plans, original_append = [], Table.append

    def capture_plan_and_append(table, df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_append(table, df, label)

    monkeypatch.setattr(Table, "append", capture_plan_and_append)
    artist_col = F.sha2(F.col("id").cast("string"), 256).alias("artist_name")
    known_artists_df = spark.range(300_000).select(
        F.col("id").alias("listener_id"), artist_col
    )
    deliver(
        partial(notices.stream_new_artists, known_artists_df),
        pages(make_page(1, 1, "12:00")),
    )
    join_subplan = re.search(
        r"BroadcastHashJoin .* LeftSemi((?s:.*?))FileScan", plans[-1]
    )
    assert "Exchange" not in join_subplan[1]


def test_alerts_are_opened_updated_closed_and_retracted(spark, paths, deliver):
    def process_polls(*polls, inject_failures=False):
        rows = [
            (0, listener_id, make_timestamp(time_str), make_payload() if ok else "")
            for listener_id, time_str, ok in polls
        ]
        responses_df = make_df(schemas.FEED_PAYLOADS, rows)
        deliver(
            partial(notices.stream_alerts, spark),
            responses_df,
            landing.RESPONSES,
            inject_failures,
        )
        return collect_rows(
            notices.alerts_table(spark, paths.target).read().drop("week")
        )

    assert (
        process_polls(
            *(
                (listener_id, time_str, False)
                for listener_id in (1, 2)
                for time_str in ("00:00", "03:00")
            )
        )
        == []
    )
    assert process_polls(
        (1, "06:00", False), (2, "06:00", False), inject_failures=True
    ) == [
        (1, make_timestamp("00:00"), make_timestamp("06:00"), 3, None),
        (2, make_timestamp("00:00"), make_timestamp("06:00"), 3, None),
    ]
    final_polls = [
        (1, "06:00", False),
        (1, "09:00", False),
        (1, "12:00", True),
        (2, "06:00", True),
    ]
    assert process_polls(*final_polls) == [
        (
            1,
            make_timestamp("00:00"),
            make_timestamp("09:00"),
            4,
            make_timestamp("12:00"),
        )
    ]
