"""Tests that erasure and expiry delete exactly the targeted rows, despite crashes and reruns."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.jobs import loads, reports, retention, upkeep
from earshot.plans import upkeep as upkeep_plans
from earshot.sources.csv_log import CsvLog
from earshot.sources.history import History
from earshot.sources.tables import Table, unused_folders
from tests.awkward import SHARED_ACCOUNT
from tests.builders import (
    make_timestamp,
    make_df,
    make_history,
    make_page,
    pages,
    collect_rows,
    collect_values,
)


@pytest.fixture
def requests(spark):
    return make_df(
        schemas.ERASURE_REQUESTS, [(1, 2, None), (2, 2, None), (3, None, None)]
    )


def read_stored_listener_ids(root, excluded_dirs=()):
    files = [
        path
        for path in Path(root).rglob("part-*.parquet")
        if not str(path).startswith(tuple(excluded_dirs))
    ]
    return {
        listener_id
        for path in files
        for listener_id in pq.ParquetFile(path).read()["listener_id"].to_pylist()
    }


def test_erasure_covers_all_table_types_and_sidecar_tables(
    spark, tmp_path, requests, with_stops
):
    history_path, quarantine_path, log_path, charts_path, counts_path = table_paths = [
        str(tmp_path / name) for name in "abcde"
    ]
    pages_df = pages(
        make_page(1, 1, "11:00", "never"), make_page(2, 1, "11:00", "10:00", "never")
    )
    history_df = loads.load_history(pages_df, history_path, quarantine_path)
    loads.load_log(pages_df, log_path, quarantine_path)
    assert (
        History(spark, history_path).marks().count()
        == CsvLog(spark, log_path).tails().count()
        == 2
    )
    reports.rebuild_weekly_charts(history_df, charts_path)
    upkeep.merge_daily_counts(pages_df, make_history(), counts_path)

    with_stops(lambda: retention.forget_listeners(requests, table_paths[:1]))
    audit_df = retention.forget_listeners(requests, table_paths)
    erased_counts = collect_rows(
        audit_df.filter("forgotten"), "store", "rows_before", "rows_after"
    )
    table_names = ["a", "a/_marks", "b", "c", "c/_tails", "d", "e", "e/_polled"]
    counts_before = [0, 0, 2, 2, 1, 2, 1, 2]
    assert erased_counts == [
        (f"{tmp_path}/{name}", count, 0)
        for name, count in zip(table_names, counts_before, strict=True)
    ]
    assert audit_df.filter("NOT forgotten AND rows_after = rows_before").count() == len(
        table_names
    )
    unused_dirs = [
        directory
        for table_path in table_paths
        for directory in unused_folders(spark, table_path)
    ]
    assert read_stored_listener_ids(tmp_path, unused_dirs) == {1}
    assert collect_values(History(spark, history_path).marks(), "listener_id") == [1]
    assert collect_values(CsvLog(spark, log_path).records(), "listener_id") == [1]


def test_erased_rows_are_purged_from_copied_table_files(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "earshot.plans.rehearsal.scratch_folder", lambda _: str(tmp_path)
    )
    upkeep_plans.forget_listener(spark, awkward)
    assert read_stored_listener_ids(tmp_path) & {SHARED_ACCOUNT, 5, 7} == {7}


def test_erasure_raises_on_non_table_path_or_remaining_rows(
    spark, paths, requests, monkeypatch
):
    with pytest.raises(ValueError, match="not a table"):
        retention.forget_listeners(requests, [paths.target])
    loads.import_history(make_history((2, "Rain", "Ash", "10:00")), paths.target)
    monkeypatch.setattr(Table, "rewrite", lambda table, df: None)
    with pytest.raises(RuntimeError, match="still has rows"):
        retention.forget_listeners(requests, [paths.target])


def test_expired_plays_are_counted_once_with_loads_between_retries(
    spark, paths, with_stops
):
    before_cutoff = "2024-08-19T23:59:59.999999Z"
    at_cutoff = "2024-08-20T00:00:00Z"
    play_times = {
        1: [before_cutoff, before_cutoff, at_cutoff, "never"],
        2: ["2024-07-31T10:00:00Z", before_cutoff],
    }
    history = History(spark, paths.target)
    history.append(
        make_history(
            *(
                (listener_id, None, "Ash", played_at)
                for listener_id in play_times
                for played_at in play_times[listener_id]
            )
        )
    )
    watermarks = collect_rows(history.marks())

    def load_and_expire():
        history.append(make_history((1, None, "Ash", at_cutoff)))
        as_of = date(2024, 8, 22)
        return collect_rows(
            retention.expire_history(spark, paths.target, paths.other, as_of, days=2)
        )

    expected = [
        (1, date(2024, 8, 1), None, "Ash", 1, 1),
        (2, date(2024, 7, 1), None, "Ash", 1, 0),
        (2, date(2024, 8, 1), None, "Ash", 0, 1),
    ]
    assert with_stops(load_and_expire) == load_and_expire() == expected
    assert set(collect_values(history.read(), "played_at")) == {
        before_cutoff,
        at_cutoff,
        "never",
    }
    assert collect_rows(history.marks()) == watermarks


def test_large_import_skips_shuffle_and_sparse_import_is_repartitioned(
    spark, paths, shuffles
):
    plays_df = spark.range(60_000, numPartitions=2).select(
        F.col("id").alias("listener_id"),
        *(F.lit("Rain").alias(name) for name in (*schemas.TRACK_KEY, "played_at")),
        F.timestamp_seconds(F.col("id") % 2 * 7 * 86_400).alias("play_time"),
    )
    loads.import_history(plays_df, paths.target)
    assert not shuffles and History(spark, paths.target).read().count() == 60_000
    loads.import_history(plays_df.filter("listener_id % 999 = 0"), paths.other)
    assert len(list(Path(paths.other).rglob("part-*.parquet"))) == 2


def test_expiry_shuffles_only_old_history_rows(spark, paths, shuffles):
    history = History(spark, paths.target)
    before_cutoff = "2024-07-31T10:00:00Z"
    history.append(
        make_history(
            *(
                (1, "Rain", "Ash", played_at)
                for played_at in (before_cutoff, "10:00", "never")
            )
        )
    )
    shuffles.clear()
    retention.expire_history(
        spark, paths.target, paths.other, date(2024, 8, 22), days=2
    )
    full_row_shuffle_plans = [
        shuffle.plan for shuffle in shuffles if "played_at" in shuffle.columns
    ]
    assert len(full_row_shuffle_plans) == 1 and "Union" not in full_row_shuffle_plans[0]
    assert history.read().count() == 2


def test_expiry_counts_late_plays_arriving_between_retries(spark, paths, with_stops):
    history = History(spark, paths.target)
    late_appends = []
    history.append(make_history((1, "Rain", "Ash", "10:00")))

    def load_and_expire():
        played_at = f"2024-07-{30 - len(late_appends)}T10:00:00Z"
        late_appends.append(history.append(make_history((1, "Rain", "Ash", played_at))))
        return retention.expire_history(
            spark, paths.target, paths.other, date(2024, 8, 22), 2
        )

    result_df = with_stops(load_and_expire)
    assert collect_rows(result_df, "expired_plays", "kept_plays") == [
        (0, 1),
        (len(late_appends), 0),
    ]


def test_erasure_plan_deduplicates_plays_only_once(
    spark, awkward, tmp_path, monkeypatch, shuffles
):
    monkeypatch.setattr(
        "earshot.plans.rehearsal.scratch_folder", lambda _: str(tmp_path)
    )
    upkeep_plans.forget_listener(spark, awkward)
    assert sum(shuffle.columns == set(schemas.PLAY_KEY) for shuffle in shuffles) == 1
    assert {path.suffixes[-2] for path in tmp_path.rglob("part-*.parquet")} == {".zstd"}
