"""Test that table commits are atomic and data files are immutable."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from earshot.sources.history import History
from earshot.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    MergeOnReadTable,
    Table,
    unused_folders,
)
from tests.builders import make_timestamp, make_df, make_history, collect_rows

PAIRS_SCHEMA = "key string, rank int"


def pairs(*rows):
    return make_df(PAIRS_SCHEMA, rows)


def test_missing_table_reads_as_empty(spark, paths):
    df = Table(spark, paths.target, PAIRS_SCHEMA).read()
    assert df.columns == ["key", "rank"] and df.isEmpty()


def test_append_rejects_directory_with_unrelated_files(spark, paths):
    pairs(("a", 1)).write.parquet(paths.target)
    with pytest.raises(ValueError, match="other files"):
        Table(spark, paths.target, PAIRS_SCHEMA).append(pairs(("b", 2)))


def test_failed_write_is_not_visible_to_readers(spark, paths):
    table = Table(spark, paths.target, PAIRS_SCHEMA)
    table.append(pairs(("a", 1)))
    failing_col = (
        F.when(F.col("id") == 7, F.raise_error("no")).otherwise(0).alias("rank")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(spark.range(8).select(F.lit("b").alias("key"), failing_col))
    table.append(pairs(("c", 3)))
    assert collect_rows(table.read()) == [("a", 1), ("c", 3)]


def test_labelled_write_is_idempotent(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/odd name-100%", PAIRS_SCHEMA)
    first_commit = table.append(pairs(("a", 1)), "batch-1")
    assert table.append(pairs(("b", 2)), "batch-1") == first_commit
    assert collect_rows(table.read()) == [("a", 1)]


def test_reader_keeps_snapshot_after_replace(spark, paths):
    table = Table(spark, paths.target, PAIRS_SCHEMA)
    table.append(pairs(("a", 1)))
    original_files = set(Path(paths.target).rglob("*"))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("rank", F.col("rank") + 1))
    assert (collect_rows(snapshot_df), collect_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert original_files < set(Path(paths.target).rglob("*"))


def test_replace_dates_overwrites_only_affected_partitions(spark, paths):
    schema = "day date, value int"
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    table = DatePartitionedTable(spark, paths.target, schema, "day")
    table.replace_dates(make_df(schema, [(day, 1) for day in days]))
    table.replace_dates(make_df(schema, [(days[1], 2)]), dates=[days[2]])
    assert collect_rows(table.read()) == [(days[0], 1), (days[1], 2)]


def test_upsert_inserts_updates_and_deletes_rows(spark, paths):
    table = KeyedTable(spark, paths.target, f"{PAIRS_SCHEMA}, day date", ["key"], "day")

    def make_dated_pairs(*rows):
        return pairs(*rows).withColumn("day", F.lit(date(2024, 1, 1)))

    table.rewrite(make_dated_pairs(("a", 1), ("b", 1), (None, 1)))
    table.upsert(make_dated_pairs(("b", 2), ("c", 2), (None, 2)), "first")
    table.upsert(
        make_dated_pairs(("a", 0), ("c", 3)).withColumn("removed", F.col("key") == "a"),
        "second",
    )
    table.upsert(make_dated_pairs(("b", 2), ("c", 2), (None, 2)), "first")
    assert collect_rows(table.read(), "key", "rank") == [("b", 2), ("c", 3), (None, 2)]


def test_updates_are_compacted_only_when_they_outnumber_base_rows(spark, paths):
    def get_max_rank_per_key(df):
        return df.groupBy("key").agg(F.max("rank").alias("rank"))

    table = MergeOnReadTable(spark, paths.target, PAIRS_SCHEMA, get_max_rank_per_key)
    commit_counts = []
    table.update(pairs(("a", 0), ("b", 0)))
    for rank in (1, 3, 2):
        table.update(pairs(("a", rank)))
        commit_counts.append(len(table.current()))
    assert commit_counts == [2, 3, 1] and collect_rows(table.read()) == [
        ("a", 3),
        ("b", 0),
    ]


def test_repeated_upserts_do_not_rewrite_other_partitions(spark, paths):
    schema = f"{PAIRS_SCHEMA}, day date"
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    table = KeyedTable(spark, paths.target, schema, ["key"], "day")
    table.rewrite(make_df(schema, [("a", 0, days[0]), ("b", 0, days[1])]))
    for rank in range(1, 35):
        table.upsert(make_df(schema, [("b", rank, days[1])]))
    assert collect_rows(table.read()) == [("a", 0, days[0]), ("b", 34, days[1])]
    assert len(list(Path(paths.target).glob("*/day=2024-01-01"))) == 1
    assert unused_folders(spark, paths.target)[0].endswith(
        "00000001-dates-/day=2024-01-02"
    )


def test_compaction_skips_already_compacted_rows(spark, paths):
    table = Table(spark, paths.target, PAIRS_SCHEMA)
    for key in "ab":
        for rank in (1, 2):
            table.append(pairs((key, rank)))
        table.fold()
    rows_per_commit = [collect_rows(table.read([commit])) for commit in table.current()]
    assert rows_per_commit == [[("a", 1), ("a", 2)], [("b", 1), ("b", 2)]]


def test_unused_folders_lists_only_superseded_and_abandoned_commits(spark, paths):
    table = Table(spark, paths.target, PAIRS_SCHEMA)
    superseded_commit = table.append(pairs(("a", 1)), "batch-1")
    table.append(pairs(("b", 1)), "batch-2")
    Path(paths.target, "commit=00000003-append-").mkdir()
    table.replace(table.read())
    Path(paths.target, "commit=00000005-append-running").mkdir()
    nested_table = DatePartitionedTable(
        spark, f"{paths.target}/_side", "day date, value int", "day"
    )
    for day in (1, 2, 2):
        nested_table.replace_dates(
            make_df(nested_table.schema, [(date(2024, 1, day), 1)])
        )
    unused_paths = unused_folders(spark, paths.target)
    assert [path.removeprefix(f"{paths.target}/") for path in unused_paths] == [
        superseded_commit.folder,
        "commit=00000003-append-",
        "_side/commit=00000002-dates-",
    ]


def test_high_water_marks_update_incrementally(spark, paths, monkeypatch):
    history = History(spark, paths.target)
    history.append(
        make_history(
            (1, "a", "b", "10:00"), (2, "a", "b", "10:00"), (3, "a", "b", "never")
        )
    )
    history.marks()
    latest_commit = history.append(
        make_history((1, "a", "b", "11:00"), (2, "a", "b", "09:00"))
    )
    scanned_commits, original_read = [], history.read
    monkeypatch.setattr(
        history,
        "read",
        lambda commits: scanned_commits.extend(commits) or original_read(commits),
    )
    assert collect_rows(history.marks()) == [
        (1, make_timestamp("11:00")),
        (2, make_timestamp("10:00")),
        (3, None),
    ]
    assert scanned_commits == [latest_commit]
    assert spark.read.parquet(paths.target).count() == 5
