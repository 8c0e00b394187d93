"""Tests for cluster-scale behaviour: scan pruning, skew handling and shared scratch space."""

import re
from contextlib import contextmanager
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from earshot import session
from earshot.jobs import reports
from earshot.models.embeddings import track_embeddings
from earshot.operators import feed, marks
from earshot.operators.ordered import (
    SLICE_COLUMN,
    slice_by_quantile,
    slice_by_time,
    with_previous_play,
)
from earshot.operators.plays import (
    filter_from_batch_start,
    number_plays,
    with_play_time,
)
from earshot.operators.sessions import SESSION_GAP
from earshot.plans import listeners, music
from earshot.plans import reports as report_plans
from earshot.schemas import PLAY_ARCHIVE, TRACK_KEY
from earshot.sources.archive import Archive
from earshot.sources.history import History
from earshot.streaming import runner
from tests.builders import make_timestamp, make_df, make_history

ROW_COUNT = 120_000


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(f"spark.sql.{name}")


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    """Simulate cluster scale: lower AQE size thresholds, disable auto-broadcast and coalescing."""
    sql_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "32k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "maxMetadataStringLength": "1000",
    }
    with settings(spark, sql_conf):
        yield


@pytest.fixture
def lopsided(spark):
    """Return skewed plays in which one listener accounts for 90% of the rows."""
    row_id = F.col("id")
    plays_df = spark.range(ROW_COUNT, numPartitions=8).select(
        F.when(row_id % 10 == 0, row_id % 1000).otherwise(-1).alias("listener_id"),
        *(F.lit("Rain").alias(name) for name in TRACK_KEY),
        F.timestamp_seconds(row_id * 60).alias("play_time"),
        (row_id * row_id).alias("page_seq"),
    )
    return session.materialize_to_parquet(plays_df)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_watermark_join_splits_skewed_key(lopsided):
    assert (
        max_partition_fraction(
            marks.with_watermark(lopsided, marks.get_latest_watermarks(lopsided))
        )
        < 0.25
    )


def test_watermark_join_splits_skewed_key_in_micro_batch(spark, lopsided, paths):
    max_fractions = []

    def record_skew(batch_df, _label):
        max_fractions.append(
            max_partition_fraction(
                marks.with_watermark(batch_df, marks.get_latest_watermarks(lopsided))
            )
        )

    lopsided.write.parquet(paths.source)
    stream_df = spark.readStream.schema(lopsided.schema).parquet(paths.source)
    runner.start(
        stream_df, record_skew, paths.checkpoint, drain=True
    ).awaitTermination()
    assert len(max_fractions) == 1 and max_fractions[0] < 0.25


def test_plain_join_does_not_split_skewed_key(lopsided):
    assert (
        max_partition_fraction(
            lopsided.join(marks.get_latest_watermarks(lopsided), "listener_id", "left")
        )
        > 0.9
    )


def test_window_operations_split_skewed_key(lopsided):
    sliced_df = slice_by_quantile(lopsided, "page_seq")
    assert (
        max_partition_fraction(
            feed.PRECEDING_PAGES_WINDOW.max_before(
                sliced_df, F.col("play_time"), "mark"
            )
        )
        < 0.3
    )
    assert max_partition_fraction(number_plays(lopsided, "place")) < 0.2
    assert (
        max_partition_fraction(with_previous_play(lopsided, TRACK_KEY, SESSION_GAP))
        < 0.2
    )


def test_skewed_key_is_split_when_plays_fall_within_one_hour(lopsided):
    compressed_time = F.timestamp_micros(F.unix_seconds("play_time") * 400)
    burst_df = lopsided.withColumn("play_time", compressed_time)
    assert max_partition_fraction(number_plays(burst_df, "place")) < 0.3
    assert (
        max_partition_fraction(with_previous_play(burst_df, TRACK_KEY, SESSION_GAP))
        < 0.3
    )


def test_only_skewed_keys_are_sliced(lopsided):
    sliced_df = slice_by_time(lopsided, "play_time")
    slice_counts = dict(
        sliced_df.groupBy("listener_id").agg(F.count_distinct(SLICE_COLUMN)).collect()
    )
    assert slice_counts.pop(-1) > 50
    assert set(slice_counts.values()) == {1}


def test_previous_play_matches_window_lag_for_sliced_and_unsliced_keys(lopsided):
    truncated_time = F.timestamp_seconds(
        F.floor(F.unix_seconds("play_time") / 180) * 180
    )
    plays_df = lopsided.withColumns(
        {"play_time": truncated_time, "song_name": F.hex("page_seq")}
    )
    window = Window.partitionBy("listener_id").orderBy("play_time", *TRACK_KEY)
    plays_df = session.materialize_to_parquet(
        plays_df.withColumn("expected", F.lag(F.struct(*TRACK_KEY)).over(window))
    )
    result_df = with_previous_play(plays_df, TRACK_KEY, 100 * SESSION_GAP)
    assert (
        result_df.filter(F.col("previous").eqNullSafe(F.col("expected"))).count()
        == ROW_COUNT
    )


def test_embedding_iterations_do_not_shuffle_edges_or_track_name_pairs(
    lopsided, shuffles
):
    plays_df = lopsided.withColumn("song_name", (F.col("page_seq") % 7).cast("string"))
    assert track_embeddings(plays_df, date(1970, 1, 8), size=4, steps=2).count() == 4
    iteration_shuffles = [
        shuffle for shuffle in shuffles if "embedding" in shuffle.plan
    ]
    assert iteration_shuffles and not any(
        {"previous", "next"} <= shuffle.columns for shuffle in shuffles
    )
    assert not any(
        {"src", "dst"} <= shuffle.columns
        for shuffle in shuffles[shuffles.index(iteration_shuffles[0]) :]
    )


def test_archive_load_and_chart_prune_old_partitions(spark, paths):
    archive = Archive(spark, "spark_catalog.default.weekly_archive")
    archive.create(
        make_df(PLAY_ARCHIVE, [(1, "Rain", "Ash", make_timestamp("10:00"))]),
        paths.target,
    )
    batch_df = make_history((1, "Rain", "Ash", "2024-08-15T09:00:00Z"))
    for df in (
        filter_from_batch_start(with_play_time(archive.read()), batch_df),
        reports.archive_chart(spark, archive.name, "songs", date(2024, 8, 22)),
    ):
        assert re.search(
            r"PartitionFilters: \[[^\]]*play_week#\d+ > 2024-08-08",
            get_physical_plan(df),
        )
        assert df.count() == 1


def test_weekly_chart_pushes_down_filter_and_limits_before_shuffle(spark, sample):
    plan = get_physical_plan(report_plans.weekly_top_songs(spark, sample))
    assert "GreaterThanOrEqual(played_at,2024-01-22)" in plan
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)
    assert plan.count("RLIKE") == 1 and "Python" not in plan


def test_archive_chart_pushes_down_filter(spark, sample):
    plan = get_physical_plan(report_plans.archive_top_songs(spark, sample))
    assert "GreaterThanOrEqual(played_at," in plan


def test_weekly_chart_prunes_old_history_partitions(spark, paths):
    history = History(spark, paths.target)
    history.append(make_history((1, "Rain", "Ash", "10:00")))
    plan = get_physical_plan(
        reports.weekly_chart(history.read(), "songs", date(2024, 8, 22))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*play_week#\d+ > 2024-08-08", plan)
    assert "GreaterThanOrEqual(play_date,2024-08-15)" in plan
    assert "RLIKE" not in plan


@pytest.mark.parametrize(
    "plan",
    [
        listeners.artist_top_fans,
        music.credited_artists_chart,
        music.track_transitions,
        report_plans.week_plays_recent_first,
    ],
)
def test_reused_input_is_scanned_once(spark, sample, plan):
    result_df = plan(spark, sample)
    result_df.collect()
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_session_boundary_scan_prunes_name_columns(spark, sample):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)",
        get_physical_plan(listeners.listening_sessions(spark, sample)),
    )
    assert sorted("song_name" in schema for schema in read_schemas) == [False, True]


def test_active_listeners_scan_prunes_name_columns(spark, sample):
    plan = get_physical_plan(listeners.active_listeners(spark, sample))
    assert "ReadSchema: struct<listener_id:bigint,played_at:string>" in plan
    assert "SinglePartition" not in plan


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert session.scratch_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
