"""Sketch-based approximations for queries that are too expensive to compute exactly on demand."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.times import utc_date
from earshot.operators import charts, feed
from earshot.operators.plays import (
    deduplicate_plays,
    filter_valid_times,
    filter_known_artists,
    with_known_track,
    with_play_date,
)
from earshot.schemas import PLAY_KEY, TRACK_KEY
from earshot.session import checkpoint, get_shuffle_parallelism

REACH_SKETCH_SCHEMA = "artist_name string, play_date date, audience binary"
BLOOM_FILTER_SCHEMA = "blocks bigint, block bigint, word_0 bigint, word_1 bigint, word_2 bigint, word_3 bigint"

# Sketches have 2**13 buckets or entries, for a standard error just over 1%.
_SKETCH_BITS = 13
_WORDS_PER_BLOCK = 4
# 16 bits per key gives a false positive rate of about 1 in 700.
_KEYS_PER_BLOCK = 16


def build_reach_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (at most 8 KB) of listeners per artist and day."""
    return (
        with_play_date(filter_valid_times(filter_known_artists(history)))
        .groupBy("artist_name", "play_date")
        .agg(F.hll_sketch_agg("listener_id", _SKETCH_BITS).alias("audience"))
    )


def estimate_artist_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist and week. A null week holds the all-time estimate."""
    weeks = F.array(F.trunc("play_date", "week"), F.lit(None))
    return (
        daily_sketches.withColumn("week_start", F.explode(weeks))
        .groupBy("artist_name", "week_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("listeners"))
    )


def find_frequent_tracks(history: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find all tracks that account for at least a ``min_support`` fraction of the rows.

    Tracks below half of that threshold are never returned. Each task builds a frequent-items
    sketch whose count error is at most ``min_support / 5`` of the rows. Sketches are merged in
    two stages, so no single task receives a sketch from every other task.
    """
    max_items_tracked = F.lit(math.ceil(20 / min_support))
    num_merge_groups = get_shuffle_parallelism(history.sparkSession)
    sketch_agg = F.call_function(
        "approx_top_k_accumulate", F.to_json(F.array(*TRACK_KEY)), max_items_tracked
    )
    merged_sketch = (
        with_known_track(history)
        .withColumn("merger", F.pmod(F.spark_partition_id(), num_merge_groups))
        .groupBy("merger")
        .agg(sketch_agg.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant: without a key, a task with no sketches would try to combine and fail.
        .groupBy(F.lit(True))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("rows").alias("rows"),
        )
    )
    top_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / min_support))
    )
    key_values = F.from_json("item", "array<string>")
    return (
        merged_sketch.select("rows", F.inline(top_items))
        .filter(F.col("count") >= 0.75 * min_support * F.col("rows"))
        .select(F.get(key_values, 0), F.get(key_values, 1), "count")
        .toDF(*TRACK_KEY, "row_estimate")
    )


def compute_ingest_latency(
    pages: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute daily percentiles of the latency, in seconds, from a play to its first fetch."""
    delay_seconds = (F.unix_micros("fetched_at") - F.unix_micros("play_time")) / 1e6
    estimates = F.percentile_approx(
        delay_seconds, [percentile / 100 for percentile in percentiles]
    )
    return (
        filter_valid_times(feed.flatten_with_play_time(pages))
        .groupBy(*PLAY_KEY)
        .agg(F.min("fetched_at").alias("fetched_at"))
        .groupBy(utc_date("fetched_at").alias("fetch_date"))
        .agg(F.count("*").alias("plays"), estimates.alias("delay_seconds"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "fetch_date", "plays", F.inline(F.arrays_zip("percentile", "delay_seconds"))
        )
        .select("fetch_date", "percentile", "plays", "delay_seconds")
    )


def estimate_audience_overlap(history: DataFrame, top_n: int = 50) -> DataFrame:
    """Estimate audience union and intersection sizes for pairs of the most played artists.

    Each audience is reduced to one theta sketch, so pairs are built from only ``top_n`` small rows.
    """
    valid_plays = filter_valid_times(filter_known_artists(history))
    totals = charts.count_plays(
        deduplicate_plays(valid_plays), "artist_name", charts.POOLED
    )
    top_artists = totals.orderBy(F.desc("total"), "artist_name").take(top_n)
    audiences = checkpoint(
        valid_plays.filter(
            F.col("artist_name").isin([row.artist_name for row in top_artists])
        )
        .groupBy("artist_name")
        .agg(F.theta_sketch_agg("listener_id", _SKETCH_BITS).alias("audience"))
        .withColumn("place", F.row_number().over(Window.orderBy("artist_name")))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", _SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    return (
        audiences.toDF("artist_a", "audience_a", "place")
        .withColumn(
            "place", F.explode(F.sequence(F.col("place") + 1, F.lit(top_n + 1)))
        )
        .join(audiences.toDF("artist_b", "audience_b", "place"), "place")
        .select(
            "artist_a",
            "artist_b",
            union_size.alias("either_listeners"),
            F.least(intersection_size, union_size).alias("shared_listeners"),
        )
    )


def build_bloom_filter(history: DataFrame, expected_keys: int) -> DataFrame:
    """Build a Bloom filter of (listener, play time) keys, stored as a table of 256-bit blocks.

    All bits for a key fall in one block, so the filter is built with an aggregation, probed with
    a join, and never has to fit on one machine.
    """
    num_blocks = max(1, math.ceil(expected_keys / _KEYS_PER_BLOCK))
    word_aggs = [
        F.bit_or(_key_bitmask(i)).alias(f"word_{i}") for i in range(_WORDS_PER_BLOCK)
    ]
    blocks = (
        _with_bloom_block(filter_valid_times(history), num_blocks)
        .groupBy("block")
        .agg(*word_aggs)
    )
    return blocks.withColumn("blocks", F.lit(num_blocks))


def probe_bloom_filter(pages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Check each polled key against the filter. If ``maybe_stored`` is false, the key is new."""
    first_row = bloom_filter.select("blocks").first()
    keys = (
        filter_valid_times(feed.flatten_with_play_time(pages))
        .select("listener_id", "play_time")
        .distinct()
    )
    missing_bits = (
        _key_bitmask(i).bitwiseAND(F.bitwise_not(f"word_{i}"))
        for i in range(_WORDS_PER_BLOCK)
    )
    maybe_stored = sum(map(F.bit_count, missing_bits)).eqNullSafe(0)
    return (
        _with_bloom_block(keys, first_row.blocks if first_row else 1)
        .join(bloom_filter, "block", "left")
        .select("listener_id", "play_time", maybe_stored.alias("maybe_stored"))
    )


def _with_bloom_block(df: DataFrame, num_blocks: int) -> DataFrame:
    key_hash = F.xxhash64("listener_id", "play_time")
    return df.withColumns(
        {"block": F.pmod(key_hash, num_blocks), "bits": F.xxhash64(key_hash)}
    )


def _key_bitmask(word_index: int) -> Column:
    """Return a key's two-bit mask for one word of its block, using six hash bits per position."""

    def single_bit_mask(offset: int) -> Column:
        position = F.shiftrightunsigned("bits", offset).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return single_bit_mask(12 * word_index).bitwiseOR(
        single_bit_mask(12 * word_index + 6)
    )
