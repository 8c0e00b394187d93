"""Skew-resistant window calculations that avoid sorting a large group in one task.

One shared account can hold a third of all plays, so a window partitioned by listener alone
would leave one task with a third of the work. Instead, groups are range-partitioned into slices.
Each slice is sorted independently, and only one summary row per slice is carried to later ones.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from earshot.functions.times import is_within_gap
from earshot.session import get_shuffle_parallelism

SLICE_COLUMN = "_slice"
_SLICES_PER_TASK = 16
_MAX_SLICES = 1 << 16
_SAMPLES_PER_SLICE = 4
_SAMPLE_STRIDE = 8


def slice_by_time(df: DataFrame, column: str, descending: bool = False) -> DataFrame:
    """Split the rows of skewed listeners into similarly sized slices by a timestamp column.

    A listener is skewed if their rows would fill half a task. Other listeners get a single slice,
    since splitting them would produce nearly as many summaries as rows. Skewed listeners and split
    points are estimated from a bounded sample, which affects load balancing but never the result.
    """
    micros_df = df.withColumn(
        "_micros", F.unix_micros(column) * (-1 if descending else 1)
    )
    skewed_ids, split_points = _find_skewed_listeners(
        micros_df.select("listener_id", "_micros").dropna()
    )
    sliced_df = _bucketize(micros_df, "_micros", split_points).drop("_micros")
    slice_id = F.when(
        F.col("listener_id").isin(skewed_ids), F.col(SLICE_COLUMN).cast("int")
    )
    # Joining on a nullable key adds a null filter to only one side. The two passes of a sliced
    # window would then have different plans and could not reuse the same upstream shuffles.
    return sliced_df.withColumn(SLICE_COLUMN, F.coalesce(slice_id, F.lit(0)))


def slice_by_quantile(
    df: DataFrame, column: str, like: DataFrame | None = None
) -> DataFrame:
    """Split rows into slices of roughly equal size by a numeric column.

    Computing the split points (several per task) takes one pass over the column. Pass a cheaper
    table with the same distribution as ``like`` to scan it instead of ``df``. Split points affect
    load balancing but never the result.
    """
    num_slices = _slice_count(df)
    percentages = F.expr(
        f"array({', '.join(f'{i / num_slices}D' for i in range(1, num_slices))})"
    )
    quantiles = F.percentile_approx(
        F.col(column).cast("double"), percentages, 4 * num_slices
    )
    (split_points,) = (df if like is None else like).agg(quantiles).first()
    return _bucketize(df, column, split_points)


def _slice_count(df: DataFrame) -> int:
    return min(_SLICES_PER_TASK * get_shuffle_parallelism(df.sparkSession), _MAX_SLICES)


def _find_skewed_listeners(times_df: DataFrame) -> tuple[list[int], list[float]]:
    """Return listeners with at least half a task's share of timestamps, and their split points."""
    num_slices = _slice_count(times_df)
    row_hash = F.xxhash64(*times_df.columns)
    # Calling distinct() here lets Spark skip an upstream deduplication of whole rows.
    sampled_df = times_df.filter(row_hash % _SAMPLE_STRIDE == 0).distinct()
    samples = (
        sampled_df.orderBy(row_hash).limit(_SAMPLES_PER_SLICE * num_slices).collect()
    )
    skew_threshold = len(samples) * _SLICES_PER_TASK / (2 * num_slices)
    skewed_ids = {
        listener_id
        for listener_id, count in Counter(
            listener_id for listener_id, _ in samples
        ).items()
        if count >= skew_threshold
    }
    timestamps = sorted(
        float(ts) for listener_id, ts in samples if listener_id in skewed_ids
    )
    return sorted(skewed_ids), timestamps[:: max(1, len(samples) // num_slices)]


def _bucketize(
    df: DataFrame, column: str, split_points: list[float] | None
) -> DataFrame:
    splits = [float("-inf"), *sorted(set(split_points or [0.0])), float("inf")]
    return Bucketizer(splits=splits, inputCol=column, outputCol=SLICE_COLUMN).transform(
        df
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window over the preceding rows of a group, evaluated slice by slice.

    Input must come from :func:`slice_by_time` or :func:`slice_by_quantile`, sliced on the first
    column of ``order``. The ``by`` columns must not be null. With ``keep_slice`` the result
    retains ``SLICE_COLUMN``, and grouping by that column and ``by`` needs no further shuffle.
    """

    by: Sequence[str]
    order: Sequence[Column | str]
    keep_slice: bool = False

    def number(self, df: DataFrame, output_col: str, start: int = 0) -> DataFrame:
        """Number each group's rows from ``start``, without gaps or ties."""
        return self.sum_before(df, F.lit(1), output_col).withColumn(
            output_col, F.col(output_col) + start
        )

    def sum_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
        return self._fold(
            df, value, output_col, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum ``value`` over the group's preceding rows, or null if there are none.

        If ``value`` is a struct that starts with the ordering column, this gives the previous row.
        """
        return self._fold(df, value, output_col, F.max, F.greatest)

    def _fold(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        slice_key = [*self.by, SLICE_COLUMN]
        prefix_aggs = (
            df.groupBy(*slice_key)
            .agg(aggregate(value).alias("_carried"))
            .withColumn(
                "_carried",
                aggregate(F.col("_carried")).over(
                    preceding_rows_window(self.by, [SLICE_COLUMN])
                ),
            )
        )
        slice_agg = aggregate(value).over(preceding_rows_window(slice_key, self.order))
        result = df.join(prefix_aggs, slice_key).withColumn(
            output_col, combine(F.col("_carried"), slice_agg)
        )
        return (
            result.drop("_carried")
            if self.keep_slice
            else result.drop("_carried", SLICE_COLUMN)
        )


def preceding_rows_window(
    by: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a standard window over preceding rows, for groups that are known to be small."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous_play(
    plays: DataFrame, columns: Sequence[str], gap: timedelta, keep_slice: bool = False
) -> DataFrame:
    """Add the listener's previous play: its ``columns`` as ``previous``, and ``previous_time``.

    Plays are ordered by time and then by ``columns``. Both new columns are null if the previous
    play is more than ``gap`` earlier. ``keep_slice`` is passed to :class:`SlicedWindow`.
    """
    order = ["play_time", *columns]
    window = SlicedWindow(["listener_id"], order, keep_slice)
    previous_play = F.col("_before")
    within_gap = is_within_gap(previous_play["play_time"], "play_time", gap)
    previous_cols = {
        "previous": F.when(within_gap, previous_play.dropFields("play_time")),
        "previous_time": F.when(within_gap, previous_play["play_time"]),
    }
    lagged_df = window.max_before(
        slice_by_time(plays, "play_time"), F.struct(*order), "_before"
    )
    return lagged_df.withColumns(previous_cols).drop("_before")
