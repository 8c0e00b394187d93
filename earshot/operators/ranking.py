"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.joins import null_safe_join


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1 without ties in ``output_col``.

    Spark applies the limit in every task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default), so the task that ranks
    a group receives at most ``k`` rows from each upstream task rather than the whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= k)


def first_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, using :func:`top_k`."""
    return top_k(df, by, order, 1, "_place").drop("_place")


def rank_distinct_scores(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    """Return one row per group and score, with the count of ``tied`` rows and their ``rank``.

    The window runs over distinct scores instead of rows. Counts that sum to N have fewer than
    sqrt(2N) distinct values, regardless of how many rows the group has.
    """
    window = Window.partitionBy(*by).orderBy(F.desc(score_col))
    return (
        df.groupBy(*by, score_col)
        .agg(F.count("*").alias("tied"))
        .withColumn("rank", F.sum("tied").over(window) - F.col("tied") + 1)
    )


def with_competition_rank(
    df: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Add ``rank``: one plus the number of rows in the group with a higher score."""
    return null_safe_join(
        df, rank_distinct_scores(df, by, score_col).drop("tied"), [*by, score_col]
    )
