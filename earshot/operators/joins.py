"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, allowing Spark to split skewed keys in ``left``.

    Adaptive query execution only splits a skewed partition when both sides are read directly from
    the join's own shuffles. A plain join with a per-key aggregate, such as plays with per-listener
    watermarks, reuses the aggregate's partitioning and sends the most active listener to a single
    task. Null-safe keys are shuffled as separate expressions, so skew handling still applies. No
    join hints are used: a side is broadcast only if Spark finds it small enough.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
