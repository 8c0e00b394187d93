"""Helpers for finding shuffle exchanges in Spark physical plans."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class Shuffle(NamedTuple):
    """A shuffle exchange: the shuffled ``columns`` and its ``plan`` subtree as text."""

    columns: set[str]
    plan: str


def find_shuffles(*dfs: DataFrame) -> list[Shuffle]:
    """Return the shuffles in the DataFrames' plans, excluding those inside cached relations."""
    plans = [df._jdf.queryExecution().executedPlan() for df in dfs]
    return [shuffle for plan in plans for shuffle in _iter_shuffles(plan)]


def _iter_shuffles(node) -> Iterator[Shuffle]:
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    if node.nodeName() == "Exchange":
        yield Shuffle(set(node.schema().fieldNames()), node.toString())
    for i in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(i))
