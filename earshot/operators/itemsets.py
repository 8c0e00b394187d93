"""Exact frequent itemset mining with a maximum itemset size.

MLlib's FP-Growth cannot cap itemset size, so a shared account with hundreds of popular items per
basket produces exponentially many itemsets. This module runs Apriori sharded by basket: each task
computes support counts for its shard by matrix multiplication, and Spark sums the partial counts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.joins import null_safe_join, union_all
from earshot.session import materialize_to_parquet, get_shuffle_parallelism

# Target number of cells per matrix within a task.
_MATRIX_CELLS = 1 << 23


def frequent_itemsets(
    basket_items: DataFrame, baskets: int, min_baskets: int, max_size: int
) -> DataFrame:
    """Return itemsets with support of at least ``min_baskets`` as sorted ``items`` and ``baskets``.

    ``basket_items`` has one row per ``basket`` and ``item``; the ``baskets`` argument is the total
    basket count. At a relative minimum support s, at most (mean basket size) / s items are
    frequent. This bound does not grow with the data and limits everything collected on one node.
    """
    is_frequent = F.col("baskets") >= min_baskets
    items = materialize_to_parquet(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(is_frequent)
        .withColumn("id", F.row_number().over(Window.orderBy("item")) - 1)
    )
    width = items.count()
    num_shards = max(
        get_shuffle_parallelism(basket_items.sparkSession),
        math.ceil(baskets * width / _MATRIX_CELLS),
    )
    sharded_baskets = materialize_to_parquet(
        null_safe_join(basket_items, items.select("item", "id"), ["item"])
        .groupBy("basket")
        .agg(F.collect_list("id").alias("held"))
        .select(F.pmod(F.hash("basket"), num_shards).alias("shard"), "held")
    )

    def count_shard(shard: pa.Table, itemsets: pa.Table) -> pa.Table:
        return _count_extensions(shard["held"], itemsets["ids"], width)

    levels = [items.select(F.array("id").alias("ids"), "baskets")]
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias("shard")
    while len(levels) < max_size:
        partial_counts = (
            sharded_baskets.groupBy("shard")
            .cogroup(levels[-1].select(shard_ids, "ids").groupBy("shard"))
            .applyInArrow(count_shard, "ids array<int>, baskets long")
        )
        support_counts = partial_counts.groupBy("ids").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(materialize_to_parquet(support_counts.filter(is_frequent)))
    return (
        union_all(levels)
        .withColumn("id", F.explode("ids"))
        .join(items.select("id", "item"), "id")
        .groupBy("ids", "baskets")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", "baskets")
    )


def _count_extensions(
    baskets: pa.ChunkedArray, itemsets: pa.ChunkedArray, width: int
) -> pa.Table:
    """Count the support of each frequent itemset extended by one item with a higher ID."""
    schema = pa.schema({"ids": pa.list_(pa.int32()), "baskets": pa.int64()})
    if not len(baskets) or not len(itemsets):
        return schema.empty_table()
    baskets = baskets.combine_chunks()
    incidence = np.zeros((width, len(baskets)), np.float32)
    incidence[
        baskets.flatten().to_numpy(), baskets.value_parent_indices().to_numpy()
    ] = 1
    prefixes = itemsets.combine_chunks().flatten().to_numpy().reshape(len(itemsets), -1)
    prefix_size = prefixes.shape[1]
    # Apriori pruning: two items can share a larger frequent itemset only if they share a smaller one.
    allowed_pairs = np.full((width, width), prefix_size == 1)
    allowed_pairs[prefixes[:, :, None], prefixes[:, None, :]] = True
    batch_size = max(1, _MATRIX_CELLS // max(incidence.shape))
    tables = []
    for start in range(0, len(prefixes), batch_size):
        batch = prefixes[start : start + batch_size]
        counts = incidence[batch].prod(axis=1) @ incidence.T
        candidate_mask = allowed_pairs[batch].all(axis=1) & (
            np.arange(width) > batch[:, -1:]
        )
        rows, item_ids = np.nonzero(counts * candidate_mask)
        ids = pa.FixedSizeListArray.from_arrays(
            np.c_[batch[rows], item_ids].ravel(), prefix_size + 1
        )
        tables.append(
            pa.table([ids, counts[rows, item_ids]], names=schema.names).cast(schema)
        )
    return pa.concat_tables(tables)
