"""Exact top-k maximum inner product search over sharded ball trees.

Queries are split into blocks, and each task searches one shard for one block. Shards are searched
in waves that grow eightfold. After each wave, every query's current kth score becomes a pruning
threshold for the next, so later shards skip candidates that cannot reach it and return few rows.
"""

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.ball_tree import BallTree, TopKSearch, build_ball_tree
from earshot.operators.ranking import first_per_group, top_k
from earshot.session import materialize_to_parquet, get_shuffle_parallelism

_HIT_SCHEMA = "query_id long, vec_id long, score double"
_WAVE_GROWTH = 8


@dataclass(frozen=True)
class VectorIndex:
    """Vector index of ``shards`` shards, with one serialized ``tree`` per non-empty ``shard``."""

    trees: DataFrame
    shards: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        skip_own: bool = True,
        block_size: int = 4096,
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all.
        ``skip_own`` excludes the vector with the query's id. Queries are filtered and deduplicated
        as in :func:`build_index`. Scores are doubles, so integers are exact up to 2**53.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries = materialize_to_parquet(
            _select_valid_vectors(queries, id_col, vector_col)
        )
        num_blocks = max(1, math.ceil(queries.count() / block_size))
        queries = queries.withColumn("block", _hash_partition_id(num_blocks))
        top_hits = queries.sparkSession.createDataFrame([], f"{_HIT_SCHEMA}, rank int")
        first_shard = 0
        while first_shard < self.shards:
            wave = range(
                first_shard, min(self.shards, max(1, _WAVE_GROWTH * first_shard))
            )
            thresholds = (
                top_hits.filter(F.col("rank") == k)
                .select("query_id", "score")
                .toDF("id", "floor")
            )
            hits = self._hits(
                queries.join(thresholds, "id", "left"), num_blocks, wave, k, skip_own
            )
            candidates = top_hits.drop("rank").union(hits)
            top_hits = materialize_to_parquet(
                top_k(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
            )
            first_shard = wave.stop
        return top_hits.select("query_id", "rank", "vec_id", "score")

    def _hits(
        self, queries: DataFrame, num_blocks: int, wave: range, k: int, skip_own: bool
    ) -> DataFrame:
        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            query_ids = block["id"].to_numpy()
            matrix = _to_matrix(block["vector"])
            trees = [
                BallTree(*pickle.loads(tree)) for tree in shard["tree"].to_pylist()
            ]
            dim = trees[0].vectors.shape[1] if trees else 0
            resized = np.pad(
                matrix[:, :dim], [(0, 0), (0, max(0, dim - matrix.shape[1]))]
            )
            searcher = TopKSearch(
                query_ids, resized, block["floor"].fill_null(-np.inf).to_numpy(), k
            )
            for tree in trees:
                searcher.run(tree, skip_own)
            hit_indices = np.nonzero(searcher.scores > -np.inf)
            columns = [
                query_ids[hit_indices[0]],
                searcher.ids[hit_indices],
                searcher.scores[hit_indices],
            ]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        def replicate_and_group(df: DataFrame, key_col: str, key_range: range):
            exploded_keys = F.explode(
                F.sequence(F.lit(key_range[0]), F.lit(key_range[-1]))
            )
            num_partitions = get_shuffle_parallelism(df.sparkSession)
            tile_keys = ["shard", "block"]
            return (
                df.withColumn(key_col, exploded_keys)
                .repartition(num_partitions, *tile_keys)
                .groupBy(*tile_keys)
            )

        trees = self.trees.filter(F.col("shard").between(wave[0], wave[-1]))
        tiles = replicate_and_group(queries, "shard", wave).cogroup(
            replicate_and_group(trees, "block", range(num_blocks))
        )
        return tiles.applyInArrow(search_shard, _HIT_SCHEMA)


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = 1 << 19,
    leaf_size: int = 128,
) -> VectorIndex:
    """Build an index in the shared scratch folder, in shards of about ``shard_values`` components.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the vector that sorts first. Short vectors are zero-padded.
    """

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        tree = build_ball_tree(
            shard["id"].to_numpy(), _to_matrix(shard["vector"]), leaf_size
        )
        return pa.table(
            {"shard": shard["shard"][:1], "tree": [pickle.dumps(tuple(tree))]}
        )

    num_vectors, max_dim = df.agg(
        F.count(vector_col), F.max(F.array_size(vector_col))
    ).first()
    num_shards = math.ceil(num_vectors * max(max_dim or 0, 1) / shard_values)
    sharded_df = _select_valid_vectors(df, id_col, vector_col).withColumn(
        "shard", _hash_partition_id(max(num_shards, 1))
    )
    trees = sharded_df.groupBy("shard").applyInArrow(
        build_shard_tree, "shard int, tree binary"
    )
    return VectorIndex(materialize_to_parquet(trees), num_shards)


def is_finite_vector(vector_col: Column | str) -> Column:
    """Return whether a vector is non-null and contains only non-null, finite components."""
    return F.coalesce(
        F.forall(vector_col, lambda x: F.abs(x) < float("inf")), F.lit(False)
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    projected_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    valid_df = projected_df.filter(F.col("id").isNotNull() & is_finite_vector("vector"))
    return first_per_group(valid_df, ["id"], ["vector"])


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
