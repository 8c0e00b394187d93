"""Exact and approximate nearest-neighbour search over sets by Jaccard similarity.

Both searches take distinct ``(owner, member)`` rows, such as artists and their listeners, and
return ``owner``, ``rank``, ``neighbour``, ``shared`` and ``similarity``. Neither explodes a group
into all of its pairs: Spark partitions the work, and each task counts the overlaps in its
partition and emits only the top k per owner.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.joins import null_safe_join
from earshot.operators.ordered import SlicedWindow, slice_by_quantile
from earshot.operators.ranking import top_k
from earshot.session import materialize_to_parquet, get_shuffle_parallelism

# Maximum number of array elements that a task expands its input into at a time.
_WORKING_CELLS = 1 << 22
# Approximate number of buckets that one MinHash splits a group of similar sets into.
_MINHASH_FANOUT = 8
# Each tree level can separate true neighbours, so the number of trees grows with their depth.
_TREES_PER_LEVEL = 4
_SIMILAR_SIZE_RATIO = 0.5
_TILE_RESULT_SCHEMA = "block long, other_block long, slot long, other_slot long, shared long, similarity double"


def find_exact_neighbours(
    memberships: DataFrame, k: int, min_overlap: int = 1, pairs_per_tile: int = 1 << 23
) -> DataFrame:
    """Return each owner's exact ``k`` nearest neighbours sharing at least ``min_overlap`` members.

    This is a blocked sparse matrix product. Owners are sorted by set size and split into blocks
    with equal membership counts, and each task handles one tile (a pair of blocks). It processes
    about ``pairs_per_tile`` pairs and keeps counters only for those that occur.

    Jaccard similarity is at most the ratio of the two set sizes, so tiles of similar sizes are
    searched first. A member is sent to another tile only if that tile's size ratio could still
    beat some owner's kth best similarity.
    """
    memberships = materialize_to_parquet(memberships)
    owners = _assign_blocks(memberships, min_overlap, pairs_per_tile)
    width, num_blocks = (
        1 + (x or 0) for x in owners.agg(F.max("slot"), F.max("block")).first()
    )
    owner_lookup = owners.select("block", "slot", "owner")
    neighbour_lookup = owner_lookup.toDF("other_block", "other_slot", "neighbour")

    def search_tile(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _find_tile_neighbours(
            key[0].as_py(), key[1].as_py(), batches, width, k, min_overlap
        )

    def search(owners_with_bounds: DataFrame, tile_filter: Column) -> DataFrame:
        tiles = _build_tile_rows(
            memberships, owners_with_bounds, num_blocks, width, tile_filter
        )
        candidates = tiles.groupBy("block", "other_block").applyInArrow(
            search_tile, _TILE_RESULT_SCHEMA
        )
        owner_candidates = null_safe_join(candidates, owner_lookup, ["block", "slot"])
        return _rank_neighbours(
            null_safe_join(
                owner_candidates, neighbour_lookup, ["other_block", "other_slot"]
            ),
            k,
        )

    size_ratio = F.col("largest") / F.col("other_smallest")
    first_pass = materialize_to_parquet(
        search(
            owners.withColumn("floor", F.lit(0.0)), size_ratio >= _SIMILAR_SIZE_RATIO
        )
    )
    lower_bounds = first_pass.filter(F.col("rank") == k).select(
        "owner", F.col("similarity").alias("floor")
    )
    can_reach_top_k = (size_ratio < _SIMILAR_SIZE_RATIO) & (
        size_ratio >= F.least("floor", "other_floor")
    )
    second_pass = search(
        owners.join(lower_bounds, "owner", "left").fillna(0.0, "floor"), can_reach_top_k
    )
    return _rank_neighbours(first_pass.union(second_pass), k)


def find_approximate_neighbours(
    memberships: DataFrame, k: int, min_size: int = 1, cell_size: int = 128
) -> DataFrame:
    """Return up to ``k`` near neighbours of each numeric owner with at least ``min_size`` members.

    Each of several trees partitions the owners into cells of about ``cell_size`` by successive
    MinHashes, which similar sets tend to share. Similarities within a cell are exact, so only
    candidate selection is approximate, and the work per owner is logarithmic in the number of
    owners. Each set is shuffled as one 64-bit hash per distinct member.
    """
    sets = memberships.groupBy("owner").agg(
        F.collect_list(F.xxhash64("member")).alias("members")
    )
    sets = materialize_to_parquet(sets.filter(F.array_size("members") >= min_size))

    def search_cell(cell: pa.Table) -> pa.Table:
        return _find_cell_neighbours(cell, k)

    candidates = (
        sets.join(_assign_cells(sets, cell_size), "owner")
        .groupBy("cell")
        .applyInArrow(
            search_cell, "owner long, neighbour long, shared long, similarity double"
        )
    )
    return _rank_neighbours(candidates.distinct(), k)


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    ranked_df = top_k(candidates, ["owner"], [F.desc("similarity"), "neighbour"], k)
    return ranked_df.select("owner", "rank", "neighbour", "shared", "similarity")


def _assign_blocks(
    memberships: DataFrame, min_size: int, pairs_per_tile: int
) -> DataFrame:
    """Return each owner's ``size``, ``block`` and ``slot``, and the block's range of set sizes."""
    count = F.col("count").cast("double")
    member_counts = memberships.groupBy("member").count()
    num_memberships, num_pairs = (
        x or 1 for x in member_counts.agg(F.sum(count), F.sum(count * count)).first()
    )
    num_blocks = math.sqrt(
        max(
            num_pairs / pairs_per_tile,
            2 * get_shuffle_parallelism(memberships.sparkSession),
        )
    )
    sizes = memberships.groupBy("owner").agg(F.count("*").alias("size"))
    # The fraction breaks ties, so the long tail of equal sizes can be sliced like the rest.
    sort_key = F.col("size") + F.pmod(F.hash("owner"), 1 << 16) / (1 << 16)
    keyed_df = materialize_to_parquet(
        sizes.filter(F.col("size") >= min_size).withColumn("key", sort_key)
    )
    size_window = SlicedWindow([], ["key", "owner"])
    offsets = size_window.sum_before(
        slice_by_quantile(keyed_df, "key"), F.col("size"), "before"
    )
    block_window = Window.partitionBy("block")
    return materialize_to_parquet(
        offsets.withColumn(
            "block", F.floor(F.col("before") * (num_blocks / num_memberships))
        ).select(
            "owner",
            "size",
            "block",
            # Slots are ordered by owner, so a task can break ties without the owner values.
            (F.row_number().over(block_window.orderBy("owner")) - 1).alias("slot"),
            F.min("size").over(block_window).alias("smallest"),
            F.max("size").over(block_window).alias("largest"),
        )
    )


def _build_tile_rows(
    memberships: DataFrame,
    owners: DataFrame,
    num_blocks: int,
    width: int,
    tile_filter: Column,
) -> DataFrame:
    """List each member's owners in both blocks of each of its tiles that matches ``tile_filter``.

    An owner is encoded as ``size * width + slot``. The join is salted so that the tiles of a
    member that appears in every block are built by several tasks.
    """
    entry = F.col("size") * width + F.col("slot")
    entry_lists = materialize_to_parquet(
        null_safe_join(memberships, owners, ["owner"])
        .groupBy("member", "block", "smallest", "largest")
        .agg(F.collect_list(entry).alias("entries"), F.min("floor").alias("floor"))
    )
    num_salts = math.isqrt(num_blocks)
    salted_df = entry_lists.withColumn("salt", F.pmod("block", num_salts))
    replicated_df = entry_lists.toDF(
        "member", *(f"other_{name}" for name in entry_lists.columns[1:])
    ).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    tiles = salted_df.join(replicated_df, ["member", "salt"]).filter(
        F.col("block") <= F.col("other_block")
    )
    return tiles.filter(tile_filter).select(
        "block", "other_block", "entries", "other_entries"
    )


def _find_tile_neighbours(
    block: int,
    other_block: int,
    batches: Iterator[pa.RecordBatch],
    width: int,
    k: int,
    min_overlap: int,
) -> Iterator[pa.RecordBatch]:
    """For each owner in either block, yield its ``k`` nearest neighbours in the opposite block."""
    cells = overlap = np.zeros(0, np.int64)
    sizes, other_sizes = np.ones((2, width), np.int64)
    for batch in batches:
        slot_lists = *_unpack_entries(batch["entries"], sizes), *_unpack_entries(
            batch["other_entries"], other_sizes
        )
        for new_cells in _outer_products(*slot_lists, width):
            cells, overlap = _accumulate_counts(cells, overlap, new_cells)
    rows, columns = np.divmod(cells, width)
    mask = (overlap >= min_overlap) & ((rows != columns) | (block != other_block))
    rows = rows[mask]
    columns = columns[mask]
    overlap = overlap[mask]
    directions = [(block, other_block, rows, columns, overlap, sizes, other_sizes)]
    if block != other_block:
        directions.append(
            (other_block, block, columns, rows, overlap, other_sizes, sizes)
        )
    for owner_block, neighbour_block, *top_k_args in directions:
        slots, *neighbour_arrays = _top_k_per_row(*top_k_args, k)
        yield pa.record_batch(
            [
                np.full_like(slots, owner_block),
                np.full_like(slots, neighbour_block),
                slots,
                *neighbour_arrays,
            ],
            names=[
                "block",
                "other_block",
                "slot",
                "other_slot",
                "shared",
                "similarity",
            ],
        )


def _unpack_entries(
    entry_lists: pa.ListArray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode entry lists into flattened slots and list lengths. Updates ``sizes`` in place."""
    entry_sizes, slots = np.divmod(entry_lists.flatten().to_numpy(), len(sizes))
    sizes[slots] = entry_sizes
    return slots, entry_lists.value_lengths().to_numpy().astype(np.int64)


def _outer_products(
    rows: np.ndarray,
    row_lengths: np.ndarray,
    columns: np.ndarray,
    column_lengths: np.ndarray,
    width: int,
) -> Iterator[np.ndarray]:
    """Yield every flat index ``row * width + column`` for each pair of lists, in bounded chunks."""
    lengths = np.repeat(column_lengths, row_lengths)
    starts = np.repeat(np.cumsum(column_lengths) - column_lengths, row_lengths)
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths) // _WORKING_CELLS)) + 1
    for chunk_rows, chunk_lengths, chunk_starts in zip(
        *(np.split(x, split_points) for x in (rows, lengths, starts)), strict=True
    ):
        indices = np.arange(chunk_lengths.sum()) + np.repeat(
            chunk_starts - (np.cumsum(chunk_lengths) - chunk_lengths), chunk_lengths
        )
        yield np.repeat(chunk_rows, chunk_lengths) * width + columns[indices]


def _accumulate_counts(
    cells: np.ndarray, counts: np.ndarray, new_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the occurrences in ``new_cells`` into the sorted ``cells`` and their ``counts``."""
    unique_cells, new_counts = np.unique(new_cells, return_counts=True)
    merged = np.concatenate([cells, unique_cells])
    order = np.argsort(merged, kind="stable")
    group_starts = np.flatnonzero(np.diff(merged[order], prepend=-1))
    return merged[order[group_starts]], np.add.reduceat(
        np.concatenate([counts, new_counts])[order], group_starts
    )


def _top_k_per_row(
    rows: np.ndarray,
    columns: np.ndarray,
    overlap: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return row, column, overlap and similarity for each row's top ``k``; lower columns win ties."""
    similarity = overlap / (sizes[rows] + other_sizes[columns] - overlap)
    order = np.lexsort((columns, -similarity, rows))
    top_indices = order[
        np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    return (
        rows[top_indices],
        columns[top_indices],
        overlap[top_indices],
        similarity[top_indices],
    )


def _assign_cells(sets: DataFrame, cell_size: int) -> DataFrame:
    """Assign each owner to a ``cell`` in every tree.

    Each level splits oversized cells by one more MinHash. The last level splits by owner hash,
    so even a large group of identical sets ends up in cells of the target size.
    """
    depth = math.ceil(math.log(max(sets.count() / cell_size, 1), _MINHASH_FANOUT))

    def minhash(level: int) -> Column:
        return F.array_min(
            F.transform("members", lambda x: F.xxhash64(x, "cell", F.lit(level)))
        )

    hashes = F.array(*map(minhash, range(depth)), F.xxhash64("owner", "cell")).alias(
        "hashes"
    )
    root_cells = F.explode(F.sequence(F.lit(1), F.lit(_TREES_PER_LEVEL * (depth + 1))))
    assignments = sets.withColumn("cell", root_cells).select("owner", "cell", hashes)
    for level in range(depth + 1):
        assignments = materialize_to_parquet(assignments)
        num_buckets = F.greatest(
            F.round(F.count("*") / cell_size).cast("long"), F.lit(1)
        )
        with_bucket_counts = null_safe_join(
            assignments,
            assignments.groupBy("cell").agg(num_buckets.alias("parts")),
            ["cell"],
        )
        bucket = F.pmod(F.col("hashes")[level], F.col("parts"))
        assignments = with_bucket_counts.select(
            "owner", F.xxhash64("cell", bucket).alias("cell"), "hashes"
        )
    return assignments.drop("hashes")


def _find_cell_neighbours(cell: pa.Table, k: int) -> pa.Table:
    """Return each owner's ``k`` nearest neighbours within its cell."""
    cell = cell.sort_by("owner")
    owners = cell["owner"].to_numpy()
    members = cell["members"].combine_chunks()
    sizes = members.value_lengths().to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(owners)), sizes)
    unique_members, columns = np.unique(
        members.flatten().to_numpy(), return_inverse=True
    )
    overlap_matrix = np.zeros((len(owners), len(owners)), np.int64)
    chunk_size = min(max(1, _WORKING_CELLS // len(owners)), len(unique_members))
    for start in range(0, len(unique_members), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence_matrix = np.zeros((len(owners), chunk_size), np.float32)
        incidence_matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap_matrix += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    np.fill_diagonal(overlap_matrix, 0)
    owner_indices, neighbour_indices, overlap, similarity = _top_k_per_row(
        *overlap_matrix.nonzero(), overlap_matrix[overlap_matrix > 0], sizes, sizes, k
    )
    return pa.table(
        [owners[owner_indices], owners[neighbour_indices], overlap, similarity],
        names=["owner", "neighbour", "shared", "similarity"],
    )
