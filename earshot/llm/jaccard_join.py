"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Documents with identical sets are deduplicated to one *representative*.
2. Each representative gets an entry in one or two size bands (:mod:`earshot.llm.shingles`).
   Entries connected through their rarest signatures form a *candidate group*. Every similar pair,
   or *link*, falls within one group, and most documents belong to none.
3. Each group is partitioned into blocks of bounded size, and each pair of blocks is a *tile*.
   Within a tile, popcounts of hashed bitmaps give an upper bound on each overlap, and the remaining
   candidates are verified by exact intersection (:mod:`earshot.llm.tiles`).

A large cluster of near-duplicates would produce a quadratic number of tiles. However, the entries
close enough to its center, its *core*, are provably all linked, so their links are counted without
pairwise comparison.

No step truncates the result. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.neighbourhoods import (
    deduplicate_sets,
    assign_candidate_groups,
    get_representative_entries,
)
from earshot.llm.shingles import PROFILE_SCHEMA, Shingling
from earshot.llm.sieve import split_by_bitmap_filter
from earshot.llm.tasks import chunk_batches, apply_text_kernel, sanitize_text
from earshot.llm.tiles import is_in_core, find_similar_rows, find_majority_shingles
from earshot.operators.graphs import connected_components
from earshot.operators.joins import null_safe_join
from earshot.operators.ranking import first_per_group, top_k
from earshot.session import materialize_to_parquet, get_shuffle_parallelism

_MIN_WEIGHT = 256
_CENTER_SAMPLE_SIZE = 15


class JaccardJoin:
    """Find the links in ``docs``: pairs with a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words
    is a single shingle. A text that is null or has no words has no shingles and matches nothing.
    Rows with a null id are dropped, and rows with the same id count as one document, using the
    text with the lowest hash. Other columns are ignored.

    Each block holds about ``block_shingles`` shingles, which bounds task memory. The constructor
    eagerly computes the candidate groups; the methods then compare the tiles.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        doc_id: str = "doc_id",
        text: str = "text",
        block_shingles: int = 1 << 17,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be positive and the threshold above 0, at most 1"
            )
        self._rule = Shingling(width, Fraction(threshold).limit_denominator(10_000))
        self._docs = docs.filter(F.col(doc_id).isNotNull())
        self._doc_id = doc_id
        self._text = text
        texts = self._docs.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            sanitize_text(text).alias("text"),
        ).withColumn("version", F.xxhash64("text"))
        profiled = texts.withColumn(
            "profile", apply_text_kernel(self._rule.profiles, PROFILE_SCHEMA, "text")
        )
        profiles = materialize_to_parquet(
            profiled.select("doc_id", "version", "profile.*")
        )
        self._members = materialize_to_parquet(deduplicate_sets(profiles))
        self._block_shingles = block_shingles
        entries = assign_candidate_groups(
            get_representative_entries(profiles, self._members)
        )
        sized_entries = materialize_to_parquet(
            entries.join(self._members.select("doc_id", "size", "copies"), "doc_id")
        )
        candidate_texts = first_per_group(
            split_by_bitmap_filter(texts, sized_entries, "doc_id")[0],
            ["doc_id"],
            ["version"],
        )
        self._entries = materialize_to_parquet(
            sized_entries.join(candidate_texts.drop("version"), "doc_id")
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` (min id with the same set)."""
        return self._members.select(
            "doc_id", F.col("size").alias("n_shingles"), "representative"
        )

    def pairs(self) -> DataFrame:
        """Return all links between representatives: ``left_id`` < ``right_id``, and ``overlap``.

        The output is quadratic in the size of a near-duplicate cluster; :meth:`classes` avoids
        enumerating the pairs.
        """
        shingling = self._rule

        def emit_pairs(tile: pa.Table) -> Iterator[dict]:
            ids = tile["doc_id"].to_numpy()
            for row, matches, overlap in find_similar_rows(tile, shingling):
                left = np.minimum(ids[row], ids[matches])
                right = np.maximum(ids[row], ids[matches])
                yield {"left_id": left, "right_id": right, "overlap": overlap}

        tiles = _replicate_to_tiles(
            self._entries.withColumn("core", F.lit(False)), self._block_shingles
        )
        return _per_tile(tiles, emit_pairs, "left_id long, right_id long, overlap long")

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``n_links``.

        ``component_id`` is the minimum id in the document's connected component, including its
        own. ``n_links`` counts the other documents it links to, including exact duplicates.
        """
        shingling = self._rule

        def aggregate_links(tile: pa.Table) -> Iterator[dict]:
            ids = tile["doc_id"].to_numpy()
            copies = tile["copies"].to_numpy()
            component_ids = ids.copy()
            link_counts = np.zeros_like(ids)
            for row, matches, _ in find_similar_rows(tile, shingling):
                link_counts[row] += copies[matches].sum()
                link_counts[matches] += copies[row]
                if (component_ids[matches] != component_ids[row]).any():
                    merged_ids = np.union1d(component_ids[matches], component_ids[row])
                    component_ids[np.isin(component_ids, merged_ids)] = merged_ids[0]
            yield {
                "src": ids[link_counts > 0],
                "dst": component_ids[link_counts > 0],
                "links": link_counts[link_counts > 0],
            }

        entries = materialize_to_parquet(
            _with_cores(self._entries, shingling, self._block_shingles)
        )
        tiles = _replicate_to_tiles(entries, self._block_shingles)
        tile_edges = _per_tile(tiles, aggregate_links, "src long, dst long, links long")
        edges = materialize_to_parquet(
            tile_edges.union(_build_core_links(entries.filter("core")))
        )
        nodes = edges.groupBy(F.col("src").alias("node")).agg(
            F.sum("links").alias("links")
        )
        components = connected_components(nodes, edges).withColumnRenamed(
            "node", "representative"
        )
        return null_safe_join(
            self._members, components, ["representative"], "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "representative").alias("component_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate ``docs``, keeping one row for the minimum id of each component."""
        repeated_ids = self._members.filter(F.col("rows") > 1).select(
            "doc_id", "version"
        )
        ids_to_drop = (
            self.classes()
            .filter(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
        )
        decisions = materialize_to_parquet(
            repeated_ids.join(
                ids_to_drop.withColumn("goes", F.lit(True)), "doc_id", "full"
            )
        )
        rows = self._docs.select(
            F.col(self._doc_id).cast("long").alias("doc_id"), F.struct("*").alias("row")
        )
        candidates, passthrough = split_by_bitmap_filter(rows, decisions, "doc_id")
        version = F.xxhash64(sanitize_text(F.col("row")[self._text]))
        should_keep = F.col("goes").isNull() & (
            F.coalesce("version", version) == version
        )
        retained = null_safe_join(candidates, decisions, ["doc_id"], "left").filter(
            should_keep
        )
        deduplicated = first_per_group(retained, ["doc_id"], ["version"])
        return passthrough.select("row.*").union(deduplicated.select("row.*"))


def _entry_weight() -> Column:
    return F.greatest("size", F.lit(_MIN_WEIGHT))


def _with_cores(entries: DataFrame, shingling: Shingling, block_size: int) -> DataFrame:
    """Flag the ``core`` entries of each candidate group that is larger than one block.

    A group's center is the majority vote over a small sample of its sets. The choice of center
    affects only performance, never the result.
    """

    def compute_center(group_sample: pa.Table) -> pa.Table:
        center = find_majority_shingles(
            *shingling.sets(group_sample["text"].combine_chunks())
        )
        return pa.table(
            {"group": group_sample["group"][:1], "centre": [center.tobytes()]}
        )

    def flag_core_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text"):
            groups = chunk["group"].to_numpy()
            for group_rows in (
                chunk.filter(groups == group) for group in np.unique(groups)
            ):
                is_core = is_in_core(
                    group_rows["text"],
                    np.frombuffer(group_rows["centre"][0].as_py(), "<u8"),
                    shingling,
                )
                yield group_rows.drop_columns("centre").append_column(
                    "core", pa.array(is_core)
                )

    weights = entries.groupBy("group").agg(F.sum(_entry_weight()).alias("weight"))
    large_group_entries = null_safe_join(
        entries, weights.filter(F.col("weight") > block_size), ["group"], "semi"
    )
    samples = top_k(
        large_group_entries, ["group"], [F.xxhash64("doc_id")], _CENTER_SAMPLE_SIZE
    )
    centers = materialize_to_parquet(
        samples.groupBy("group").applyInArrow(
            compute_center, "group long, centre binary"
        )
    )
    small_group_entries = null_safe_join(
        entries, centers, ["group"], "anti"
    ).withColumn("core", F.lit(False))
    flagged_entries = null_safe_join(entries, centers, ["group"]).mapInArrow(
        flag_core_entries, small_group_entries.schema.toNullable()
    )
    return small_group_entries.union(flagged_entries)


def _build_core_links(core_entries: DataFrame) -> DataFrame:
    """Connect each entry to the minimum id in its core and count its links within the core.

    Links between two guest entries are excluded because they are counted in their home band.
    """
    copies, is_guest = F.col("copies"), F.col("guest")
    totals = core_entries.groupBy("group").agg(
        F.min("doc_id").alias("first"),
        F.sum(copies).alias("everyone"),
        F.zeroifnull(F.sum(F.when(~is_guest, copies))).alias("residents"),
    )
    link_count = F.when(is_guest, F.col("residents")).otherwise(
        F.col("everyone") - copies
    )
    return null_safe_join(core_entries, totals, ["group"]).select(
        "doc_id", "first", link_count
    )


def _replicate_to_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Replicate each entry to every tile containing its block. Core blocks have negative ids."""
    is_core = F.col("core")
    n_core_blocks = F.col("inner")
    n_outer_blocks = F.col("outer")
    block_counts = entries.groupBy("group").agg(
        F.ceil(F.sum(_entry_weight() * is_core.cast("int")) / block_size).alias(
            "inner"
        ),
        F.ceil(F.sum(_entry_weight() * (~is_core).cast("int")) / block_size).alias(
            "outer"
        ),
        F.bool_and("guest").alias("only_guests"),
    )
    id_hash = F.xxhash64("doc_id")
    block_id = F.when(is_core, -1 - F.pmod(id_hash, n_core_blocks)).otherwise(
        F.pmod(id_hash, n_outer_blocks)
    )
    paired_blocks = F.sequence(
        F.when(is_core, 0).otherwise(-n_core_blocks), n_outer_blocks - 1
    )
    tile_key = F.concat_ws(
        "/", "group", F.least("block", "other"), F.greatest("block", "other")
    )
    return (
        null_safe_join(
            entries,
            block_counts.filter((n_outer_blocks > 0) & ~F.col("only_guests")),
            ["group"],
        )
        .withColumn("block", block_id)
        .withColumn("other", F.explode(paired_blocks))
        .select(
            tile_key.alias("tile"),
            "block",
            "other",
            "doc_id",
            "guest",
            "copies",
            "text",
        )
    )


def _per_tile(
    tiles: DataFrame, kernel: Callable[[pa.Table], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each tile, skipping tiles with an empty block."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("block")
        if tile["other"][0] == tile["block"][-1]:
            yield from map(pa.record_batch, kernel(tile))

    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    repartitioned = tiles.repartition(
        get_shuffle_parallelism(tiles.sparkSession), "tile"
    )
    return repartitioned.groupBy("tile").applyInArrow(process_tile, schema)
