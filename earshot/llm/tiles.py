"""Compare the shingle sets in a tile: prune with bitmap bounds, then verify exact overlaps."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sum,
)
from earshot.llm.shingles import Shingling

_BITS_PER_SHINGLE = 4


def find_similar_rows(
    tile: pa.Table, shingling: Shingling
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row, matching rows, overlap sizes)`` for each row that matches later rows.

    ``tile`` has ``block``, ``guest`` and ``text`` columns and is sorted by block. A single-block
    tile is compared with itself; a two-block tile is compared only across blocks. Pairs of
    ``guest`` rows are skipped because they are compared in their own size band.
    """
    block = tile["block"].to_numpy()
    is_guest = tile["guest"].to_numpy()
    shingles, offsets = shingling.sets(tile["text"].combine_chunks())
    sizes = np.diff(offsets)
    diffs, offsets = _diff_against_majority(shingles, offsets)
    diff_sizes = np.diff(offsets)
    bitmaps = build_bitmaps(diffs, offsets)
    first_block_end = int(np.searchsorted(block, block[0], "right"))
    for row in range(first_block_end):
        candidates = np.arange(
            row + 1 if first_block_end == len(block) else first_block_end, len(block)
        )
        if is_guest[row]:
            candidates = candidates[~is_guest[candidates]]
        # The Hamming distance between bitmaps is a lower bound on the symmetric difference size.
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[candidates] + sizes[row]
        max_overlap = np.minimum(
            (size_sums - hamming) // 2, np.minimum(sizes[candidates], sizes[row])
        )
        candidates = candidates[shingling.links(max_overlap, size_sums)]
        if not len(candidates):
            continue
        row_diff = diffs[offsets[row] : offsets[row + 1]]
        diff_overlap = _count_intersections(
            row_diff, diffs, offsets[candidates], diff_sizes[candidates]
        )
        size_sums = sizes[candidates] + sizes[row]
        overlap = (
            size_sums - (len(row_diff) + diff_sizes[candidates] - 2 * diff_overlap)
        ) // 2
        is_match = shingling.links(overlap, size_sums)
        if is_match.any():
            yield row, candidates[is_match], overlap[is_match]


def find_majority_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted shingles that occur in more than half of the sets."""
    values, counts = np.unique(shingles, return_counts=True)
    return values[2 * counts > len(offsets) - 1]


def is_in_core(
    texts: pa.Array, centroid: np.ndarray, shingling: Shingling
) -> np.ndarray:
    """Flag texts whose shingle sets are close enough to ``centroid`` that all pairs must match."""
    shingles, offsets = shingling.sets(texts)
    sizes = np.diff(offsets)
    overlap = _count_intersections(centroid, shingles, offsets[:-1], sizes)
    return shingling.surely_link(sizes + len(centroid) - 2 * overlap, sizes)


def build_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap of 64-bit words for each set, setting one bit per shingle hash."""
    num_sets = len(offsets) - 1
    num_words = _BITS_PER_SHINGLE * len(shingles) // (64 * num_sets) + 1
    bits = np.zeros((num_sets, 64 * num_words), bool)
    bits[offsets_to_parent_indices(offsets), shingles % np.uint64(64 * num_words)] = (
        True
    )
    return np.packbits(bits, axis=1).view(np.uint64)


def _diff_against_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each set with its symmetric difference from the majority shingles.

    This preserves pairwise symmetric differences while making near-duplicate sets very small.
    """
    majority = find_majority_shingles(shingles, offsets)
    sets = np.split(shingles, offsets[1:-1])
    diffs = [
        np.setxor1d(shingle_set, majority, assume_unique=True) for shingle_set in sets
    ]
    return np.concatenate(diffs), lengths_to_offsets([len(diff) for diff in diffs])


def _count_intersections(
    reference: np.ndarray, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the intersection size of sorted ``reference`` with each sorted slice of ``values``."""
    if not len(reference):
        return np.zeros(len(starts), np.int64)
    probe_values = values[concat_ranges(starts, lengths)]
    found = (
        reference.take(np.searchsorted(reference, probe_values), mode="clip")
        == probe_values
    )
    return segment_sum(found, lengths_to_offsets(lengths), np.int64)
