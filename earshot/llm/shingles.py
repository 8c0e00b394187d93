"""Word shingle sets and the signatures that any two similar sets are guaranteed to share.

Sets are grouped into *size bands*. Within a band, every set is hash-partitioned into the same
number of *buckets*, slightly more than the maximum symmetric difference of two similar sets of
that size. Similar sets therefore have some identical buckets. A bucket's *signature* is the hash
of its contents.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    to_struct_array,
    segment_sum,
)

PROFILE_SCHEMA = (
    "struct<size: long, digest: struct<low: long, high: long>,"
    " entries: array<struct<band: long, guest: boolean, spare: long, signatures: array<long>>>>"
)
_BAND_GROWTH_FACTOR = Fraction(3, 2)
_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class Shingling:
    """Shingling scheme: ``width`` words per shingle and a Jaccard ``threshold`` for a match."""

    width: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a ragged array.

        A text with fewer words than ``width`` has one shingle; a text with no words has none.
        """
        words, word_offsets = split_words(texts)
        word_counts = np.diff(word_offsets)
        starts = lengths_to_offsets(word_counts + self.width)
        padded = np.zeros(starts[-1] + self.width, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = hash_strings(words)
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for step in range(self.width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[step : step + len(rolling_hashes)]
        lengths = np.where(
            word_counts > 0, np.maximum(word_counts - self.width + 1, 1), 0
        )
        shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], lengths)])
        offsets = lengths_to_offsets(lengths)
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], lengths_to_offsets(
            segment_sum(is_first[:-1], offsets, np.int64)
        )

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Return a ``PROFILE_SCHEMA`` struct per text: set size, 128-bit digest and band entries.

        Two sets are compared in the band of the larger one, so a set has an entry in its own band
        and a ``guest`` entry in the next if that band could contain a match. It shares more than
        ``spare`` signatures with any match. A set too small to match a non-identical set has no
        entries.
        """
        shingles, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        band_limits = self._band_tops()
        numerator, denominator = self.threshold.as_integer_ratio()
        primary_band = np.searchsorted(band_limits, sizes)
        max_match_sizes = sizes * denominator // numerator
        primary_rows = np.flatnonzero(max_match_sizes > sizes)
        guest_rows = np.flatnonzero(max_match_sizes > band_limits[primary_band])
        entry_rows = np.concatenate([primary_rows, guest_rows])
        order = np.argsort(entry_rows, kind="stable")
        entry_rows = entry_rows[order]
        is_guest = order >= len(primary_rows)
        band = primary_band[entry_rows] + is_guest
        band_max_diffs = self._most_differences(2 * band_limits[band])
        num_buckets = band_max_diffs + band_max_diffs // 8 + 3
        max_diffs = self._most_differences(
            sizes[entry_rows]
            + np.minimum(max_match_sizes[entry_rows], band_limits[band])
        )

        bucket_offsets = lengths_to_offsets(num_buckets)
        entry_sizes = sizes[entry_rows]
        entry_shingles = shingles[concat_ranges(offsets[entry_rows], entry_sizes)]
        bucket_ids = (entry_shingles >> 34).view(np.int64) * np.repeat(
            num_buckets, entry_sizes
        ) >> 30
        signatures = mix64(concat_ranges(band << 40, num_buckets).view(np.uint64))
        np.add.at(
            signatures,
            bucket_ids + np.repeat(bucket_offsets[:-1], entry_sizes),
            entry_shingles,
        )
        entries = to_struct_array(
            band=band,
            guest=is_guest,
            spare=num_buckets - max_diffs - 1,
            signatures=to_list_array(signatures.view(np.int64), bucket_offsets),
        )
        low, high = (
            segment_sum(x, offsets).view(np.int64) for x in (shingles, mix64(shingles))
        )
        return to_struct_array(
            size=sizes,
            digest=to_struct_array(low=low, high=high),
            entries=to_list_array(
                entries,
                lengths_to_offsets(np.bincount(entry_rows, minlength=len(sizes))),
            ),
        )

    def links(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the threshold, given its overlap and sum of set sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * denominator >= (size_sums - overlap) * numerator

    def surely_link(self, diff_sizes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Flag sets close enough to a common reference set that any two of them must match.

        This follows from the triangle inequality on symmetric difference sizes.
        """
        return diff_sizes <= self._most_differences(sizes)

    def _most_differences(self, size_sums: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sums * (denominator - numerator) // (denominator + numerator)

    def _band_tops(self) -> np.ndarray:
        band_limits = [8]
        while band_limits[-1] * self.threshold < _MAX_SET_SIZE:
            band_limits.append(
                math.ceil(
                    band_limits[-1] * max(_BAND_GROWTH_FACTOR, 1 / self.threshold)
                )
            )
        return np.array(band_limits)
