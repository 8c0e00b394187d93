"""Interpolated Kneser-Ney character language models, stored as sorted arrays of n-gram hashes."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.arrays import (
    GOLDEN_RATIO_64,
    to_ragged_bytes,
    distinct,
    lookup_sorted,
    lengths_to_offsets,
    mix64,
    segment_sum,
)

_SPACE = ord(" ")
_ALPHABET_SIZE = 1 << 16


class NGrams(NamedTuple):
    """The character n-grams of a batch of texts."""

    distinct: np.ndarray
    """One row of code points per distinct n-gram."""
    sequence: np.ndarray
    """For each character of each text, the index in ``distinct`` of the n-gram ending there."""
    offsets: np.ndarray
    has_letter: np.ndarray


class SuffixLevel(NamedTuple):
    """The distinct n-gram suffixes of a single length. Hashes are sorted."""

    grams: np.ndarray
    contexts: np.ndarray
    context_of_gram: np.ndarray
    gram_of_longer: np.ndarray


class Table(NamedTuple):
    """One order of a model: ``p(gram) = share(gram) + backoff(context) * p(lower-order gram)``.

    ``shares`` holds the discounted probabilities and ``backoffs`` the interpolation weights.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


def extract_char_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract character n-grams after lowercasing and collapsing word separators to one space."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    code_points = np.frombuffer(
        to_ragged_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    normalization_table, is_letter = _build_alphabet_tables(code_points)
    normalized = normalization_table[code_points]
    keep_mask = normalized != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    lengths = segment_sum(keep_mask, offsets, np.int64)
    collapsed_offsets = lengths_to_offsets(lengths)
    columns = [normalized[keep_mask]]
    for _ in range(order - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][collapsed_offsets[:-1][lengths > 0]] = _SPACE
    unique_indices, sequence = distinct(_hash_ngrams(columns, len(columns[0])))
    unique_ngrams = np.column_stack([column[unique_indices] for column in columns])
    return NGrams(
        unique_ngrams,
        sequence,
        collapsed_offsets,
        segment_sum(is_letter[code_points], offsets),
    )


def build_suffix_levels(ngrams: np.ndarray) -> list[SuffixLevel]:
    """Index distinct n-grams by their suffixes, from unigrams up."""
    levels = []
    while ngrams.shape[1]:
        hashes, unique_indices, inverse = np.unique(
            _hash_ngrams(ngrams.T, len(ngrams)), return_index=True, return_inverse=True
        )
        ngrams = ngrams[unique_indices]
        contexts = np.unique(
            _hash_ngrams(ngrams.T[:-1], len(ngrams)), return_inverse=True
        )
        levels.insert(0, SuffixLevel(hashes, *contexts, inverse))
        ngrams = ngrams[:, 1:]
    return levels


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> list[Table]:
    """Estimate a model from distinct n-grams and their counts, returning tables from order 1 up.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    Each order uses the discount of Ney, Essen and Kneser (1994), smoothed to lie strictly between
    0 and 1.
    """
    tables = []
    for level in reversed(build_suffix_levels(ngrams)):
        level_counts = np.bincount(level.gram_of_longer, None if tables else counts)
        n1 = (level_counts == 1).sum() + 1
        n2 = (level_counts == 2).sum() + 1
        discount = n1 / (n1 + 2 * n2)
        context_totals = np.bincount(level.context_of_gram, level_counts)
        discounted_probs = (level_counts - discount) / context_totals[
            level.context_of_gram
        ]
        backoffs = discount * np.bincount(level.context_of_gram) / context_totals
        tables.insert(0, Table(level.grams, discounted_probs, level.contexts, backoffs))
    return tables


def compute_probabilities(
    model: Sequence[Table], levels: Sequence[SuffixLevel]
) -> np.ndarray:
    """Return ``p(last character | context)`` for each n-gram that ``levels`` was built from."""
    probs = 1 / _ALPHABET_SIZE
    for table, level in zip(model, levels, strict=True):
        discounted_probs = lookup_sorted(table.grams, table.shares, level.grams, 0.0)
        backoffs = lookup_sorted(table.contexts, table.backoffs, level.contexts, 1.0)
        probs = (discounted_probs + backoffs[level.context_of_gram] * probs)[
            level.gram_of_longer
        ]
    return probs


def _build_alphabet_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each observed code point to its normalized form and letter flag."""
    observed = np.flatnonzero(np.bincount(code_points))
    normalization_table = np.full(observed[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(len(normalization_table), bool)
    for code_point in observed.tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            normalization_table[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return normalization_table, is_letter


def _hash_ngrams(columns: Sequence[np.ndarray], size: int) -> np.ndarray:
    hashes = np.zeros(size, np.uint64)
    for column in columns:
        hashes *= GOLDEN_RATIO_64
        hashes += column
    return mix64(hashes)
