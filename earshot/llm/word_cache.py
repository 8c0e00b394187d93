"""Encode text columns with a word-level cache to avoid retokenizing repeated words."""

from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.arrays import to_binary_array, to_ragged_bytes, hash_strings

# Lookup table covering the leading UTF-8 byte of every whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_ENTRY_BYTES = 130
_BYTES_PER_SLOT = 8


class WordCache(dict):
    """Cache for a function from short strings to bytes, cleared once it exceeds ``size`` bytes."""

    def __init__(self, compute: Callable[..., bytes], size: int = 32 << 20):
        super().__init__()
        self._compute = compute
        self._size = size
        self._used = 0

    def __missing__(self, key: str | bytes) -> bytes:
        if self._used > self._size:
            self.clear()
            self._used = 0
        value = self[key] = self._compute(key)
        self._used += _ENTRY_BYTES + len(key) + len(value)
        return value

    def of_each(self, words: pa.Array) -> pa.Array:
        """Return the cached bytes for each word, computing them on a cache miss."""
        return pa.array(
            list(map(self.__getitem__, words.to_pylist())), pa.large_binary()
        )


class VectorizedWordCache:
    """A :class:`WordCache` for column-level functions that avoids a Python call per word.

    A word's hash only selects a slot; the stored word is compared to rule out hash collisions.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], size: int = 16 << 20):
        self._compute, self._size = compute, size
        self._slots = np.full(size // _BYTES_PER_SLOT + 1, -1, np.int32)
        self._words = self._values = pa.array([], pa.large_binary())
        self._reused = np.zeros(0, bool)

    def of_each(self, words: pa.Array) -> pa.Array:
        """Return the cached bytes for each word, computing all cache misses in one call."""
        while self._words.nbytes + self._values.nbytes > self._size:
            self._forget_unused()
        slots = self._slots_of(words)
        indices = self._slots[slots]
        is_hit = pc.equal(self._words.take(pa.array(indices, mask=indices < 0)), words)
        is_miss = ~is_hit.fill_null(False).to_numpy(zero_copy_only=False)
        new_words = words.filter(is_miss)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._reused[indices[~is_miss]] = True
        self._reused = np.append(self._reused, np.zeros(len(new_words), bool))
        self._slots[slots[is_miss]] = indices[is_miss] = len(self._words) + np.arange(
            len(new_words)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(indices)

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        return (hash_strings(words) % len(self._slots)).view(np.int64)

    def _forget_unused(self) -> None:
        """Evict words that have had no cache hit since the last eviction."""
        self._words = self._words.filter(self._reused)
        self._values = self._values.filter(self._reused)
        self._reused = np.zeros(len(self._words), bool)
        self._slots.fill(-1)
        self._slots[self._slots_of(self._words)] = np.arange(len(self._words))


def pack_token_ids(token_ids: Sequence[int]) -> bytes:
    """Serialize token ids to the int32 bytes that :func:`encode_by_word` expects."""
    return array("i", token_ids).tobytes()


def starts_at_word_boundary(words: pa.Array) -> np.ndarray:
    """Return whether :func:`encode_by_word` splits before each word, whatever text precedes it."""
    data, offsets = to_ragged_bytes(words)
    result = np.zeros(len(words), bool)
    has_second_byte = np.diff(offsets) > 1
    starts = offsets[:-1][has_second_byte]
    result[has_second_byte] = (data[starts] == ord(" ")) & ~_MAY_START_SPACE[
        data[starts + 1]
    ]
    return result


def encode_by_word(
    texts: pa.Array, cache: WordCache | VectorizedWordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a ragged array of token ids, using a cache from UTF-8 words to packed ids.

    Texts are split before each space that is followed by non-whitespace. With the standard split
    patterns, a byte-level tokenizer never produces a token that spans such a boundary.
    """
    data, offsets = to_ragged_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).dictionary_encode()
    packed_ids, word_offsets = to_ragged_bytes(
        cache.of_each(words.dictionary).take(words.indices)
    )
    return (
        packed_ids.view(np.int32),
        word_offsets[np.searchsorted(boundaries, offsets)] // 4,
    )
