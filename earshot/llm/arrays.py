"""NumPy views of Arrow columns, for the work that happens inside one task.

A *ragged* array is flat values plus ``offsets``: item ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """The offsets of items with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sum(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """The sum of each item's values, 0 for an empty item."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct key, and each key's index among those. It does not sort."""
    encoded = pa.array(keys).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    places = np.empty(len(encoded.dictionary), np.intp)
    places[inverse] = np.arange(len(keys))
    return places, inverse


def distinct_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`distinct`, and faster, for unsigned 64-bit hashes.

    A key's high bits name its slot. Only keys that lose theirs to another key go to Arrow.
    """
    bits = len(keys).bit_length() + 1
    every = np.arange(len(keys), dtype=np.int32)
    slots = np.empty(1 << bits, np.int32)
    claimed = (keys >> 64 - bits).view(np.int64)
    slots[claimed] = every
    winners = slots.take(claimed).astype(np.intp)
    lost = np.flatnonzero(keys.take(winners) != keys)
    places, inverse = distinct(keys.take(lost))
    winners[lost] = lost.take(places.take(inverse))
    places = np.flatnonzero(winners == every)
    every[places] = np.arange(len(places), dtype=np.int32)
    return places, every.take(winners).astype(np.intp)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable order of integers below 2**31. Sorting values is much faster than ``argsort``."""
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def argsort_hash_prefixes(keys: np.ndarray) -> np.ndarray:
    """The stable order of unsigned 64-bit hashes, without the low bits that an index takes."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    marked = keys & ~low
    marked |= np.arange(len(keys), dtype=np.uint64)
    marked.sort()
    marked &= low
    return marked.view(np.int64)


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """The stable order of unsigned 64-bit hashes, whose high bits nearly always decide it."""
    order = argsort_hash_prefixes(keys)
    ordered = keys.take(order)
    return (
        order
        if (ordered[:-1] <= ordered[1:]).all()
        else order[ordered.argsort(stable=True)]
    )


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Whether each key differs from the one before it."""
    starts = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=starts[1:])
    return starts


def sorted_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some integers below 2**31, and each key's index among those."""
    order = stable_argsort(keys)
    inverse = np.empty(len(keys), np.intp)
    ordered = keys[order]
    starts = run_start_mask(ordered)
    inverse[order] = np.cumsum(starts) - 1
    return ordered[starts], inverse


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default
) -> np.ndarray:
    """The values of the ``wanted`` keys in a table that is sorted by ``keys``."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    places = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binaries without nulls as ragged bytes."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), lengths_to_offsets([])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Ragged values as an Arrow column of their bytes, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Ragged values as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.Array:
    """Columns of equal length as one Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunk_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut a column into runs of at most ``size`` bytes. A longer text is a run of its own."""
    offsets, start = to_ragged_bytes(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, with A-Z in lower case, and each text's offsets."""
    data, offsets = to_ragged_bytes(pc.ascii_lower(texts) if lower else texts)
    inside = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    lasts = np.flatnonzero(inside & ~continues[1:])
    return to_binary_array(
        data[inside], lengths_to_offsets(lasts - starts + 1)
    ), np.searchsorted(starts, offsets)


def read_integers(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The little-endian integers of up to eight bytes that begin at ``starts``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    everywhere = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return everywhere[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_strings(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole string, the same in every process."""
    data, offsets = to_ragged_bytes(texts)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The :func:`hashes` of the strings that begin at ``starts``, without copying them out."""
    result = mix64(
        read_integers(data, starts, lengths) + GOLDEN_RATIO_64
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    owner = np.repeat(long, more)
    skipped = 8 * concat_ranges(1, more)
    lanes = read_integers(data, starts[owner] + skipped, lengths[owner] - skipped)
    result[long] += segment_sum(
        mix64(lanes + skipped.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(more),
    )
    return mix64(result)
