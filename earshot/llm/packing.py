"""Pack tokenized documents into fixed-length sequences using best-fit decreasing.

A document longer than the sequence length is split into full sequences and a remainder; no other
document is split, and no token is dropped (Ding et al., 2024). Each task packs its own partition
in shards of bounded size. This avoids a shuffle, and a shard of a thousand sequences is already
large enough to fill nearly all of them.
"""

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from earshot.llm.bpe import BYTE_LEVEL_PATTERN
from earshot.llm.tasks import CHUNK_BYTES, chunk_batches, broadcast_model, sanitize_text
from earshot.llm.word_cache import (
    VectorizedWordCache,
    encode_by_word,
    pack_token_ids,
    starts_at_word_boundary,
)

PACKED_ROW_SCHEMA = (
    "shard long, row int, n_tokens int, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)

# Longer whitespace runs are encoded in chunks to avoid a stack overflow in tiktoken.
_MAX_WHITESPACE_RUN = 1 << 16


class RankedTokenizer:
    """Lossless byte-level tokenizer loaded from a tiktoken rank file.

    The first id after the vocabulary, ``end_id``, is the end-of-document token.
    """

    def __init__(self, path: str | Path, pattern: str = BYTE_LEVEL_PATTERN):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = tiktoken.Encoding(
            Path(path).name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_id = max(ranks.values()) + 1
        self._pattern, self._words = pattern, VectorizedWordCache(self._encode_words)
        self._token_sizes = np.zeros(self.end_id, np.int32)
        self._token_sizes[list(ranks.values())] = list(map(len, ranks))

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text counts, appending ``end_id`` to each text."""
        token_ids, offsets = encode_by_word(texts, self._words)
        return np.insert(token_ids, offsets[1:], self.end_id), np.diff(offsets) + 1

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word.

        Words whose boundaries survive concatenation are encoded in a single call. Encoding is
        lossless, so token byte lengths can be used to map each token back to its word.
        """
        joinable = starts_at_word_boundary(words) & (
            np.diff(to_ragged_bytes(words)[1]) <= _MAX_WHITESPACE_RUN
        )
        # A custom pattern might match across the space between two words.
        joinable &= self._pattern == BYTE_LEVEL_PATTERN
        data, offsets = to_ragged_bytes(pc.if_else(joinable, words, b""))
        token_ids = self.encoding.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        encoded = to_binary_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_sizes[token_ids]), offsets),
        )
        fallback_ids = list(map(self._encode_word, words.filter(~joinable).to_pylist()))
        return pc.replace_with_mask(
            encoded, ~joinable, pa.array(fallback_ids, pa.large_binary())
        )

    def _encode_word(self, word: bytes) -> bytes:
        if len(word) <= _MAX_WHITESPACE_RUN:
            return pack_token_ids(self.encoding.encode_ordinary(word.decode()))
        chunks = []
        for pretoken in regex.findall(self._pattern, word.decode()):
            step = _MAX_WHITESPACE_RUN if pretoken.isspace() else len(pretoken)
            chunks += [
                pretoken[start : start + step]
                for start in range(0, len(pretoken), step)
            ]
        return b"".join(
            pack_token_ids(self.encoding.encode_ordinary(chunk)) for chunk in chunks
        )


class CapacityTree:
    """Segment tree that indexes open rows by remaining capacity for best-fit lookups."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def add(self, row: int, capacity: int) -> None:
        """Register ``row`` with its remaining ``capacity``."""
        self._rows.setdefault(capacity, []).append(row)
        self._set(capacity, capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest row that fits ``size`` as ``(row, capacity)``, or return None."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        capacity = node - self._leaves
        row = self._rows[capacity].pop()
        if not self._rows[capacity]:
            self._set(capacity, 0)
        return row, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        tree = self._most_room
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])


def best_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """Assign each segment to a row. Sizes must be from 1 to ``length``; ties keep input order."""
    row_ids = np.empty(len(sizes), np.int64)
    tree = CapacityTree(length)
    num_rows = 0
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        row, capacity = tree.take(size) or (num_rows, length)
        row_ids[segment], num_rows = row, max(num_rows, row + 1)
        tree.add(row, capacity - size)
    return row_ids


def pack_sequences(
    docs: DataFrame,
    tokenizer: RankedTokenizer,
    length: int = 2048,
    shard_tokens: int = 1 << 21,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into ``PACKED_ROW_SCHEMA`` rows of ``length`` tokens.

    ``input_ids`` and ``position_ids`` are binary matrix rows; decode them with :func:`to_matrix`.
    Positions restart at 0 in each segment. Segment ``i`` spans ``cu_seqlens[i]:cu_seqlens[i + 1]``
    and starts at token ``doc_offsets[i]`` of document ``doc_ids[i]``. After ``n_tokens``, a row is
    padded with the end-of-document token and position id 0.

    Every row of ``docs`` is packed, including duplicates and rows with a null id. A null or empty
    text produces only the end-of-document token. A shard holds up to about twice
    ``shard_tokens``, unless a single text is longer.
    """
    if length < 1:
        raise ValueError("a row must hold at least one token")
    broadcast_tokenizer = broadcast_model(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        chunks = chunk_batches(batches, "text", min(CHUNK_BYTES, shard_tokens))
        shards = _iter_shards(chunks, broadcast_tokenizer.value, shard_tokens)
        for shard_id, (doc_ids, token_ids, doc_lengths) in enumerate(
            shards, first_shard_id
        ):
            yield _pack_shard(
                shard_id,
                doc_ids,
                token_ids,
                doc_lengths,
                length,
                broadcast_tokenizer.value.end_id,
            )

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    return texts.mapInArrow(pack_partition, PACKED_ROW_SCHEMA)


def write_packed(packed_df: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`pack_sequences` to a new Parquet directory and read it back.

    Row groups are kept small so that a data loader can fetch a few thousand rows at a time.
    """
    packed_df.write.option("parquet.block.size", 16 << 20).parquet(
        path, compression="zstd"
    )
    return packed_df.sparkSession.read.schema(PACKED_ROW_SCHEMA).parquet(path)


def to_matrix(column: pa.Array, length: int) -> np.ndarray:
    """Decode an ``input_ids`` or ``position_ids`` column into a 2D array.

    Values are little-endian unsigned integers: 16-bit if they fit, otherwise 32-bit.
    """
    data = to_ragged_bytes(column)[0]
    itemsize = len(data) // (len(column) * length) if len(column) else 2
    return data.view(f"<u{itemsize}").reshape(-1, length)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], tokenizer: RankedTokenizer, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize and buffer documents, yielding a shard once it reaches ``shard_tokens`` tokens."""

    def concat_chunks(chunks: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, doc_lengths = zip(*chunks, strict=True)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(doc_lengths),
        )

    buffer = []
    for batch in batches:
        buffer.append((batch["doc_id"], *tokenizer.ids_of(batch["text"])))
        if sum(len(token_ids) for _, token_ids, _ in buffer) >= shard_tokens:
            yield concat_chunks(buffer)
            buffer = []
    if buffer:
        yield concat_chunks(buffer)


def _pack_shard(
    shard_id: int,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    length: int,
    pad_id: int,
) -> pa.RecordBatch:
    segment_counts = -(-doc_lengths // length)
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(segment_counts))
    doc_offsets = concat_ranges(0, segment_counts) * length
    sizes = np.minimum(doc_lengths[doc_indices] - doc_offsets, length)
    row_ids = best_fit_decreasing(sizes, length)
    order = np.lexsort([-sizes, row_ids])
    doc_indices = doc_indices[order]
    doc_offsets = doc_offsets[order]
    sizes = sizes[order]
    row_ids = row_ids[order]

    row_offsets = lengths_to_offsets(np.bincount(row_ids))
    token_offsets = lengths_to_offsets(sizes)
    token_counts = np.diff(token_offsets[row_offsets]).astype(np.int32)
    segment_ends = (token_offsets[1:] - token_offsets[row_offsets[row_ids]]).astype(
        np.int32
    )
    is_token = np.arange(length) < token_counts[:, None]
    row_numbers = np.arange(len(row_offsets))

    def pad_rows(values: np.ndarray, pad_value: int, max_value: int) -> pa.Array:
        matrix = np.full(
            is_token.shape, pad_value, "<u2" if max_value < 1 << 16 else "<u4"
        )
        matrix[is_token] = values
        return to_binary_array(matrix.ravel(), row_numbers * length).cast(pa.binary())

    return pa.record_batch(
        {
            "shard": np.full(len(token_counts), shard_id),
            "row": row_numbers[:-1].astype(np.int32),
            "n_tokens": token_counts,
            "input_ids": pad_rows(
                token_ids[
                    concat_ranges(
                        lengths_to_offsets(doc_lengths)[doc_indices] + doc_offsets,
                        sizes,
                    )
                ],
                pad_id,
                pad_id,
            ),
            "position_ids": pad_rows(concat_ranges(0, sizes), 0, length - 1),
            "cu_seqlens": to_list_array(
                np.insert(segment_ends, row_offsets[:-1], 0), row_offsets + row_numbers
            ),
            "doc_ids": to_list_array(doc_ids.take(doc_indices), row_offsets),
            "doc_offsets": to_list_array(doc_offsets, row_offsets),
        }
    )
