"""Format conversations as prefix trees, so that shared leading turns are stored once.

Conversations are range-partitioned and sorted by their turn hashes, which gives the depth-first
order of a global prefix tree. Each task packs its partition into trees of bounded size. This avoids
skew: a first turn shared by a third of all conversations is spread over many tasks, at the cost of
being stored once per tree.

Each token in a tree's ``input_ids`` attends causally to its node's ``attends`` intervals, which
cover its ancestors and its own turn. ``position_ids`` increase along that path, so every token has
exactly the same context as in the standalone conversation. ``loss_mask`` selects assistant text;
weight it by the node's ``uses`` to get the loss of the unmerged conversations.

A conversation too long for one row continues in dedicated trees. Position ids carry over, and the
tokens also attend to the full context of the last token of the conversation's ``previous_part``.
"""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.arrays import lengths_to_offsets
from earshot.llm.bpe import BytePairCodec
from earshot.llm.chat_template import (
    SPECIAL_TOKENS,
    ROLE_MARKER,
    TRAINED_ROLE,
    TURN_MARKERS,
    escape,
    unescape,
)
from earshot.llm.tasks import broadcast_model, sanitize_text
from earshot.operators.joins import null_safe_join
from earshot.operators.ordered import (
    SlicedWindow,
    preceding_rows_window,
    slice_by_quantile,
)
from earshot.session import materialize_to_parquet, get_shuffle_parallelism

TREE_SCHEMA = (
    "input_ids array<int>, position_ids array<long>, loss_mask array<boolean>,"
    " nodes array<struct<parent: int, start: int, end: int, uses: int,"
    " attends: array<struct<start: int, end: int>>>>,"
    " conversations array<struct<conv_id: long, part: long, previous_part: long, node: int>>"
)
_DECODED_SCHEMA = (
    "conv_id long, part long, turns array<struct<role: string, text: string>>,"
    " loss_text string, formatted string"
)
_TURN_BYTES = 16
_CHUNK_BYTES = 1 << 20


def load_chat_codec(path: str | Path) -> BytePairCodec:
    """Load a byte-level tokenizer, giving each chat marker an id that no text can encode to."""
    return BytePairCodec(path, match_special=False, marks=SPECIAL_TOKENS)


def format_trees(
    turns_df: DataFrame,
    codec: BytePairCodec,
    tree_tokens: int = 8192,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Build ``TREE_SCHEMA`` prefix trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows and null roles
    are preserved, null text is treated as empty, and rows with a null id form one conversation.
    Other columns are ignored. ``codec`` comes from :func:`load_chat_codec`.

    ``tree_tokens`` caps both the tokens and the conversations per tree, unless a single
    conversation exceeds it. Conversations over ``part_bytes`` are split into parts at turn
    boundaries; ``part`` increases from 0, and ``previous_part`` is null for the first part.
    No data is dropped.
    """
    codec_bc = broadcast_model(codec)
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _PrefixTree()
        for metadata, turns in _tokenize_parts(batches, codec_bc.value):
            first_position = metadata.pop("first_position") or 0
            if not tree.add(metadata, first_position, turns, tree_tokens):
                yield tree.as_batch(schema)
                tree = _PrefixTree()
                tree.add(metadata, first_position, turns, tree_tokens)
        if tree.conversations:
            yield tree.as_batch(schema)

    parts_df = materialize_to_parquet(_split_conversations(turns_df, part_bytes))
    linked_df = null_safe_join(
        parts_df, _link_parts(parts_df, codec_bc), ["conv_id", "part"], "left"
    )
    return _sort_by_prefix(linked_df).mapInArrow(build_trees, TREE_SCHEMA)


def decode_trees(trees_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode one row per ``conv_id`` and ``part`` from the tokens its last turn attends to.

    The result contains the ``formatted`` text, the ``turns`` parsed from its markers and the
    ``loss_text`` selected by the loss mask. The last two are unescaped.
    """
    codec_bc = broadcast_model(codec)
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in batch.to_struct_array():
                yield pa.RecordBatch.from_pylist(
                    list(_decode_tree(tree, codec_bc.value)), schema
                )

    unescaped_turns = F.transform(
        "turns",
        lambda turn: F.struct(
            *(unescape(turn[name]).alias(name) for name in ("role", "text"))
        ),
    )
    decoded_df = trees_df.drop("position_ids").mapInArrow(
        decode_batches, _DECODED_SCHEMA
    )
    return decoded_df.withColumns(
        {"turns": unescaped_turns, "loss_text": unescape("loss_text")}
    )


class _PrefixTree:
    """A prefix tree of turns, built from conversations added in depth-first order."""

    def __init__(self):
        self.conversations: list[dict] = []
        self._nodes: list[dict] = []
        self._tokens: list[np.ndarray] = []
        self._positions: list[np.ndarray] = []
        self._masks: list[np.ndarray] = []
        self._open: list[int] = []
        self._size = 0
        self._first = 0

    def add(
        self, metadata: dict, first_position: int, turns: list[tuple], limit: int
    ) -> bool:
        """Add a conversation, reusing the prefix it shares with the previous one.

        Return False if it needs a new tree, either because this one is full or because a
        continuation part (nonzero ``first_position``) has its own context and cannot share a tree.
        """
        if self.conversations and (first_position or self._first):
            return False
        self._first = first_position
        prefix_len = 0
        for node, (tokens, _) in zip(self._open, turns, strict=False):
            if not np.array_equal(self._tokens[node], tokens):
                break
            prefix_len += 1
        new_size = self._size + sum(len(tokens) for tokens, _ in turns[prefix_len:])
        if self.conversations and (
            new_size > max(limit, self._size) or len(self.conversations) >= limit
        ):
            return False
        del self._open[prefix_len:]
        for tokens, include_in_loss in turns[prefix_len:]:
            self._sprout(tokens, include_in_loss)
        for node in self._open:
            self._nodes[node]["uses"] += 1
        self.conversations.append(metadata | {"node": self._open[-1]})
        return True

    def as_batch(self, schema: pa.Schema) -> pa.RecordBatch:
        """Return the tree as a single-row record batch."""
        per_token = map(np.concatenate, (self._tokens, self._positions, self._masks))
        values = [*per_token, self._nodes, self.conversations]
        return pa.record_batch([[value] for value in values], schema=schema)

    def _sprout(self, tokens: np.ndarray, include_in_loss: bool) -> None:
        parent = self._open[-1] if self._open else None
        start, end = self._size, self._size + len(tokens)
        spans = [] if parent is None else list(self._nodes[parent]["attends"])
        start_position = self._first + sum(
            span_end - span_start for span_start, span_end in spans
        )
        is_contiguous = spans and spans[-1][1] == start
        spans.append((spans.pop()[0] if is_contiguous else start, end))
        loss_mask = np.full(len(tokens), include_in_loss)
        loss_mask[[0, -1]] = False
        self._open.append(len(self._nodes))
        self._nodes.append(
            dict(parent=parent, start=start, end=end, uses=0, attends=spans)
        )
        self._tokens.append(tokens)
        self._positions.append(np.arange(start_position, start_position + len(tokens)))
        self._masks.append(loss_mask)
        self._size = end


def _split_conversations(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations at turn boundaries, returning one row per part."""
    cleaned_df = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.make_valid_utf8("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    size = F.octet_length("text") + F.zeroifnull(F.octet_length("role")) + _TURN_BYTES
    sized_df = cleaned_df.withColumn("size", size)
    with_offsets_df = null_safe_join(
        sized_df,
        _compute_turn_offsets(sized_df, part_bytes),
        ["conv_id", "turn"],
        "left",
    )
    order_cols = [F.asc_nulls_last(name) for name in ("turn", "role", "text")]
    offset = F.zeroifnull(
        F.sum("size").over(preceding_rows_window(["conv_id", "stretch"], order_cols))
    )
    turn = F.struct(
        "offset", escape("role").alias("role"), escape("text").alias("text")
    )
    return (
        with_offsets_df.withColumn("offset", offset)
        .groupBy("conv_id", "stretch", F.floor(F.col("offset") / part_bytes))
        .agg(
            (F.zeroifnull("stretch") + F.min("offset")).alias("part"),
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum("size").alias("size"),
        )
        .select("conv_id", "part", "turns", "size")
    )


def _link_parts(parts_df: DataFrame, codec_bc: Broadcast) -> DataFrame:
    """Compute ``first_position`` and ``previous_part`` for each part of a split conversation."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenized_parts = _tokenize_parts([batch], codec_bc.value)
            counts = [
                sum(len(tokens) for tokens, _ in turns) for _, turns in tokenized_parts
            ]
            yield batch.select(["conv_id", "part"]).append_column(
                "n", pa.array(counts, pa.int64())
            )

    split_ids_df = materialize_to_parquet(
        parts_df.where(F.col("part") > 0).select("conv_id").distinct()
    )
    split_parts_df = null_safe_join(parts_df, split_ids_df, ["conv_id"], "semi")
    token_counts_df = split_parts_df.mapInArrow(
        count_tokens, "conv_id long, part long, n long"
    )
    preceding_window = preceding_rows_window(["conv_id"], ["part"])
    first_position = F.sum("n").over(preceding_window).alias("first_position")
    previous_part = F.max("part").over(preceding_window).alias("previous_part")
    return materialize_to_parquet(
        token_counts_df.select("conv_id", "part", first_position, previous_part)
    )


def _sort_by_prefix(parts_df: DataFrame) -> DataFrame:
    """Range-partition and sort parts so that those with a common prefix are adjacent."""
    turn_hashes = F.transform(
        "turns", lambda turn: F.xxhash64(turn["role"], turn["text"])
    )
    sort_keys = ["path", "conv_id", "part"]
    return (
        parts_df.withColumn("path", turn_hashes)
        .repartitionByRange(get_shuffle_parallelism(parts_df.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("path")
    )


def _compute_turn_offsets(sized_df: DataFrame, part_bytes: int) -> DataFrame:
    """Map each turn number of an oversized conversation to its segment's byte offset, ``stretch``.

    Offsets are computed from sizes alone, so no single task has to sort the conversation's text.
    """
    total_size = F.sum("size").alias("size")
    turn_sizes_df = materialize_to_parquet(
        sized_df.groupBy("conv_id", "turn").agg(total_size)
    )
    oversized_df = (
        turn_sizes_df.groupBy("conv_id")
        .agg(total_size)
        .where(F.col("size") > part_bytes)
    )
    sort_key = F.coalesce(F.col("turn").cast("double"), F.lit(2.0**64))
    oversized_turns_df = null_safe_join(
        turn_sizes_df, oversized_df, ["conv_id"], "semi"
    ).withColumns({"conversation": F.struct("conv_id"), "place": sort_key})
    turn_window = SlicedWindow(["conversation"], ["place", "turn"])
    offsets_df = turn_window.sum_before(
        slice_by_quantile(materialize_to_parquet(oversized_turns_df), "place"),
        F.col("size"),
        "before",
    )
    segment_window = Window.partitionBy(
        "conv_id", F.floor(F.col("before") / part_bytes)
    )
    return materialize_to_parquet(
        offsets_df.select(
            "conv_id", "turn", F.min("before").over(segment_window).alias("stretch")
        )
    )


def _tokenize_parts(
    batches: Iterable[pa.RecordBatch], codec: BytePairCodec
) -> Iterator[tuple]:
    """Yield each part's metadata and its turns as ``(tokens, include_in_loss)`` pairs."""
    for batch in batches:
        chunk_ids = lengths_to_offsets(batch["size"].to_numpy())[:-1] // _CHUNK_BYTES
        for chunk_id in np.unique(chunk_ids):
            chunk = batch.filter(chunk_ids == chunk_id)
            turns = chunk["turns"].flatten()
            roles = turns.field("role").to_pylist()
            delimiters = {
                role: _encode_turn_delimiters(role, codec) for role in set(roles)
            }
            ids, offsets = codec.ids_of(turns.field("text"))
            encoded_turns = (
                (
                    np.concatenate(
                        [delimiters[role][0], text_ids, delimiters[role][1]]
                    ),
                    role == TRAINED_ROLE,
                )
                for role, text_ids in zip(
                    roles, np.split(ids, offsets[1:-1]), strict=True
                )
            )
            metadata_rows = chunk.drop_columns(["turns", "size"]).to_pylist()
            turn_counts = chunk["turns"].value_lengths().to_pylist()
            for metadata, num_turns in zip(metadata_rows, turn_counts, strict=True):
                yield metadata, [next(encoded_turns) for _ in range(num_turns)]


def _encode_turn_delimiters(
    role: str | None, codec: BytePairCodec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the opening and closing token ids for a turn with the given role."""
    opening, closing = (
        [codec.mark_ids[marker]]
        for marker in TURN_MARKERS.get(role, TURN_MARKERS[None])
    )
    if role not in TURN_MARKERS:
        opening = [
            codec.mark_ids[ROLE_MARKER],
            *codec.ids_of(pa.array([role]))[0],
            *opening,
        ]
    return np.array(opening, np.int32), np.array(closing, np.int32)


def _decode_tree(tree: pa.StructScalar, codec: BytePairCodec) -> Iterator[dict]:
    input_ids = tree["input_ids"].values.to_numpy()
    loss_mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
    attention_spans = tree["nodes"].values.field("attends")
    role_by_opening_id = {
        codec.mark_ids[markers[0]]: role for role, markers in TURN_MARKERS.items()
    }
    for metadata in tree["conversations"].as_py():
        spans = attention_spans[metadata.pop("node")].as_py()
        token_indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in spans]
        )
        ids = input_ids[token_indices]
        marker_indices = np.flatnonzero(ids >= min(codec.mark_ids.values()))
        sequences = [
            *(seq[1:] for seq in np.split(ids, marker_indices[1:])),
            ids[loss_mask[token_indices]],
            ids,
        ]
        decoded = codec.texts_of(
            np.concatenate(sequences),
            lengths_to_offsets([len(seq) for seq in sequences]),
        )
        *texts_after_markers, loss_text, formatted = decoded.to_pylist()
        turns, custom_role = [], None
        for marker_id, text in zip(
            ids[marker_indices].tolist(), texts_after_markers, strict=True
        ):
            if marker_id in role_by_opening_id:
                turns.append(
                    {"role": role_by_opening_id[marker_id] or custom_role, "text": text}
                )
            custom_role = text if marker_id == codec.mark_ids[ROLE_MARKER] else None
        yield metadata | {
            "turns": turns,
            "loss_text": loss_text,
            "formatted": formatted,
        }
