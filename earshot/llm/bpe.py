"""Byte-pair encoding and decoding as column expressions.

The vocabulary is a byte-level BPE file in the ``tokenizers`` format. Merges are applied by
:mod:`earshot.llm.backtracking`, and decoding uses a table of offsets into the token bytes. Both
run in a single pass with no shuffle, and the broadcast size is bounded by the vocabulary file.
"""

import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from earshot.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    to_list_array,
    lengths_to_offsets,
)
from earshot.llm.backtracking import BacktrackingEncoder
from earshot.llm.tasks import apply_text_kernel, broadcast_model
from earshot.llm.word_cache import WordCache, encode_by_word, pack_token_ids

# Default byte-level pre-tokenization pattern, used unless the tokenizer file defines its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Tokenizer files store printable Latin-1 bytes as is and map the rest to U+0100 and up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_TO_LATIN_1 = {0x100 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)}
# With an end-of-word suffix, a word's last byte is shifted by this offset to a distinct symbol.
_WORD_END_SHIFT = 0x100
_FIRST_NON_LATIN_CHAR = chr(0x250)
_WHITESPACE_PATTERN = regex.compile(r"\s+")
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class BytePairCodec:
    """A BPE tokenizer whose encoding and decoding match the ``tokenizers`` library.

    It does not add special tokens, truncate or pad. If ``match_special`` is true, special token
    strings in the input are encoded as their ids; otherwise they are ordinary text. ``marks`` are
    extra decode-only marker tokens, assigned the ids that follow the vocabulary.
    """

    def __init__(
        self, path: str | Path, match_special: bool = True, marks: Sequence[str] = ()
    ):
        spec = json.loads(Path(path).read_text("utf-8"))
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        _validate_tokenizer_spec(spec)

        def token_to_symbols(token: str) -> str:
            ends_word = bool(suffix) and token.endswith(suffix)
            return _to_symbols(
                token.removesuffix(suffix).translate(_TO_LATIN_1), ends_word
            )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._encoder = BacktrackingEncoder(
            {
                token_to_symbols(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [
                (token_to_symbols(left), token_to_symbols(right))
                for left, right in pairs
            ],
        )
        self._marks_ends = bool(suffix)
        self._splitter = _PreTokenizer(spec)
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special = added if match_special else {}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        )
        self._special_starts = {token[0] for token in self._special}
        self._words, self._units = WordCache(self._encode_word), WordCache(
            self._encode_unit
        )

        # Without a decoder, tokens decode to their raw vocabulary strings, joined by spaces.
        self._joiner = b"" if spec["decoder"] else b" "
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in {**model["vocab"], **added}.items()
        }
        if spec["decoder"]:
            for token, token_id in model["vocab"].items():
                id_to_bytes[token_id] = token.translate(_TO_LATIN_1).encode("latin-1")
        self.mark_ids = {
            marker: max(id_to_bytes) + 1 + i for i, marker in enumerate(marks)
        }
        id_to_bytes.update(
            {token_id: marker.encode() for marker, token_id in self.mark_ids.items()}
        )
        self.size = max(id_to_bytes) + 1
        entries = [
            id_to_bytes[i] + self._joiner if i in id_to_bytes else b""
            for i in range(self.size + 1)
        ]
        self._token_bytes = np.frombuffer(b"".join(entries), np.uint8)
        self._token_offsets = lengths_to_offsets([len(entry) for entry in entries])

    def encode(self, text: Column | str = "text") -> Column:
        """Encode each full text as token ids. Null or empty text gives an empty array."""
        codec_bc = broadcast_model(self)
        return apply_text_kernel(
            lambda texts: to_list_array(*codec_bc.value.ids_of(texts)),
            "array<int>",
            text,
        )

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode each array of token ids to text, keeping special tokens.

        A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8
        is replaced with U+FFFD.
        """
        codec_bc = broadcast_model(self)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            return codec_bc.value.texts_of(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )

        return F.arrow_udf(decode_batch, "string")(ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        codec_bc = broadcast_model(self)

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            encoded = codec_bc.value.ids_of(texts)
            columns = [to_list_array(*encoded), codec_bc.value.texts_of(*encoded)]
            return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

        return apply_text_kernel(
            round_trip_batch, "struct<ids: array<int>, decoded: string>", text
        )

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch as flat token ids and row offsets. Kernel for :meth:`encode`."""
        return encode_by_word(texts, self._words)

    def texts_of(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode flat token ids and row offsets to strings. Kernel for :meth:`decode`."""
        lookup_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, byte_offsets = to_ragged_bytes(
            to_binary_array(self._token_bytes, self._token_offsets).take(lookup_ids)
        )
        raw_texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        texts = [
            text.removesuffix(self._joiner).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._special_starts.isdisjoint(text):
            return self._encode_plain(text)
        return b"".join(
            (
                pack_token_ids([self._special[part]])
                if part in self._special
                else self._encode_plain(part)
            )
            for part in self._special_pattern.split(text)
        )

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self._units.__getitem__, self._splitter.units(text)))

    def _encode_unit(self, pre_token: str) -> bytes:
        symbols = _to_symbols(pre_token.encode().decode("latin-1"), self._marks_ends)
        return pack_token_ids(self._encoder.encode(symbols))


class _PreTokenizer:
    """Normalizes text and splits it into pre-tokens, whose boundaries merges never cross.

    Latin text is handled in Python. All other text goes through the library's normalizer and
    pre-tokenizer, which may use a different Unicode version than Python does.
    """

    def __init__(self, spec: dict):
        steps = _get_stage_steps(spec["normalizer"], "normalizers")
        self._lower = {"type": "Lowercase"} in steps
        self._one_space = _COLLAPSE_WHITESPACE_NORMALIZER in steps
        first_step = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")[0]
        self._pattern = regex.compile(
            first_step.get("pattern", {}).get("Regex", BYTE_LEVEL_PATTERN)
        )
        empty_vocab = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = Tokenizer.from_str(json.dumps(spec | empty_vocab))

    def units(self, text: str) -> list[str]:
        if text.isascii() or max(text) < _FIRST_NON_LATIN_CHAR:
            if self._one_space and ("  " in text or not text.isprintable()):
                text = _WHITESPACE_PATTERN.sub(" ", text)
            return self._pattern.findall(text.lower() if self._lower else text)
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [
            token.translate(_TO_LATIN_1).encode("latin-1").decode()
            for token, _ in pre_tokens
        ]


def _to_symbols(latin_1: str, ends_word: bool) -> str:
    return (
        latin_1[:-1] + chr(ord(latin_1[-1]) + _WORD_END_SHIFT) if ends_word else latin_1
    )


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` for settings that would make token ids differ from the library's."""
    model = spec["model"]
    *splits, byte_level = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers") or [
        {}
    ]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    normalizers = [
        {"type": "NFC"},
        _COLLAPSE_WHITESPACE_NORMALIZER,
        {"type": "Lowercase"},
    ]
    checks = {
        "model": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "normalizer": all(
            s in normalizers
            for s in _get_stage_steps(spec["normalizer"], "normalizers")
        ),
        "pre_tokenizer": byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and len(splits) + byte_level.get("use_regex", True) == 1
        and all(s.get("behavior") == "Removed" and s.get("invert") for s in splits),
        "added_tokens": not any(
            " " in token["content"] or any(map(token.get, unsupported_flags))
            for token in spec["added_tokens"]
        ),
        "decoder": not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        section for section, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(
            f"the tokenizer has unsupported settings in: {', '.join(unsupported)}"
        )
