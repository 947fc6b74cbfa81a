"""Encode and decode batches of texts with a BPE vocabulary in the ``tokenizers`` package's file format."""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimyard.llm.arrays import lengths_to_offsets, slice_by_size
from claimyard.llm.merge_trees import MergeTable
from claimyard.llm.pretokenize import lowered_words, spaced_words

# Token ids are stored in the format that trainers memory-map: little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SPLIT_CHARACTERS = 1 << 18

# The two supported normalization and pre-tokenization configurations, as they appear in a tokenizer file.
_BYTE_LEVEL_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_LEVEL_PRETOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {**_BYTE_LEVEL_PRETOKENIZER, "use_regex": False},
    ],
}


class Tokenizer:
    """Produces the same ids as the ``tokenizers`` package, without adding special tokens, truncating or padding."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        self._split = _select_pretokenizer(config)
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            {
                (vocab[left], vocab[right]): vocab[left + right]
                for left, right in merge_pairs
            }
        )

        byte_chars = _bytes_to_unicode()
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in byte_chars], np.int32
        )

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = {
            content: np.array(token_id, TOKEN_ID_DTYPE).tobytes()
            for content, token_id in added_tokens.items()
        }
        longest_first_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first_pattern or '(?!)'})")

        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }
        for token, token_id in vocab.items():
            token_text = (
                token.removesuffix(word_suffix) + " "
                if word_suffix and token.endswith(word_suffix)
                else token
            )
            id_to_bytes.setdefault(
                token_id,
                token_text.translate(char_to_byte).encode("latin-1", "replace"),
            )
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> Tokenizer:
        """Load a tokenizer file from ``directory`` (default ``$TOKENIZER_DIR``). Executors do not need the file."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_bytes()
            )
        )

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Encode each text as token ids. Null texts yield no ids, and special token strings map to their own ids."""
        split_texts = [self._added_pattern.split(text or "") for text in texts]
        ordinary_ids = iter(
            self._encode_ordinary(
                [segment for segments in split_texts for segment in segments[::2]]
            )
        )
        return [
            b"".join(
                self._added[segment] if i % 2 else next(ordinary_ids)
                for i, segment in enumerate(segments)
            )
            for segments in split_texts
        ]

    def decode(self, encoded: Sequence[bytes | None]) -> list[str]:
        """Decode ids to text. Unknown ids are skipped, invalid UTF-8 becomes U+FFFD and word suffixes become spaces."""
        ids = np.frombuffer(b"".join(filter(None, encoded)), TOKEN_ID_DTYPE)
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        token_counts = [
            len(id_bytes or b"") // TOKEN_ID_DTYPE.itemsize for id_bytes in encoded
        ]
        return [
            text_bytes.decode(errors="replace")
            for text_bytes in _concat_runs(token_bytes, token_counts)
        ]

    def _encode_ordinary(self, texts: list[str]) -> list[bytes]:
        """Encode texts that contain no special tokens, applying BPE merges once per distinct word in the batch."""
        chunks = [
            self._split(texts[span])
            for span in slice_by_size([len(text) for text in texts], _SPLIT_CHARACTERS)
        ]
        words = (
            pa.chunked_array([chunk_words for chunk_words, _ in chunks], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        word_counts = [count for _, chunk_counts in chunks for count in chunk_counts]
        return _concat_runs(
            self._encode_words(words.dictionary).take(words.indices), word_counts
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        ids, offsets = self._merges.apply(symbols, offsets)
        byte_offsets = (offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(ids.astype(TOKEN_ID_DTYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _select_pretokenizer(
    config: dict,
) -> Callable[[Sequence[str]], tuple[pa.Array, np.ndarray]]:
    model = config["model"]
    pipeline = (config["normalizer"], config["pre_tokenizer"])
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        token["normalized"] and config["normalizer"] for token in config["added_tokens"]
    ]
    if model["type"] == "BPE" and not any(unsupported_options):
        if pipeline == (None, _BYTE_LEVEL_PRETOKENIZER):
            return spaced_words
        if pipeline == (_LOWERCASE_NORMALIZER, _WORD_LEVEL_PRETOKENIZER):
            return lowered_words
    raise ValueError(
        "only plain byte-level BPE and lower-case BPE with word ends are supported"
    )


def _bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_code_points = itertools.count(0x100)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _concat_runs(values: pa.Array, run_lengths: Sequence[int]) -> list[bytes]:
    """Concatenate each run of consecutive values of an unsliced binary array."""
    if not len(values):
        return [b""] * len(run_lengths)
    _, offsets, data = values.buffers()
    run_offsets = np.frombuffer(offsets, np.int32, len(values) + 1)[
        lengths_to_offsets(run_lengths)
    ].tolist()
    return [
        data[start:end].to_pybytes() for start, end in itertools.pairwise(run_offsets)
    ]
