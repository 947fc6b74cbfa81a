"""Pre-tokenize texts into the words within which BPE merges are applied.

Both supported patterns split between runs of letters, digits, whitespace and other characters, so the split points of
a whole batch are found by comparing each character's class with its neighbours'. Unicode tables come from the
``tokenizers`` package, whose Unicode version may differ from Python's.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from claimyard.llm.arrays import to_code_points, lengths_to_offsets

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)

# Contraction suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def spaced_words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the words and per-text word counts for the byte-level pattern, which attaches a space to the next word."""
    code_points = to_code_points("".join(texts))
    offsets = lengths_to_offsets([len(text) for text in texts])
    char_classes = _classify_code_points(code_points)
    text_starts, word_starts = _find_run_starts(char_classes, offsets)
    last_spaces = np.flatnonzero(
        (char_classes == _SPACE) & word_starts[1:] & ~text_starts[1:]
    )
    word_starts[last_spaces] = True
    word_starts[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    _merge_contractions(code_points, word_starts, text_starts)
    return _split_at_starts(code_points, word_starts, offsets)


def lowered_words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the words and per-text word counts for the lowercase pattern, which drops whitespace and splits digits."""
    texts = [_normalize_nfc(text) for text in texts]
    code_points = _lowercase_code_points(to_code_points("".join(texts)))
    offsets = lengths_to_offsets([len(text) for text in texts])
    char_classes = _classify_code_points(code_points)
    text_starts, word_starts = _find_run_starts(char_classes, offsets)
    word_starts[:-1] |= char_classes == _DIGIT
    _merge_contractions(code_points, word_starts, text_starts)
    non_space = char_classes != _SPACE
    spaces_before = np.searchsorted(np.flatnonzero(~non_space), offsets)
    return _split_at_starts(
        code_points[non_space],
        word_starts[np.append(non_space, True)],
        offsets - spaces_before,
    )


def _normalize_nfc(text: str) -> str:
    """Normalize to NFC and expand U+0130, the only capital letter whose lowercase form has two characters."""
    normalized = (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )
    return normalized.replace(
        "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "i\N{COMBINING DOT ABOVE}"
    )


def _distinct_code_points(code_points: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(code_points))


def _lowercase_code_points(code_points: np.ndarray) -> np.ndarray:
    alphabet = _distinct_code_points(code_points)
    lookup = np.zeros(alphabet.max(initial=0) + 1, "<u4")
    lookup[alphabet] = to_code_points(
        normalizers.Lowercase().normalize_str("".join(map(chr, alphabet)))
    )
    return lookup.take(code_points)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    alphabet = _distinct_code_points(code_points)
    characters = "".join(map(chr, alphabet))
    lookup = np.full(alphabet.max(initial=0) + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}"),
        (_DIGIT, r"\P{N}"),
        (_SPACE, r"\S"),
    ):
        lookup[
            to_code_points(
                normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                    characters
                )
            )
        ] = char_class
    return lookup.take(code_points)


def _find_run_starts(
    char_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of text starts and character-class run starts, each with an extra entry for the end."""
    text_starts = np.zeros(len(char_classes) + 1, bool)
    text_starts[offsets] = True
    run_starts = text_starts.copy()
    run_starts[1:-1] |= char_classes[1:] != char_classes[:-1]
    return text_starts, run_starts


def _merge_contractions(
    code_points: np.ndarray, word_starts: np.ndarray, text_starts: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & word_starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~text_starts[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        word_starts[matches + 1] = False
        word_starts[matches + 1 + len(suffix)] = True


def _split_at_starts(
    code_points: np.ndarray, word_starts: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    data = code_points.tobytes().decode("utf-32-le").encode()
    byte_offsets = np.flatnonzero(
        np.append((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, True)
    )
    word_offsets = np.flatnonzero(word_starts)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers), np.diff(
        np.searchsorted(word_offsets, offsets)
    )
