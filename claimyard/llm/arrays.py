"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """The concatenated words of several texts, dictionary-encoded as indices into an array of distinct word hashes."""

    codes: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on ASCII whitespace. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        hashes,
        word_lists.value_lengths().fill_null(0).to_numpy(),
    )


def extend_hashes(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one word."""
    # The multipliers and shifts come from the SplitMix64 generator.
    mixed = sequence_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique`` for the many short arrays in a batch."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_size(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size is at most ``limit`` plus the size of their last item."""
    offsets = lengths_to_offsets(sizes)[:-1]
    boundaries = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*boundaries, len(offsets)]))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    Both the JVM and Python hold off-heap buffers sized for their largest batch, and retain them across jobs.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 8 << 20)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into about ``max_bytes`` of ``column`` each, to bound derived arrays. Values are never split.

    Workers are reused across tasks, so unused Arrow memory is released to the OS after each batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[span] for span in slice_by_size(sizes, max_bytes))
        pa.default_memory_pool().release_unused()


def compress(values: np.ndarray) -> bytes:
    """Compress a 1-D array with zstd. Bytes are first grouped by significance, which improves the compression ratio."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def decompress(data: bytes, dtype: type) -> np.ndarray:
    """Restore an array from the output of ``compress``."""
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8
    )
    return (
        np.stack(list(byte_planes.reshape(np.dtype(dtype).itemsize, -1)), axis=1)
        .view(dtype)
        .ravel()
    )
