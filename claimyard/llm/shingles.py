"""Build sets of 64-bit word shingle hashes and order them by corpus-wide document frequency."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from claimyard.llm.arrays import (
    extend_hashes,
    lengths_to_offsets,
    split_batches,
    sorted_distinct,
    split_words,
)
from claimyard.llm.sums import sum_over_partitions

_BATCH_BYTES = 1 << 20


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct ``width``-word shingle hashes. A shorter text forms a single shingle."""
    words = split_words(texts)
    ngram_hashes = [words.hashes[words.codes]]
    for length in range(1, width):
        ngram_hashes.append(
            extend_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][length:])
        )
    for start, num_words in zip(
        lengths_to_offsets(words.per_text).tolist(), words.per_text.tolist()
    ):
        length = min(max(num_words, 1), width)
        yield sorted_distinct(
            ngram_hashes[length - 1][start : start + num_words - length + 1]
        )


def compute_shingle_prefixes(
    docs: DataFrame, width: int, *, percent: int, extra: int, counters: int
) -> DataFrame:
    """Return (doc_id, size, digest, prefix) for each document's shingle set.

    The prefix holds the rarest ``percent`` % of the shingles plus ``extra`` more, rarest first. Document frequencies
    are counted over all documents in a hash table with ``counters`` buckets.
    """

    def to_bucket_indices(shingles: np.ndarray) -> np.ndarray:
        return (shingles % np.uint64(counters)).view(np.int64)

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(counters, np.int64)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            np.add.at(
                counts,
                to_bucket_indices(
                    np.concatenate(list(shingle_sets(batch["text"], width)))
                ),
                1,
            )
        return counts

    doc_freqs = sum_over_partitions(
        docs.select("text"), count_doc_frequencies, counters, np.int64
    )
    log_freqs_broadcast = docs.sparkSession.sparkContext.broadcast(
        (1000 * np.log2(1 + doc_freqs - doc_freqs.min())).astype(np.uint16)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        order = np.argsort(
            log_freqs_broadcast.value[to_bucket_indices(shingles)], kind="stable"
        )
        return shingles[order[: len(shingles) * percent // 100 + extra]].view(np.int64)

    def build_prefix_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            doc_shingles = list(shingle_sets(batch["text"], width))
            columns = {
                "doc_id": batch["doc_id"],
                "size": pa.array(
                    [len(shingles) for shingles in doc_shingles], pa.int64()
                ),
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
                    pa.binary(),
                ),
                "prefix": pa.array(
                    [select_prefix(shingles) for shingles in doc_shingles],
                    pa.list_(pa.int64()),
                ),
            }
            yield pa.record_batch(columns)

    return docs.mapInArrow(
        build_prefix_rows,
        "doc_id bigint, size bigint, digest binary, prefix array<bigint>",
    )


def overlaps(pairs: DataFrame, width: int) -> DataFrame:
    """Map (left, right, left_text, right_text) to (left, right, common, union): full-set intersection and union sizes."""

    def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            split_batches(batches, "left_text", _BATCH_BYTES),
            "right_text",
            _BATCH_BYTES,
        ):
            set_pairs = list(
                zip(
                    shingle_sets(batch["left_text"], width),
                    shingle_sets(batch["right_text"], width),
                )
            )
            intersection_sizes = np.array(
                [
                    len(np.intersect1d(left, right, assume_unique=True))
                    for left, right in set_pairs
                ]
            )
            union_sizes = (
                np.array([len(left) + len(right) for left, right in set_pairs])
                - intersection_sizes
            )
            yield pa.record_batch(
                {
                    "left": batch["left"],
                    "right": batch["right"],
                    "common": intersection_sizes,
                    "union": union_sizes,
                }
            )

    return pairs.mapInArrow(
        compute_overlaps, "left bigint, right bigint, common bigint, union bigint"
    )
