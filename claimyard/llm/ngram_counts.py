"""Compute exact corpus-wide n-gram counts and return them to the document blocks that need them.

No task holds the full count table. Each block sends its distinct n-grams, with their counts in its training texts, to
shards that are range-partitioned by 64-bit n-gram hash, and each shard responds with the totals in the same order. A
very frequent n-gram therefore costs one entry per block. The number of shards scales with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.llm.arrays import (
    compress,
    decompress,
    extend_hashes,
    lengths_to_offsets,
    split_batches,
    split_words,
)

# Sentinel tokens that delimit each text. They are the first entries of every vocabulary and serve as their own hashes.
START, END = 0, 1

_BLOCK_SCHEMA = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, tokens binary, vocabulary binary"
_ROUTING_KEY_SCHEMA = "block bigint, n int, shard bigint"
_COUNTS_SCHEMA = "small array<tinyint>, large array<bigint>"

# Most counts are encoded in one byte. This escape value means the actual count is the next entry in ``large``.
_LARGE_COUNT_THRESHOLD = 127


@dataclass(frozen=True)
class TokenBlock:
    """A batch of documents stored as one token stream. Tokens index into a block-local vocabulary of word hashes."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def read(cls, blocks: pa.RecordBatch | pa.Table, row_index: int) -> TokenBlock:
        """Deserialize one row of the ``tokenize_to_blocks`` output."""
        return cls(
            blocks["doc_ids"][row_index].values,
            blocks["training"][row_index].values.to_numpy(zero_copy_only=False),
            blocks["lengths"][row_index].values.to_numpy(),
            decompress(blocks["tokens"][row_index].as_py(), np.int32),
            decompress(blocks["vocabulary"][row_index].as_py(), np.uint64),
        )

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (sorted distinct n-gram hashes, end positions, hash index per position) for n from 1 to ``order``."""
        unique_hashes, vocab_indices = np.unique(self.vocabulary, return_inverse=True)
        yield unique_hashes, np.arange(len(self.tokens)), vocab_indices[self.tokens]
        hashes = self.vocabulary[self.tokens]
        is_complete = np.ones(len(self.tokens), bool)
        for _ in range(1, order):
            hashes = extend_hashes(np.roll(hashes, 1), self.vocabulary[self.tokens])
            is_complete = np.roll(is_complete, 1) & (self.tokens != START)
            unique_hashes, hash_indices = np.unique(
                hashes[is_complete], return_inverse=True
            )
            yield unique_hashes, np.flatnonzero(is_complete), hash_indices


def tokenize_to_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize (doc_id, text, training) rows into numbered blocks. Materialize the result before reusing it."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", block_bytes):
            words = split_words(batch["text"])
            boundaries = np.repeat(lengths_to_offsets(words.per_text), 2)[1:-1]
            tokens = np.insert(
                words.codes + 2, boundaries, np.tile([START, END], len(batch))
            )
            doc_columns = {
                "doc_ids": batch["doc_id"],
                "training": batch["training"],
                "lengths": pa.array(words.per_text + 2, pa.int64()),
            }
            columns = {
                name: pa.ListArray.from_arrays([0, len(batch)], values)
                for name, values in doc_columns.items()
            }
            vocabulary = np.concatenate(
                [np.array([START, END], np.uint64), words.hashes]
            )
            yield pa.record_batch(
                {
                    **columns,
                    "tokens": [compress(tokens)],
                    "vocabulary": [compress(vocabulary)],
                }
            )

    return docs.mapInArrow(tokenize, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def compute_corpus_counts(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Return per-block count responses for ``read_counts``. Column new_words sums to the number of distinct words."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                yield from _build_count_requests(
                    TokenBlock.read(batch, row_index), block_id, order, num_shards
                )

    requests = blocks.mapInArrow(
        emit_requests, f"{_ROUTING_KEY_SCHEMA}, {_COUNTS_SCHEMA}, hashes binary"
    )
    return requests.groupBy("n", "shard").applyInArrow(
        _aggregate_count_requests,
        f"{_ROUTING_KEY_SCHEMA}, {_COUNTS_SCHEMA}, new_words bigint",
    )


def read_counts(responses: pa.Table) -> np.ndarray:
    """Return the corpus counts of one block's n-grams, in ``TokenBlock.ngrams`` order."""
    return _unpack_counts(
        responses.sort_by([("n", "ascending"), ("shard", "ascending")])
    )


def _build_count_requests(
    block: TokenBlock, block_id: int, order: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    is_training = np.repeat(block.training, block.lengths)
    for n, (hashes, end_positions, hash_indices) in enumerate(block.ngrams(order), 1):
        counts = np.bincount(
            hash_indices[is_training[end_positions]], minlength=len(hashes)
        )
        shard_ids = (
            (hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
        ).view(np.int64)
        shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        offsets = np.append(shard_starts, len(hashes)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets * hashes.itemsize), pa.py_buffer(hashes)]
        yield pa.record_batch(
            {
                "block": np.full(len(shard_starts), block_id, np.int64),
                "n": np.full(len(shard_starts), n, np.int32),
                "shard": shard_ids[shard_starts],
                **_pack_counts(counts, offsets),
                "hashes": pa.Array.from_buffers(
                    pa.binary(), len(shard_starts), buffers
                ),
            }
        )


def _aggregate_count_requests(requests: pa.Table) -> pa.Table:
    hashes = np.frombuffer(b"".join(requests["hashes"].to_numpy()), np.uint64)
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    totals = np.bincount(hash_indices, _unpack_counts(requests)).astype(np.int64)
    new_words = np.zeros(len(requests), np.int64)
    if requests["n"][0].as_py() == 1:
        new_words[0] = np.count_nonzero(totals[unique_hashes != START])
    routing_key = {name: requests[name] for name in ("block", "n", "shard")}
    offsets = lengths_to_offsets(pc.list_value_length(requests["small"]).to_numpy())
    return pa.table(
        {
            **routing_key,
            **_pack_counts(totals[hash_indices], offsets),
            "new_words": new_words,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> Mapping[str, pa.Array]:
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return {
        "small": pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.int8),
        ),
        "large": pa.ListArray.from_arrays(
            np.searchsorted(large_indices, offsets).astype(np.int32),
            counts[large_indices],
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = pc.list_flatten(table["small"]).to_numpy().astype(np.int64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = pc.list_flatten(
        table["large"]
    ).to_numpy()
    return counts
