"""Byte-pair encoding and decoding of whole documents, without a shuffle.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers. Every input row produces one output
row, including duplicate rows and rows with a null doc_id. Null text and null ids are treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.llm.arrays import split_batches
from claimyard.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer

# Larger batches repeat less merge work for recurring words, but a batch needs about 12x its size in memory.
_BATCH_BYTES = 8 << 20


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document and return (doc_id, ids)."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        lambda batches: encode_batches(batches, tokenizer), "doc_id bigint, ids binary"
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode (doc_id, ids) rows to (doc_id, text). Special tokens are rendered as text."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns("ids") for batch in _decode_batches(batches, tokenizer)
        )

    return encoded.select(F.col("doc_id").cast("bigint"), "ids").mapInArrow(
        decode_partition, "doc_id bigint, text string"
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return (doc_id, ids, text), where text is decoded from the ids to show the document as a model would see it."""

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_batches(encode_batches(batches, tokenizer), tokenizer)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        round_trip_partition, "doc_id bigint, ids binary, text string"
    )


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary column."""
    return (F.octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("bigint")


def encode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's (doc_id, text) batches into (doc_id, ids) batches."""
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        ids = pa.array(tokenizer.encode(batch["text"].to_pylist()), pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _decode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids", _BATCH_BYTES):
        yield batch.append_column(
            "text", pa.array(tokenizer.decode(batch["ids"].to_pylist()), pa.string())
        )
