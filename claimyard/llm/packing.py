"""Pack tokenized documents into fixed-capacity training sequences using hierarchical best-fit bin packing."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.llm.bpe import encode_batches, token_count
from claimyard.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer
from claimyard.session import materialize

_PLACEMENT_SCHEMA = "item bigint, lot bigint, bin bigint, offset bigint, fill bigint"


def split_documents(
    docs: DataFrame, tokenizer: Tokenizer, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into (doc_id, piece, start, length, ids) rows.

    Only documents longer than ``capacity`` are split, into full pieces plus a remainder. A null or empty text yields
    one piece containing ``end_id``. Every row yields its own pieces, even if it is a duplicate or has a null doc_id.
    """
    end_token = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize
    schema = pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "ids": pa.binary()})

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(batches, tokenizer):
            pieces = [
                {
                    "doc_id": doc_id,
                    "piece": start // piece_bytes,
                    "ids": ids[start : start + piece_bytes],
                }
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(),
                    (ids.as_py() + end_token for ids in batch["ids"]),
                )
                for start in range(0, len(ids), piece_bytes)
            ]
            yield pa.RecordBatch.from_pylist(pieces, schema)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    start = F.col("piece").cast("bigint") * capacity
    return texts.mapInArrow(
        split_into_pieces, "doc_id bigint, piece int, ids binary"
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        token_count("ids").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    min_fill_ratio: float = 0.998,
    group_items: int = 20_000,
) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...), replacing any columns with those names.

    Pieces are hash-partitioned into groups of at most roughly ``group_items``, and each group is packed with best-fit
    decreasing. Bins that reach ``min_fill_ratio`` are final. The rest become the items of the next level, where sibling
    groups merge as far as ``group_items`` allows, until one group remains or no groups can merge. Only lengths are
    passed between levels, not piece contents. Offsets within a sequence are contiguous and start at 0.

    Ties are broken by a hash of doc_id and piece, so the same pieces are packed together under any input partitioning.
    A piece whose length is null, negative or greater than ``capacity`` gets a null sequence_id and offset.
    """
    content = F.struct(*pieces.drop("sequence_id", "offset").columns).alias("content")
    indexed_pieces = materialize(
        pieces.select(F.monotonically_increasing_id().alias("item"), content), "pieces"
    )
    items = indexed_pieces.select(
        "item",
        F.xxhash64("content.doc_id", "content.piece").alias("lot"),
        F.col("content.length").alias("length"),
    ).filter(F.col("length").between(0, capacity))

    def pack_group(group: pa.Table) -> pa.Table:
        return _best_fit_decreasing(group, capacity)

    levels: list[DataFrame] = []
    num_groups = _group_count(items, group_items)
    while True:
        grouped = items.withColumn("group", F.pmod("lot", F.lit(num_groups))).groupBy(
            "group"
        )
        levels.append(
            materialize(grouped.applyInArrow(pack_group, _PLACEMENT_SCHEMA), "bins")
        )
        underfilled_bins = levels[-1].filter(
            (F.col("item") == F.col("bin"))
            & (F.col("fill") < min_fill_ratio * capacity)
        )
        items = underfilled_bins.select("item", "lot", F.col("fill").alias("length"))
        if (
            num_groups == 1
            or (next_num_groups := _group_count(items, group_items)) == num_groups
        ):
            break
        num_groups = next_num_groups

    placements = functools.reduce(
        _compose_placements,
        (level.select("item", "bin", "offset") for level in reversed(levels)),
    )
    return indexed_pieces.join(placements, "item", "left").select(
        "content.*", F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces, which must include their ids, into (sequence_id, ids, doc_ids, offsets) rows."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _group_count(items: DataFrame, group_items: int) -> int:
    """Return the number of groups, rounded up to a power of two so each group nests in one group of the next level."""
    return 1 << (max(items.count() - 1, 0) // group_items).bit_length()


def _best_fit_decreasing(group: pa.Table, capacity: int) -> pa.Table:
    """Assign each item, longest first, to the fullest bin that fits it. A bin's id is the id of its first item."""
    group = group.sort_by(
        [("length", "descending"), ("lot", "ascending"), ("item", "ascending")]
    )
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r free slots.
    bin_ids, offsets, fill_by_bin = [], [], {}
    for item, length in zip(group["item"].to_pylist(), group["length"].to_pylist()):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        fill_by_bin[bin_id] = capacity - free_space + length
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    placements = {
        "bin": bin_ids,
        "offset": offsets,
        "fill": [fill_by_bin[bin_id] for bin_id in bin_ids],
    }
    return pa.table({"item": group["item"], "lot": group["lot"], **placements})


def _compose_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Remap the bin and offset of each lower-level item whose bin was repacked at the upper level."""
    joined = lower.join(upper.toDF("bin", "outer_bin", "shift"), "bin", "left")
    offset = F.col("offset") + F.coalesce("shift", F.lit(0))
    return joined.select(
        "item", F.coalesce("outer_bin", "bin").alias("bin"), offset.alias("offset")
    )
