"""Tests for splitting documents into pieces and bin-packing the pieces into sequences."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

from claimyard.llm import packing, queries
from claimyard.llm.queries import WORD_TOKENIZER_FILE
from tests.builders import create_df
from tests.llm.corpus import create_documents_df, generate_text
from tests.llm.test_bpe import token_ids_to_bytes, both, encode_with_reference_tokenizer

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def validate_and_group_sequences(rows: list, capacity: int) -> list[list]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return list(sequences.values())


def expected_pieces(doc_id: int | None, text: str | None, capacity: int) -> list[tuple]:
    ids = [*encode_with_reference_tokenizer(WORD_TOKENIZER_FILE, text), 0]
    pieces_by_start = {
        start: ids[start : start + capacity] for start in range(0, len(ids), capacity)
    }
    return [
        (doc_id, start // capacity, start, len(piece), token_ids_to_bytes(piece))
        for start, piece in pieces_by_start.items()
    ]


def pack_lengths(
    spark, lengths: list[int | None], num_partitions: int = 1, **options
) -> list:
    pieces_df = create_df(
        spark,
        PIECE_SCHEMA,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )
    return packing.pack_pieces(
        pieces_df.repartition(num_partitions), **options
    ).collect()


def test_assigns_piece_to_best_fit_bin(spark):
    sequences = validate_and_group_sequences(
        pack_lengths(spark, [14, 11, 8, 1], capacity=20), 20
    )
    assert sorted([row.length for row in sequence] for sequence in sequences) == [
        [11, 8, 1],
        [14],
    ]


def test_underfilled_bins_are_merged_hierarchically_across_groups(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 9) for _ in range(600)]

    def pack_doc_ids(num_partitions: int) -> list[list[int]]:
        rows = pack_lengths(
            spark, lengths, num_partitions, capacity=500, group_items=16
        )
        return sorted(
            [row.doc_id for row in sequence]
            for sequence in validate_and_group_sequences(rows, 500)
        )

    sequences = pack_doc_ids(1)
    assert sorted(sum(sequences, [])) == list(range(600))
    assert len(sequences) <= math.ceil(sum(lengths) / 500) + 1
    assert pack_doc_ids(5) == sequences


def test_pieces_over_half_capacity_are_not_merged_into_one_group(spark):
    assert (
        len(
            validate_and_group_sequences(
                pack_lengths(spark, [6] * 100, capacity=10, group_items=10), 10
            )
        )
        == 100
    )


def test_pieces_with_invalid_length_are_left_unassigned(spark):
    rows = pack_lengths(spark, [None, -1, 11, 10], capacity=10)
    assert {row.doc_id: row.offset for row in rows} == {0: None, 1: None, 2: None, 3: 0}


def test_edge_case_documents_are_split_packed_and_assembled_without_loss(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, generate_text(0, 9000)),
        (None, "b"),
        (6, "c"),
        (6, "c"),
    ]
    pieces_df = packing.split_documents(
        create_documents_df(spark, rows), both(WORD_TOKENIZER_FILE)[0], capacity=16
    )
    conflicting_columns_df = pieces_df.selectExpr(
        "*", "'x' AS item", "'x' AS bin", "'x' AS offset"
    )
    packed_df = packing.pack_pieces(conflicting_columns_df, capacity=16)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        piece for row in rows for piece in expected_pieces(*row, 16)
    )
    assert {(row.item, row.bin) for row in packed_rows} == {("x", "x")}
    expected_sequences = {
        pieces[0].sequence_id: b"".join(piece.ids for piece in pieces)
        for pieces in validate_and_group_sequences(packed_rows, 16)
    }
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_packing_plan(create_documents_df(spark, [])).collect() == []


def test_corpus_sequence_count_is_near_optimal(spark, corpus_dir, texts):
    rows = queries.best_fit_packing(spark, corpus_dir).collect()
    pieces = [
        piece
        for document in texts.items()
        for piece in expected_pieces(*document, 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert len(validate_and_group_sequences(rows, 2048)) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 2048
    )
