"""Tests for exact deduplication, checked against a brute-force group-by on the full text."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from claimyard.llm import queries
from claimyard.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    MIN_CHUNK_BYTES,
    chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.builders import evaluate_column_function
from tests.llm.corpus import create_documents_df, generate_text

LONG_TEXT = generate_text(
    1, 30_000, "a b c d e f g h i j k l m n o p q r s t u v w x y z é ß 中"
)
ROWS = [
    (1, "a b"),
    (2, " a\t\r\n\v\fb"),
    (3, "A b"),
    (4, "a\xa0b"),
    (5, None),
    (6, ""),
    (7, "  "),
    (8, LONG_TEXT),
    (9, LONG_TEXT.replace(" ", "\n")),
    (10, LONG_TEXT + "!"),
    (11, LONG_TEXT[60_000:] + LONG_TEXT[:60_000]),
    (12, "😀 x"),
    (12, "😀 x"),
    (13, "😀x "),
    (None, "a                b"),
    *[(doc_id, "very common") for doc_id in range(100, 400)],
]


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
                (-len(text or ""), doc_id)
            )
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize(
    "bits", [64, 1], ids=["distinct fingerprints", "clashing fingerprints"]
)
def test_edge_case_documents_match_brute_force(spark, written_plans, bits):
    assert sorted(
        find_exact_duplicates(
            create_documents_df(spark, ROWS), fingerprint_bits=bits
        ).collect()
    ) == brute_force_exact_dedup(ROWS)
    assert written_plans and not re.search(
        "Python|InPandas|InArrow", "".join(written_plans)
    )


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(
    spark, without_broadcasts
):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 3, 4, 7, 8, 10, 11, 12, None, 100]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_chunks_are_size_bounded_and_stable_under_insertion(spark):
    original_chunks, edited_chunks, uniform_chunks = evaluate_column_function(
        spark, chunks, [LONG_TEXT, "inserted " + LONG_TEXT, "a" * 20_000]
    )
    assert "".join(original_chunks).encode("latin-1") == LONG_TEXT.encode()
    assert all(
        MIN_CHUNK_BYTES <= len(chunk) <= MAX_CHUNK_BYTES
        for chunk in original_chunks[:-1] + uniform_chunks[:-1]
    )
    assert (
        len(original_chunks) > 50
        and len(set(original_chunks) - set(edited_chunks)) <= 2
    )


def test_corpus_matches_reference_sql_and_brute_force(spark, corpus_dir, texts):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        sql_rows = connection.sql(queries.EXACT_DEDUP_SQL).fetchall()
    assert (
        sorted(queries.exact_dedup(spark, corpus_dir).collect())
        == sorted(sql_rows)
        == brute_force_exact_dedup(texts.items())
    )
