"""Tests for fuzzy line deduplication, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from claimyard.llm import queries
from claimyard.llm.line_dedup import LineDedup
from claimyard.llm.line_shingles import LineShingler, min_symmetric_difference
from tests.builders import create_df, read_table
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    find_similarity_components,
)

LETTERS = "a b c d e f g h i j k l m n o p q r s t u v w x y z"


def brute_force_line_dedup(rows: list[tuple], width: int = 8) -> list[tuple]:
    """Return (doc_id, line_no, keep_doc_id, keep_line_no) for each duplicate line."""
    shingle_sets = {
        (doc_id, line_no): {
            line[i : i + width] for i in range(max(1, len(line) - width + 1))
        }
        - {""}
        for doc_id, text in rows
        for line_no, line in enumerate(
            (line.strip(" \t\v\f\r") for line in text.split("\n")), 1
        )
    }
    return sorted(
        (*line_key, *keep_key)
        for line_key, keep_key in find_similarity_components(shingle_sets, 80).items()
        if line_key != keep_key
    )


@pytest.mark.parametrize("few_lines", [3, 1000])
def test_matches_brute_force_with_enough_bands(spark, written_plans, few_lines):
    lines = [
        apply_random_edits(generate_text(size, size), variant, variant % 4)
        for size in (6, 15, 30, 60)
        for variant in range(30)
    ]
    lines += [
        generate_text(1, 120)[start : start + 200] for start in range(400, 0, -20)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::25])) for doc_id in range(25)]
    dedup = LineDedup(LineShingler(bands=16, band_hashes=2), few_lines=few_lines)
    duplicates_df = dedup.repeated_lines(create_documents_df(spark, rows))
    assert sorted(duplicates_df.collect()) == brute_force_line_dedup(rows)
    assert written_plans and not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow", "".join(written_plans)
    )


@pytest.mark.parametrize(
    "shingles", [LineShingler(), LineShingler(bands=5, band_hashes=3)]
)
def test_quick_buckets_match_full_buckets_or_are_null(spark, shingles):
    texts = [
        "=" * 5_000,
        "ab " * 900,
        "x",
        *(generate_text(num_words, num_words) for num_words in range(1, 600, 2)),
    ]
    lines_df = create_df(spark, "node bigint, line string", enumerate(texts))
    all_bands_df = lines_df.selectExpr(
        "*", f"sequence(0, {shingles.bands - 1}) AS bands"
    )
    quick_buckets, full_buckets = (
        {(node, band): bucket for node, band, bucket in buckets_df.collect()}
        for buckets_df in (
            shingles.quick_buckets(lines_df),
            shingles.full_buckets(all_bands_df),
        )
    )
    unresolved_keys = {key for key, bucket in quick_buckets.items() if bucket is None}
    assert quick_buckets.keys() >= full_buckets.keys() and all(
        quick_buckets[key] == full_buckets[key]
        for key in quick_buckets.keys() - unresolved_keys
    )
    assert {0, 1} <= {node for node, _ in unresolved_keys} and len(
        unresolved_keys
    ) < 0.03 * len(quick_buckets)


def test_signature_plan_hashes_each_shingle_once_and_shuffles_only_lines(
    spark, written_plans
):
    original_conf = spark.conf.getAll
    LineDedup().repeated_lines(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id, 80)) for doc_id in range(4)]
        )
    )
    signature_plan = next(plan for plan in written_plans if "hash(substring(" in plan)
    assert signature_plan.count("hash(substring(") == 1
    assert "Exchange" not in signature_plan[: signature_plan.index("hash(substring(")]
    assert spark.conf.getAll == original_conf


def test_high_frequency_line_matches_its_near_duplicate(spark):
    line = generate_text(3, 60)
    rows = [(0, f"{line}!"), *((doc_id, f"{line}\n{line}") for doc_id in range(1, 150))]
    assert sorted(
        LineDedup().repeated_lines(create_documents_df(spark, rows)).collect()
    ) == brute_force_line_dedup(rows)


def test_bitmaps_give_lower_bound_on_symmetric_difference(spark):
    texts = [
        "x",
        "=" * 900,
        *(
            apply_random_edits(generate_text(size, size), variant, variant)
            for size in (9, 60, 2_000)
            for variant in range(5)
        ),
    ]
    bitmaps_df = LineShingler().bitmaps(
        create_df(spark, "node bigint, line string", enumerate(texts))
    )
    pairs_df = bitmaps_df.toDF("left", "count", "one").crossJoin(
        bitmaps_df.drop("count").toDF("right", "other")
    )
    rows = pairs_df.select(
        "left",
        "right",
        "count",
        min_symmetric_difference(pairs_df["one"], pairs_df["other"]),
    ).collect()
    shingles = [
        [text[i : i + 8] for i in range(max(1, len(text) - 7))] for text in texts
    ]
    assert len(rows) == len(texts) ** 2
    for left, right, count, lower_bound in rows:
        assert count == len(shingles[left]) and lower_bound <= len(
            set(shingles[left]) ^ set(shingles[right])
        )


def test_dissimilar_lines_are_pruned_before_pairwise_verification(spark, monkeypatch):
    verified_pair_counts = []
    original_verify = LineDedup._verify

    def verify_spy(self, pairs, texts):
        verified_pair_counts.append(pairs.count())
        return original_verify(self, pairs, texts)

    monkeypatch.setattr(LineDedup, "_verify", verify_spy)
    rows = [
        (seed, f"{generate_text(0, 100, LETTERS)} {generate_text(seed, 25, LETTERS)}")
        for seed in range(1, 17)
    ]
    assert (
        LineDedup().repeated_lines(create_documents_df(spark, rows)).collect()
        == brute_force_line_dedup(rows)
        == []
    )
    assert 0 < sum(verified_pair_counts) < len(rows)


def test_repetitive_lines_match_regardless_of_length(spark):
    rows = [(1, "=" * 10 + "\n" + "ab " * 5_000), (2, "ab " * 6 + "\n" + "=" * 9_000)]
    assert sorted(
        LineDedup().repeated_lines(create_documents_df(spark, rows)).collect()
    ) == [(2, 1, 1, 2), (2, 2, 1, 1)]


def test_default_bands_have_high_recall_at_threshold(spark):
    original_lines = [
        generate_text(seed, 60, LETTERS).replace(" ", "_")[:107] for seed in range(1000)
    ]
    rows = [
        (doc_id, f"{line}\n{line[:87]}") for doc_id, line in enumerate(original_lines)
    ]
    duplicates = LineDedup().repeated_lines(create_documents_df(spark, rows)).collect()
    assert all(row == (row.doc_id, 2, row.doc_id, 1) for row in duplicates)
    assert LineShingler().recall(0.8) > 0.98 and len(duplicates) > 965


def test_handles_edge_case_documents(spark, without_broadcasts):
    long_line = generate_text(2, 15_000)
    rows = [
        (1, "menu\n\nmenu\r\n \nMenu\n"),
        (2, "menu"),
        (3, None),
        (4, ""),
        (5, f"{long_line}\n😀"),
        (6, f"😀\n{long_line} and more\nend"),
        (7, "once\nonce"),
        (7, "once\nonce"),
        (None, "menu\nend"),
    ]
    cleaned_rows = (
        LineDedup().drop_repeated_lines(create_documents_df(spark, rows)).collect()
    )
    assert Counter(
        (doc_id, text, *removed_lines) for doc_id, text, removed_lines in cleaned_rows
    ) == Counter(
        [
            (1, "menu\n\n \nMenu\n", 3),
            (2, "", 1),
            *rows[2:5],
            (6, "end", 1, 2),
            (7, "once", 2),
            (7, "once", 2),
            rows[8],
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        LineDedup().drop_repeated_lines(create_documents_df(spark, [])).collect() == []
    )


def test_corpus_matches_brute_force(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table(data_root / "sf0.001", "documents").to_pylist()
    }
    expected_duplicates = {
        row[:2] for row in brute_force_line_dedup(list(texts.items()))
    }
    rows = queries.line_dedup(spark, str(data_root / "sf0.001")).collect()
    assert {
        (row.doc_id, line_no) for row in rows for line_no in row.removed_lines
    } == expected_duplicates
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        lines = enumerate(texts[row.doc_id].split("\n"), 1)
        expected_text = "\n".join(
            line for line_no, line in lines if line_no not in row.removed_lines
        )
        assert (row.n_chars, row.text_sha256) == (
            len(expected_text),
            hashlib.sha256(expected_text.encode()).hexdigest(),
        )
