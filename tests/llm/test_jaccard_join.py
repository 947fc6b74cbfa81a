"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import pytest

from claimyard.llm import jaccard_join, queries
from claimyard.llm.jaccard_join import JaccardJoin
from tests.builders import create_df
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    find_similarity_components,
    split_words,
)


def brute_force_jaccard_clusters(
    rows: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        return {
            tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
        } - {()}

    shingle_sets = {
        doc_id: build_shingles(split_words(text))
        for doc_id, text in rows
        if doc_id is not None
    }
    components = find_similarity_components(shingle_sets, threshold_percent)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id, _ in rows
        if doc_id is not None
    )


def build_near_threshold_rows() -> list[tuple]:
    """Build near-duplicate groups, a chain of sliding windows, texts with a shared prefix and edge cases."""
    texts = [
        apply_random_edits(generate_text(size, size), variant, variant % 5)
        for size in (4, 9, 20, 45, 100, 200)
        for variant in range(25)
    ]
    source_words = generate_text(7, 400).split()
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(200, 0, -5)
    ]
    texts += [
        f"{generate_text(8, 90)} {generate_text(seed, seed % 30)}"
        for seed in range(1000, 1060)
    ]
    texts += [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "two one",
        "É",
        "é",
        generate_text(9, 40_000),
        generate_text(9, 39_000),
    ]
    return [*enumerate(texts), (3, texts[3]), (None, "one")]


@pytest.mark.parametrize(
    ("width", "percent", "counters"), [(3, 90, 1 << 16), (5, 80, 1), (1, 55, 64)]
)
def test_clusters_match_brute_force_regardless_of_shingle_ordering(
    spark, width, percent, counters
):
    rows = build_near_threshold_rows()
    clusters_df = JaccardJoin(width, percent, counters=counters).classes(
        create_documents_df(spark, rows)
    )
    assert sorted(clusters_df.collect()) == brute_force_jaccard_clusters(
        rows, width, percent
    )


def test_threshold_is_inclusive_and_lowest_doc_id_is_kept(spark, without_broadcasts):
    docs_df = create_documents_df(
        spark, [(3, "a b c d e"), (2, "a b c d"), (1, "a b c"), (None, "a b c")]
    )
    deduplicated_df = JaccardJoin(shingle_words=1, counters=64).drop_near_copies(
        docs_df
    )
    assert deduplicated_df.columns == docs_df.columns
    assert {row.doc_id for row in deduplicated_df.collect()} == {1, 2, None}


def test_large_near_duplicate_cluster_is_verified_in_linear_time(spark, monkeypatch):
    verified_pair_counts = []
    original_overlaps = jaccard_join.overlaps

    def overlaps_spy(pairs, width):
        verified_pair_counts.append(pairs.count())
        return original_overlaps(pairs, width)

    monkeypatch.setattr(jaccard_join, "overlaps", overlaps_spy)
    rows = [
        (doc_id, apply_random_edits(generate_text(0, 200), doc_id, 1))
        for doc_id in range(1500)
    ]
    clusters_df = JaccardJoin(counters=1 << 16).classes(
        create_documents_df(spark, rows)
    )
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert sum(verified_pair_counts) < 2 * len(rows)


def test_prefix_is_extended_only_when_it_reduces_candidates(spark):
    # Postings are (node, position, number of other sets with that shingle). Each set has 100 shingles, so the minimum prefix length is 21.
    postings = [
        (1, 20, 50),
        (2, 20, 1),
        *[(2, position, 100_000) for position in (21, 22, 23)],
    ]
    postings += [(3, position, 9) for position in range(21)]
    postings_df = create_df(spark, "node int, position int, others bigint", postings)
    profiles_df = JaccardJoin()._profiles(
        postings_df.selectExpr("*", "100 AS size", "position AS bucket")
    )
    assert dict(profiles_df.select("node", "required").collect()) == {1: 2, 2: 1, 3: 4}


def test_empty_input_returns_no_rows(spark):
    assert (
        JaccardJoin(counters=64).classes(create_documents_df(spark, [])).collect() == []
    )


def test_corpus_matches_brute_force(spark, corpus_dir, texts):
    assert sorted(
        queries.jaccard_join(spark, corpus_dir).collect()
    ) == brute_force_jaccard_clusters(list(texts.items()), 3, 90)
