"""Tests for the n-gram backoff automaton, checked against the recursive Dirichlet smoothing formula."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimyard.llm import queries
from claimyard.llm.lm_scoring import DirichletSmoothing, score_documents
from tests.comparison import assert_same_rows
from tests.llm.corpus import create_documents_df, generate_text, split_words

INPUT_SCHEMA = "doc_id bigint, text string, learn boolean"


class ReferenceLanguageModel:
    """In-memory n-gram model that computes each probability directly from the counts."""

    def __init__(
        self,
        texts: list[str | None],
        order: int,
        smoothing: DirichletSmoothing = DirichletSmoothing(),
    ) -> None:
        self.order, self.smoothing = order, smoothing
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.histories = Counter()
        for ngram, count in self.counts.items():
            self.histories[ngram[:-1]] += count
        self.words = [ngram for ngram in self.counts if len(ngram) == 1]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (" start", *split_words(text), " end")
        return [
            tokens[max(0, stop - self.order) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                history_count + 0.5 * (len(self.words) + 1)
            )
        prior = self.smoothing.strength * max(history_count, 1) ** self.smoothing.growth
        return (self.counts[ngram] + prior * self.probability(ngram[1:])) / (
            history_count + prior
        )

    def scores(self, text: str | None) -> tuple:
        """Return (n_tokens, n_known, base_score, score, train_tokens) for the text."""
        ngrams = self.grams(text)
        base_score, score = (
            math.fsum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            base_score,
            score,
            self.histories[()],
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_edge_case_documents_match_reference_across_blocks_and_shards(spark, order):
    rows = [
        (doc_id, generate_text(doc_id % 40, doc_id % 70, "a b"), doc_id % 4 > 0)
        for doc_id in range(200)
    ]
    rows += [
        (-1, None, True),
        (-2, " \t", False),
        (-3, "A É\vé new", None),
        (None, "a b", True),
        rows[5],
        rows[5],
    ]
    rows += [(-4, generate_text(1, 30_000, "a b c"), True)]
    smoothing = DirichletSmoothing(strength=2, growth=0.5)
    model = ReferenceLanguageModel(
        [text for _, text, is_training in rows if is_training], order, smoothing
    )
    docs_df = create_documents_df(spark, rows, INPUT_SCHEMA)
    scores_df = score_documents(
        docs_df, F.col("learn"), order=order, smoothing=smoothing, block_bytes=4000
    )
    assert_same_rows(
        scores_df.collect(),
        [
            (doc_id, bool(is_training), *model.scores(text))
            for doc_id, text, is_training in rows
        ],
    )


def test_conditional_probabilities_sum_to_one():
    model = ReferenceLanguageModel(
        [generate_text(seed, 30, "a b") for seed in range(20)], 3
    )
    for history in [(" start",), ("a", "b"), ("new", "a"), ("a", "new")]:
        assert sum(
            model.probability(history + word) for word in [*model.words, ("unseen",)]
        ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_documents(
        create_documents_df(spark, [(1, ""), (2, None)]), F.lit(False), order=4
    )
    assert sorted(untrained_scores_df.collect()) == [
        (1, False, 1, 0, 0.0, 0.0, 0),
        (2, False, 1, 0, 0.0, 0.0, 0),
    ]
    assert score_documents(create_documents_df(spark, []), F.lit(True)).collect() == []


def test_corpus_matches_reference_and_beats_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, texts
):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts
    }
    model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if not is_held_out[doc_id]], 2
    )
    scores_df = queries.lm_scores(spark, corpus_dir)
    rows = scores_df.select(
        *scores_df.drop("train_tokens").columns, "train_tokens"
    ).collect()
    assert_same_rows(
        rows,
        [
            (doc_id, is_held_out[doc_id], *model.scores(text))
            for doc_id, text in texts.items()
        ],
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
