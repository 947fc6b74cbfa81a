"""Tests for the quality classifier: components, edge-case inputs and held-out accuracy."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from claimyard.llm import quality, queries
from tests.builders import evaluate_column_function, create_df, read_table
from tests.llm.corpus import create_documents_df, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed: int) -> str:
    return [
        generate_text(seed, 1) + " spam" * 80,
        generate_text(seed, 80).upper().replace(" ", "!! "),
    ][seed % 2]


def test_computes_text_statistics():
    stats = quality.compute_text_statistics("go go\nSTOP 1.\ngo go")
    assert stats.log_words == math.log(6) and stats.log_line_words == math.log(2)
    assert (stats.upper_case_words, stats.doubled_words, stats.distinct_lines) == (
        1 / 6,
        2 / 6,
        2 / 3,
    )
    assert (stats.digits, stats.stops, stats.symbols) == (1 / 19, 1 / 19, 0)
    assert (
        quality.compute_text_statistics(None)
        == quality.compute_text_statistics(" \n")
        == quality.TextStatistics()
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = quality.FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 5000))
    )(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.05)


def test_isotonic_calibration_pools_decreasing_bins():
    scores, positive_rates = quality.fit_isotonic_curve(
        np.array([[2, 0, 0], [0, 0, 0], [1, 1, 1], [3, 6, 1], [1, 3, 1]], float)
    )
    assert (scores.tolist(), positive_rates.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_training_ignores_invalid_rows_and_duplicate_labels(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 80)
                if doc_id % 3
                else generate_low_quality_text(doc_id)
            ),
        )
        for doc_id in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
    baseline_model = quality.train_quality_model(
        create_documents_df(spark, rows).coalesce(1),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    dirty_labels = [*labels, *labels[:9], (1, None), (2, 7), (None, 0), (999, 0)]
    dirty_rows = [*rows, (None, "no id"), (500, None)]
    model = quality.train_quality_model(
        create_documents_df(spark, dirty_rows),
        create_df(spark, LABEL_SCHEMA, dirty_labels),
    )
    assert model.weights == pytest.approx(baseline_model.weights, abs=1e-6)

    good_score, bad_score, null_score, empty_score, long_score = (
        evaluate_column_function(
            spark,
            model.score,
            [
                generate_text(777, 80),
                generate_low_quality_text(778),
                None,
                "",
                generate_text(1, 90_000),
            ],
        )
    )
    assert bad_score < quality.QUALITY_THRESHOLD < good_score
    assert null_score == empty_score and 0 <= null_score <= 1 and 0 <= long_score <= 1


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_too_few_labels_yield_constant_score(spark, labels, score):
    model = quality.train_quality_model(
        create_documents_df(spark, [(1, "text")][: len(labels)]),
        create_df(spark, LABEL_SCHEMA, labels),
    )
    assert evaluate_column_function(spark, model.score, ["any text", None]) == [
        score,
        score,
    ]


def test_held_out_accuracy_on_the_corpus(spark, corpus_dir, texts):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table(corpus_dir, "labels").to_pylist()
    }
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sorted(texts)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
