"""Tests for language identification: the FTRL optimizer, edge cases and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from claimyard.llm import queries
from claimyard.llm.language_id import (
    MAX_LANGUAGES,
    FtrlOptimizer,
    train_language_classifier,
)
from tests.builders import evaluate_column_function, read_table
from tests.llm.corpus import create_documents_df, generate_text

INPUT_SCHEMA = "text string, lang string"
SYLLABLES = {"aa": "ba ko li mu ne", "bb": "ba sch ung ö tz", "cc": "да не ко ли"}


def test_l1_penalty_keeps_weak_feature_weights_at_zero():
    optimizer = FtrlOptimizer(rate=1, smoothing=0.1, l1=0.1, l2=0.4)
    state = np.zeros((2, 3, 2), np.float32)
    optimizer.learn(state, np.array([0, 1]), np.array([1.0, 0.1], np.float32), label=1)
    assert optimizer.weights(state) == pytest.approx(
        np.array([[-0.4, 0.4], [0, 0], [0, 0]])
    )


def test_handles_class_imbalance_and_edge_case_rows(spark):
    class_sizes = {"aa": 300, "bb": 60, "cc": 12}
    rows = [
        (generate_text(seed, 30, SYLLABLES[lang]), lang)
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    rows += [rows[0]] * 200 + [(None, "aa"), ("", "dd"), ("123", "dd"), ("words", None)]
    classifier = train_language_classifier(
        create_documents_df(spark, rows, INPUT_SCHEMA), examples_per_language=50
    )
    assert classifier.languages == ("aa", "bb", "cc")
    assert np.mean(classifier.weights != 0) < 0.01

    unseen_texts = [
        generate_text(999, 20, syllables).upper() for syllables in SYLLABLES.values()
    ]
    mixed_language_text = generate_text(1, 50, SYLLABLES["aa"]) + generate_text(
        2, 80_000, SYLLABLES["cc"]
    )
    predictions = evaluate_column_function(
        spark,
        classifier.predict,
        [*unseen_texts, mixed_language_text, None, "", "12 ... 😀"],
    )
    assert [lang for lang, _ in predictions] == [
        "aa",
        "bb",
        "cc",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < score <= 1 for _, score in predictions[:3]) and all(
        score == 0 for _, score in predictions[4:]
    )

    retrained = train_language_classifier(
        create_documents_df(spark, rows[::-1], INPUT_SCHEMA).repartition(5),
        examples_per_language=50,
    )
    assert np.allclose(retrained.weights, classifier.weights, atol=1e-4)


def test_trains_with_zero_or_one_language(spark):
    empty_model = train_language_classifier(
        create_documents_df(spark, [], INPUT_SCHEMA)
    )
    single_language_model = train_language_classifier(
        create_documents_df(spark, [("a", "aa")], INPUT_SCHEMA)
    )
    assert [
        evaluate_column_function(spark, model.predict, ["text"])
        for model in (empty_model, single_language_model)
    ] == [[("und", 0)], [("aa", 1)]]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="different values"):
        train_language_classifier(
            create_documents_df(
                spark,
                [("a", str(label)) for label in range(MAX_LANGUAGES + 1)],
                INPUT_SCHEMA,
            )
        )


def test_corpus_held_out_accuracy_and_calibration(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table(corpus_dir, "documents").to_pylist()
    }
    rows = queries.language_id(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    accuracy, confidence = np.mean(
        [
            (row.lang_pred == labels[row.doc_id], row.score)
            for row in rows
            if row.held_out
        ],
        0,
    )
    assert accuracy >= 0.98 and confidence == pytest.approx(accuracy, abs=0.05)
