"""Classify document quality using kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features approximate the Gaussian kernel (Rahimi and Recht), so training only needs fixed-size normal
equations, which are summed across partitions. All labelled documents are used, and none is collected to the driver.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.llm.sums import sum_over_partitions
from claimyard.session import materialize

# A document is rejected only if it is clearly more likely to be bad than good.
QUALITY_THRESHOLD = 0.3

_PUNCTUATION_BYTES = list(b".,?;:")
_DIGIT_BYTES = list(string.digits.encode())
_SYMBOL_BYTES = [
    byte for byte in string.punctuation.encode() if byte not in _PUNCTUATION_BYTES
]

# Clip standardized statistics to this z-score, because the kernel is uninformative far from the training data.
_MAX_Z_SCORE = 4
# Bin edges of the ridge score histogram used for calibration.
_SCORE_BIN_EDGES = np.linspace(-0.5, 1.5, 1001)
_BATCH_ROWS = 2048


class TextStatistics(NamedTuple):
    """The classifier's input statistics for one text. All but the first four are ratios between 0 and 1."""

    log_words: float = 0
    log_line_words: float = 0
    log_word_length: float = 0
    word_length_spread: float = 0
    short_words: float = 0
    alphabetic_words: float = 0
    upper_case_words: float = 0
    distinct_words: float = 0
    commonest_word: float = 0
    doubled_words: float = 0
    distinct_word_pairs: float = 0
    distinct_lines: float = 0
    stops: float = 0
    digits: float = 0
    symbols: float = 0


_NUM_STATISTICS = len(TextStatistics._fields)


def compute_text_statistics(text: str | None) -> TextStatistics:
    """Compute statistics over the full text. Return all zeros if it is null or has no words."""
    words = (text or "").split()
    if not words:
        return TextStatistics()
    num_words = len(words)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, num_words)
    lines = [line for line in text.split("\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    byte_ratios = byte_counts / byte_counts.sum()
    return TextStatistics(
        log_words=math.log(num_words),
        log_line_words=math.log(num_words / len(lines)),
        log_word_length=math.log(word_lengths.mean()),
        word_length_spread=math.log1p(word_lengths.std()),
        short_words=np.count_nonzero(word_lengths <= 3) / num_words,
        alphabetic_words=sum(map(str.isalpha, words)) / num_words,
        upper_case_words=sum(map(str.isupper, words)) / num_words,
        distinct_words=len(word_counts) / num_words,
        commonest_word=max(word_counts.values()) / num_words,
        doubled_words=sum(map(operator.eq, words, words[1:])) / num_words,
        distinct_word_pairs=(len(set(zip(words, words[1:]))) + 1) / num_words,
        distinct_lines=len(set(lines)) / len(lines),
        stops=byte_ratios[_PUNCTUATION_BYTES].sum(),
        digits=byte_ratios[_DIGIT_BYTES].sum(),
        symbols=byte_ratios[_SYMBOL_BYTES].sum(),
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to random Fourier features, whose dot products approximate a Gaussian kernel, and a bias term."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.means) / self.deviations, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        projections = z_scores @ self.frequencies
        features = np.hstack([np.cos(projections), np.sin(projections)]) / math.sqrt(
            self.frequencies.shape[1]
        )
        return np.hstack([features, np.ones((len(statistics), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is of good quality. Null texts are scored as empty strings."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            raw_scores = [
                self.features(batch) @ self.weights
                for batch in _split_into_batches(_statistics_matrix(texts))
            ]
            return pa.array(
                np.interp(
                    np.concatenate(raw_scores), self.ridge_scores, self.probabilities
                )
            )

        return quality_score(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    num_frequencies: int = 128,
    bandwidth: float = 5.0,
    ridge_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the documents that ``labels`` (doc_id, quality) marks as good (1) or bad (0).

    Other label values, null labels and labels with no matching document are ignored, and duplicate labels count once.
    With no labels, every text scores 0.5. ``bandwidth`` is the kernel width in standard deviations of the statistics.
    Calibration uses each document's leave-one-out score, so no holdout set is needed.
    """
    examples = materialize(_build_training_examples(docs, labels), "examples")
    moments = [
        agg_fn(F.col("statistics")[i])
        for agg_fn in (F.avg, F.stddev_pop)
        for i in range(_NUM_STATISTICS)
    ]
    means, stddevs = np.nan_to_num(
        np.array(examples.agg(*moments).first(), float)
    ).reshape(2, _NUM_STATISTICS)
    frequencies = np.random.default_rng(seed).normal(
        scale=1 / bandwidth, size=(_NUM_STATISTICS, num_frequencies)
    )
    features = FourierFeatures(means, np.maximum(stddevs, 0.01), frequencies)
    num_features = 2 * num_frequencies + 1

    def compute_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            design.T @ np.column_stack([design, targets])
            for design, targets in _iter_design_matrices(batches, features)
        )

    equations = sum_over_partitions(
        examples, compute_normal_equations, (num_features, num_features + 1)
    )
    # Invert by eigendecomposition: OpenBLAS's parallel LU can deadlock in a process that has forked, as PySpark's has.
    inverse = np.linalg.pinv(
        equations[:, :num_features] + ridge_penalty * np.eye(num_features),
        hermitian=True,
    )
    weights = inverse @ equations[:, num_features]

    def compute_score_histogram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bin_sums = np.zeros((len(_SCORE_BIN_EDGES) + 1, 3))
        for design, targets in _iter_design_matrices(batches, features):
            leverage = (design @ inverse * design).sum(axis=1)
            loo_scores = (design @ weights - leverage * targets) / (1 - leverage)
            np.add.at(
                bin_sums,
                np.digitize(loo_scores, _SCORE_BIN_EDGES),
                np.column_stack([np.ones(len(targets)), loo_scores, targets]),
            )
        return bin_sums

    bins = sum_over_partitions(
        examples, compute_score_histogram, (len(_SCORE_BIN_EDGES) + 1, 3)
    )
    return QualityModel(features, weights, *fit_isotonic_curve(bins))


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent bins (count, score sum, label sum) until the mean label increases with the mean score (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools or [(1, 0, 0.5)]).T
    return score_sums / counts, label_sums / counts


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (statistics, quality) rows. Statistics are computed before the join to avoid shuffling the texts."""

    def extract_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = pa.array(
                list(_statistics_matrix(batch["text"])), pa.list_(pa.float64())
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    valid_labels = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    return (
        texts.mapInArrow(extract_statistics, "doc_id bigint, statistics array<double>")
        .join(valid_labels, "doc_id")
        .drop("doc_id")
    )


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [compute_text_statistics(text.as_py()) for text in texts], float
    ).reshape(-1, _NUM_STATISTICS)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))


def _iter_design_matrices(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = (
            batch["statistics"].flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
        )
        yield from zip(
            map(features, _split_into_batches(statistics)),
            _split_into_batches(batch["quality"].to_numpy()),
        )
