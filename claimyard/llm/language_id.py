"""Language identification: sparse multinomial logistic regression on TF-IDF weights of hashed character n-grams.

The weights are learned by FTRL-Proximal with an elastic-net penalty (McMahan et al.), in several shards whose states
are averaged after each epoch. Probabilities are calibrated by temperature scaling on a holdout set.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimyard.llm.arrays import to_code_points
from claimyard.llm.sums import sum_over_partitions
from claimyard.session import materialize

UNDETERMINED_LANGUAGE = "und"
# A model uses half a megabyte per language. More distinct labels than this are treated as an input error.
MAX_LANGUAGES = 500

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

# Every Nth example of each language is held out to select the best of these temperatures.
_CALIBRATION_STEP = 8
_TEMPERATURES = np.geomspace(0.02, 20, 91)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram features and counts of a full text, ignoring case, ASCII digits and ASCII punctuation."""
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    code_points = to_code_points(b" ".join([b"", *words, b""]).decode())
    hashes = np.ones(len(code_points) + 1, np.uint32)
    features = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        features.append(hashes >> (32 - _FEATURE_BITS))
    unique_features, counts = np.unique(np.concatenate(features), return_counts=True)
    return unique_features.astype(np.intp), counts


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained model: the language labels, and each feature's inverse document frequency and per-language weights."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: Column | str) -> Column:
        """Return a struct (lang, score) of the most likely language and its probability, breaking ties alphabetically.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """

        @F.arrow_udf("lang string, score double")
        def language(texts: pa.Array) -> pa.Array:
            result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})
            return pa.array(
                [self._likeliest(text.as_py() or "") for text in texts], result_type
            )

        return language(text)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices of a text and their L2-normalised TF-IDF values."""
        features, counts = count_ngrams(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        return features, values / np.linalg.norm(values)

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        features, values = self.vector(text)
        return (values @ self.weights.take(features, axis=0)).astype(float)

    def _likeliest(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0
        probabilities = np.exp(_log_softmax(self.logits(text) / self.temperature))
        return self.languages[probabilities.argmax()], probabilities.max()


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal. The state is two weight-shaped arrays: adjusted gradient sums and sums of squared gradients."""

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3
    shards: int = 4

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far; zero where the gradient sum is within ``l1``."""
        grad_sums, squared_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(squared_sums)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one training example."""
        grad_sums, squared_sums = active_state = state.take(features, axis=1)
        weights = self.weights(active_state)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_squared_sums = squared_sums + gradient**2
        state[0, features] = (
            grad_sums
            + gradient
            - (np.sqrt(new_squared_sums) - np.sqrt(squared_sums)) / self.rate * weights
        )
        state[1, features] = new_squared_sums


def train_language_classifier(
    docs: DataFrame,
    *,
    examples_per_language: int = 2000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageClassifier:
    """Fit a classifier to documents (text, lang). Rows with a null lang or no letters in the text are ignored.

    Document frequencies are computed over all documents. The weights are fitted on a hash-based sample of at most
    ``examples_per_language`` distinct, untruncated texts per language.
    """
    labelled = docs.select("text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn("lot", F.xxhash64("text"))
    lang_counts = dict(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    state = np.zeros((2, _NUM_FEATURES, len(lang_counts)), np.float32)
    model = LanguageClassifier(
        tuple(sorted(lang_counts)), _compute_idf(labelled), optimizer.weights(state)
    )
    if not lang_counts:
        return model

    examples = materialize(
        _sample_per_language(labelled, lang_counts, examples_per_language), "examples"
    )
    is_holdout = F.col("number") % _CALIBRATION_STEP == 0
    for epoch in range(optimizer.epochs):
        state = state + _mean_state_delta(
            examples.filter(~is_holdout), model, optimizer, state, epoch
        )
    model = dataclasses.replace(model, weights=optimizer.weights(state))
    return dataclasses.replace(
        model, temperature=_fit_temperature(examples.filter(is_holdout), model)
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Count the documents containing each feature. The last element holds the total document count."""
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for text in batch["text"]:
                counts[count_ngrams(text.as_py())[0]] += 1
        return counts

    totals = sum_over_partitions(
        docs.select("text"), count_doc_frequencies, _NUM_FEATURES + 1, np.int64
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Return a stratified sample as (text, lang, lot, number). Downsampling first keeps the shuffle near sample size."""
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts.items()
            for value in (lang, 1.25 * limit / count)
        )
    )
    downsampled = labelled.filter(
        F.col("lot") / 2.0**64 + 0.5 <= fractions[F.col("lang")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return downsampled.withColumn("number", row_number).filter(F.col("number") <= limit)


def _iter_examples(
    batches: Iterator[pa.RecordBatch], model: LanguageClassifier
) -> Iterator[tuple[str, int]]:
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            yield text.as_py(), model.languages.index(lang.as_py())


def _mean_state_delta(
    examples: DataFrame,
    model: LanguageClassifier,
    optimizer: FtrlOptimizer,
    state: np.ndarray,
    epoch: int,
) -> np.ndarray:
    """Train each shard for one epoch and return the mean state delta. Examples are reshuffled for every epoch."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_state = state.copy()
        for text, label in _iter_examples(batches, model):
            optimizer.learn(local_state, *model.vector(text), label)
        return local_state - state

    sort_key = F.xxhash64("lot", "lang", F.lit(epoch))
    shard_id = F.pmod(sort_key, F.lit(optimizer.shards)).cast("int")
    shards = examples.repartitionById(optimizer.shards, shard_id).sortWithinPartitions(
        sort_key
    )
    return (
        sum_over_partitions(shards, train_shard, state.shape, np.float32)
        / optimizer.shards
    )


def _fit_temperature(examples: DataFrame, model: LanguageClassifier) -> float:
    """Return the temperature with the lowest log loss.

    Labels are smoothed as in Platt scaling; otherwise perfect predictions would drive the temperature to 0.
    """
    num_examples = examples.count()
    if not num_examples:
        return 1.0
    label_smoothing = 1 / (num_examples + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        losses = np.zeros(len(_TEMPERATURES))
        for text, label in _iter_examples(batches, model):
            log_probs = _log_softmax(model.logits(text) / _TEMPERATURES[:, None])
            losses -= (1 - label_smoothing) * log_probs[
                :, label
            ] + label_smoothing * log_probs.mean(axis=1)
        return losses

    return float(
        _TEMPERATURES[
            sum_over_partitions(examples, compute_losses, len(_TEMPERATURES)).argmin()
        ]
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
