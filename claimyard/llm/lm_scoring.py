"""Document scoring with an n-gram language model represented as a weighted backoff automaton.

Each history is a state. Its arcs carry the smoothed probabilities of the words observed after it, and its failure arc,
taken for any other word, backs off to the history without its first word. The model is trained on the full training
corpus without pruning, so it is never built in one place: each block of documents builds only the part it can reach.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.llm.arrays import lengths_to_offsets
from claimyard.llm.ngram_counts import (
    START,
    TokenBlock,
    compute_corpus_counts,
    read_counts,
    tokenize_to_blocks,
)
from claimyard.session import materialize

_ROOT_STATE = 0
_TOKENS_PER_LANE = 256
# Estimated bytes of text per token, used to give each count shard about as many tokens as one block.
_BYTES_PER_TOKEN = 6
_SCORES_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class DirichletSmoothing:
    """Dirichlet smoothing (MacKay and Peto): P(w | h) = (c(h w) + a * P(w | shorter h)) / (c(h) + a).

    The prior weight is a = strength * c(h) ** growth. It grows like the number of distinct words following a history,
    so frequent histories still reserve probability mass for unseen words, and rare ones rely mostly on backoff.
    """

    strength: float = 30.0
    growth: float = 0.7

    def prior(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the prior weight for each history."""
        return self.strength * history_counts**self.growth


@dataclass(frozen=True)
class NgramAutomaton:
    """Automaton with arcs keyed by ``state << 32 | token`` and one failure arc per state.

    The root state has an arc for every token.
    """

    order: int
    arcs: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, reading from left to right.

        The stream is split into lanes that advance in lockstep. A state depends only on the last ``order - 1`` tokens,
        so starting each lane that many tokens early puts it in the correct state for its first token.
        """
        context_size = self.order - 1
        num_lanes = math.ceil(len(tokens) / _TOKENS_PER_LANE)
        padded = np.pad(
            tokens,
            (context_size, num_lanes * _TOKENS_PER_LANE - len(tokens)),
            constant_values=START,
        )
        states = np.full(num_lanes, _ROOT_STATE, np.int64)
        weights = np.empty((context_size + _TOKENS_PER_LANE, num_lanes))
        for step in range(len(weights)):
            weights[step] = self._advance(
                states, padded[step::_TOKENS_PER_LANE][:num_lanes]
            )
        return weights[context_size:].T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each lane's state in place, backing off until an arc matches its token. Return the summed weights."""
        path_weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(states[pending] << 32 | tokens[pending])
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            path_weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            path_weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]
        return path_weights


def score_documents(
    docs: DataFrame,
    training: Column,
    *,
    order: int = 2,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Train an n-gram model of the given order on the documents where ``training`` is true, and score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text is treated as empty.
    Each input row, including duplicates and rows with a null doc_id, produces one output row with:

    - doc_id, training, n_tokens, n_known (tokens seen in training) and train_tokens (N, the total training tokens);
    - base_score, the sum of log10((c + 0.5) / (N + 0.5 * (V + 1))), where c is the token count and V the vocabulary size;
    - score, the log10 probability under the model, which backs off to those unigram probabilities.

    Each task needs about 30 times ``block_bytes`` of memory. Larger blocks shuffle fewer, larger messages.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    blocks = materialize(tokenize_to_blocks(texts, block_bytes), "blocks")
    doc_lengths = blocks.select(F.inline(F.arrays_zip("training", "lengths")))
    tokens_by_split = dict(
        doc_lengths.groupBy("training").agg(F.sum(F.col("lengths") - 1)).collect()
    )
    num_shards = 1 + sum(tokens_by_split.values()) * _BYTES_PER_TOKEN // block_bytes
    corpus_counts = materialize(
        compute_corpus_counts(blocks, order, num_shards), "counts"
    )
    train_tokens = tokens_by_split.get(True, 0)
    vocab_size = corpus_counts.agg(F.sum("new_words")).first()[0] or 0
    unigram_mass = train_tokens + 0.5 * (vocab_size + 1)

    def score_group(block_row: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(
            TokenBlock.read(block_row, 0),
            read_counts(block_counts),
            order,
            smoothing,
            unigram_mass,
        )

    scores = (
        blocks.groupBy("block")
        .cogroup(corpus_counts.groupBy("block"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
    return scores.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))


def _score_block(
    block: TokenBlock,
    counts: np.ndarray,
    order: int,
    smoothing: DirichletSmoothing,
    unigram_mass: float,
) -> pa.Table:
    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.where(block.tokens == START, 0, values),
            lengths_to_offsets(block.lengths)[:-1],
        )

    log_probs = _build_automaton(
        block, counts, order, smoothing, unigram_mass
    ).traverse(block.tokens)
    ((_, _, unigram_ids),) = block.ngrams(1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": block.lengths - 1,
            "n_known": sum_per_document(counts[unigram_ids] > 0),
            "base_score": sum_per_document(
                np.log10((counts[unigram_ids] + 0.5) / unigram_mass)
            ),
            "score": sum_per_document(log_probs),
        }
    )


def _build_automaton(
    block: TokenBlock,
    counts: np.ndarray,
    order: int,
    smoothing: DirichletSmoothing,
    unigram_mass: float,
) -> NgramAutomaton:
    """Build the automaton for a block's n-grams.

    N-gram IDs start at 1, lowest order first. All but the highest-order n-grams are states, and state 0 is the root.
    """
    counts = np.concatenate([[0], counts])
    histories, suffixes, last_tokens = np.zeros((3, len(counts)), np.int32)
    probabilities = np.zeros(len(counts))
    lower_order_ids = np.full(len(block.tokens), _ROOT_STATE, np.int32)
    start = stop = 1
    for n, (hashes, end_positions, hash_indices) in enumerate(block.ngrams(order), 1):
        start, stop = stop, stop + len(hashes)
        ngram_ids = start + hash_indices
        histories[ngram_ids], suffixes[ngram_ids] = (
            lower_order_ids[end_positions - 1],
            lower_order_ids[end_positions],
        )
        last_tokens[ngram_ids], lower_order_ids[end_positions] = (
            block.tokens[end_positions],
            ngram_ids,
        )
        if n == 1:
            probabilities[start:stop] = (counts[start:stop] + 0.5) / unigram_mass
        else:
            seen_ids = start + np.flatnonzero(counts[start:stop])
            history_counts = counts[histories[seen_ids]]
            prior = smoothing.prior(history_counts)
            probabilities[seen_ids] = (
                counts[seen_ids] + prior * probabilities[suffixes[seen_ids]]
            ) / (history_counts + prior)

    num_states = start
    arcs = np.flatnonzero(probabilities)
    prior = smoothing.prior(np.maximum(counts[:num_states], 1))
    return NgramAutomaton(
        order,
        arcs=pd.Index(histories[arcs].astype(np.int64) << 32 | last_tokens[arcs]),
        targets=np.where(arcs < num_states, arcs, suffixes[arcs]),
        weights=np.log10(probabilities[arcs]),
        failures=suffixes[:num_states],
        failure_weights=np.log10(prior / (counts[:num_states] + prior)),
    )
