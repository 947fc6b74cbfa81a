"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf stores ``rank * width + position`` for the pair starting at that position, and each internal node stores the
minimum of its children, so the root identifies the leftmost lowest-rank pair. A merge updates three leaves and their
paths to the root, and merging stops when the root holds no mergeable pair. A word of n bytes takes O(n log n) steps.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from claimyard.llm.arrays import lengths_to_offsets

# Marks a symbol that was merged into its left neighbour, or padding after a word.
_TOMBSTONE = -1

# Trees are processed in vectorized batches (forests) of this many leaves, sized to fit the CPU cache.
_FOREST_LEAVES = 1 << 16
# With fewer trees than this, the overhead of vectorization outweighs the speedup.
_SMALLEST_FOREST = 16


class MergeTable:
    """BPE merge rules, given in rank order as a mapping from a pair of token IDs to the merged token ID."""

    def __init__(self, merges: Mapping[tuple[int, int], int]) -> None:
        self._pairs = pd.Index(
            np.array([left << 32 | right for left, right in merges], np.int64)
        )
        self._results = np.array(list(merges.values()), np.int64)
        self._no_rank = len(merges)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word ``symbols[offsets[i]:offsets[i + 1]]`` and return the new symbols and offsets."""
        merged = np.empty_like(symbols)
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights).tolist():
            word_indices = np.flatnonzero(heights == height)
            width = 1 << height
            batch_size = max(1, _FOREST_LEAVES // width)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                symbol_mask = np.arange(width) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(width))[symbol_mask]
                rows = np.full(symbol_mask.shape, _TOMBSTONE, np.int64)
                rows[symbol_mask] = symbols[positions]
                if len(batch) >= _SMALLEST_FOREST:
                    self._merge_forest(rows.ravel(), width)
                else:
                    rows = np.array([self._merge_word(row) for row in rows.tolist()])
                merged[positions] = rows[symbol_mask]
        keep_mask = merged != _TOMBSTONE
        return merged[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_forest(self, symbols: np.ndarray, width: int) -> None:
        """Merge a batch of words in place, applying one merge per tree in each iteration.

        Each word is a circular linked list of ``width`` positions that ends in padding.
        """

        def leaf_keys(positions: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(
                symbols[positions] << 32 | symbols[next_pos[positions]]
            )
            return np.where(ranks < 0, self._no_rank, ranks) * width + (
                positions & (width - 1)
            )

        word_positions = np.arange(len(symbols)).reshape(-1, width)
        next_pos = np.roll(word_positions, -1, axis=1).ravel()
        prev_pos = np.roll(word_positions, 1, axis=1).ravel()
        levels = [leaf_keys(word_positions.ravel())]
        while len(levels[-1]) > len(word_positions):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        no_pair_key = self._no_rank * width
        while len(active_trees := np.flatnonzero(levels[-1] < no_pair_key)):
            roots = levels[-1][active_trees]
            left = active_trees * width + (roots & (width - 1))
            right = next_pos[left]
            symbols[left], symbols[right] = self._results[roots // width], _TOMBSTONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([prev_pos[left], left])
            levels[0][changed], levels[0][right] = leaf_keys(changed), no_pair_key
            nodes = np.concatenate([changed, right])
            for child_level, parent_level in zip(levels, levels[1:]):
                min_keys = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_keys

    def _merge_word(self, symbols: list[int]) -> list[int]:
        """Merge a single word without vectorization, for batches that are too small (typically very long words)."""
        width, ranks = len(symbols), self._ranks
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def leaf_key(position: int) -> int:
            return (
                ranks.get(
                    symbols[position] << 32 | symbols[next_pos[position]], self._no_rank
                )
                * width
                + position
            )

        tree = [0] * width + [leaf_key(position) for position in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < self._no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._results[rank]), _TOMBSTONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for position in (prev_pos[left], left, right):
                node = width + position
                min_key = leaf_key(position)
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return symbols

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
