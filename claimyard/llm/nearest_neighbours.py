"""Approximate nearest neighbour search by cosine similarity, with adaptive dimension sampling (Gao and Long's ADSampling).

After a random rotation, the distance over the first d dimensions estimates the full distance. Candidates in a probed
list are therefore compared block by block, and pruned as soon as their partial distance rejects the hypothesis that
they are nearer than the query's current k-th best. The rest are scored by exact cosine on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimyard.llm.vector_index import (
    BATCH_ROWS,
    IndexLayout,
    VectorIndex,
    to_matrix,
    rescale_vectors,
    filter_valid_vectors,
)
from claimyard.session import materialize

# Number of candidates scanned between updates of the pruning bounds.
_ROWS_PER_STEP = 256
# Allows for float32 rounding error in distances, so that ties reach the exact comparison.
_BOUND_TOLERANCE = 1e-4
_NO_BOUND = -math.inf


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    *,
    k: int = 5,
    probes: int | None = None,
    caution: float = 2.1,
    cell_rows: int = 4096,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the ``k`` nearest vectors found for each (vec_id, embedding) query.

    The score is the double-precision cosine similarity, with ties broken by the smaller vec_id. A query never matches
    its own ID, and returns fewer than ``k`` rows only if the index has too few vectors. Invalid queries return no rows,
    and duplicate queries are deduplicated.

    ``probes`` is the number of inverted lists to search and defaults to the index's calibrated value. A larger
    ``caution`` makes pruning more conservative. The lists are concatenated and split into cells of ``cell_rows`` rows,
    and each task compares one cell with a query block of the same size, so memory stays bounded even with skewed lists
    or many queries.
    """
    valid_queries = (
        filter_valid_vectors(queries)
        .filter(F.size("vector") == index.layout.dimensions)
        .toDF("query_id", "vector")
    )
    valid_queries = materialize(
        valid_queries.groupBy("query_id").agg(F.min("vector").alias("vector")),
        "queries",
    )
    num_query_blocks = max(1, math.ceil(valid_queries.count() / cell_rows))
    scan = _IndexScan(
        index.layout,
        index.list_sizes,
        k,
        probes or index.layout.probes,
        caution,
        cell_rows,
        num_query_blocks,
    )

    # Scan the nearest lists first, so the remaining lists can be pruned against a bound from the start.
    unbounded_queries = valid_queries.withColumn("bound", F.lit(_NO_BOUND))
    initial_results = materialize(
        _top_k(scan.run(index.entries, unbounded_queries, nearest_lists=True), k),
        "neighbours",
    )
    bounds = initial_results.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("bound")
    )
    remaining_results = scan.run(
        index.entries, valid_queries.join(bounds, "query_id"), nearest_lists=False
    )
    return _top_k(initial_results.drop("rank").unionByName(remaining_results), k)


def measure_recall(
    index: VectorIndex, queries: DataFrame, results: DataFrame, *, k: int = 5
) -> float:
    """Return the recall@k of ``results`` against an exhaustive scan of all lists without early pruning."""
    ground_truth = search_index(
        index, queries, k=k, probes=len(index.list_sizes), caution=math.inf
    )
    truth_with_hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = truth_with_hits.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def prune_candidates(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    radii: np.ndarray,
    caution: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that no partial distance places outside the query's squared radius."""
    dimensions = sum(block.shape[1] for block in queries)
    scanned_dims = 0
    num_pairs = len(queries[0]) * len(candidates[0])
    rows, columns = np.indices((len(queries[0]), len(candidates[0]))).reshape(2, -1)
    distances = np.zeros(num_pairs, np.float32)
    for left, right in zip(queries, candidates):
        # While many pairs remain, a single matrix product is cheaper than gathering their rows.
        if 16 * len(rows) > num_pairs:
            distances += (
                (left**2).sum(axis=1)[:, None]
                + (right**2).sum(axis=1)
                - 2 * left @ right.T
            )[rows, columns]
        else:
            distances += ((left[rows] - right[columns]) ** 2).sum(axis=1)
        scanned_dims += left.shape[1]
        threshold_ratio = min(
            1.0,
            scanned_dims / dimensions * (1 + caution / math.sqrt(scanned_dims)) ** 2,
        )
        unpruned = np.flatnonzero(
            distances <= (radii * threshold_ratio + _BOUND_TOLERANCE)[rows]
        )
        rows = rows[unpruned]
        columns = columns[unpruned]
        distances = distances[unpruned]
    return rows, columns


class _TopKBuffer:
    """Tracks the current top-k candidates for each query in a block."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), _NO_BOUND)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k of their queries. ``rows`` holds each candidate's query index."""
        affected_rows = np.unique(rows)
        k = self.scores.shape[1]
        rows = np.concatenate([np.repeat(affected_rows, k), rows])
        ids = np.concatenate([self.ids[affected_rows].ravel(), ids])
        scores = np.concatenate([self.scores[affected_rows].ravel(), scores])
        order = np.lexsort((ids, -scores, rows))
        top_indices = order[
            np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
        ]
        self.scores[affected_rows], self.ids[affected_rows] = (
            scores[top_indices],
            ids[top_indices],
        )


@dataclass(frozen=True)
class _IndexScan:
    layout: IndexLayout
    list_sizes: np.ndarray
    k: int
    probes: int
    caution: float
    cell_rows: int
    query_blocks: int

    def run(
        self, entries: DataFrame, queries: DataFrame, nearest_lists: bool
    ) -> DataFrame:
        """Return the top (query_id, vec_id, score) rows per cell, from either the nearest or the remaining probed lists."""

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), BATCH_ROWS):
                    yield from self._visits(
                        batch.slice(start, BATCH_ROWS), nearest_lists
                    )

        def search_cell(routed_queries: pa.Table, cell: pa.Table) -> pa.Table:
            return self._compare(routed_queries, cell)

        schema = "query_id bigint, vector array<double>, bound double, cell bigint, lists array<int>"
        routed_queries = queries.select("query_id", "vector", "bound").mapInArrow(
            route_queries, schema
        )
        routed_queries = routed_queries.withColumn(
            "query_block", F.pmod(F.hash("query_id"), F.lit(self.query_blocks))
        )

        starts, sizes = (
            F.lit(values)[F.col("list_id")]
            for values in (self._list_starts, self.list_sizes)
        )
        cell = F.floor((starts + F.pmod(F.xxhash64("vec_id"), sizes)) / self.cell_rows)
        all_query_blocks = F.explode(F.sequence(F.lit(0), F.lit(self.query_blocks - 1)))
        cells = entries.withColumn("cell", cell).withColumn(
            "query_block", all_query_blocks
        )
        cogrouped = routed_queries.groupBy("cell", "query_block").cogroup(
            cells.groupBy("cell", "query_block")
        )
        return cogrouped.applyInArrow(
            search_cell, "query_id bigint, vec_id bigint, score double"
        )

    @property
    def _list_starts(self) -> np.ndarray:
        return np.cumsum(self.list_sizes) - self.list_sizes

    def _visits(
        self, queries: pa.RecordBatch, nearest_lists: bool
    ) -> Iterator[pa.RecordBatch]:
        """Route queries to cells, yielding one row per (query, cell) with the lists to scan in that cell.

        A query's nearest lists are the fewest top-ranked lists that together hold more than k vectors.
        """
        rotated = self.layout.rotate(
            to_matrix(queries["vector"], self.layout.dimensions)
        )
        ranked_lists = np.argsort(
            -(rotated.astype(float) @ self.layout.centroids.T), axis=1, kind="stable"
        )
        sizes = self.list_sizes[ranked_lists]
        is_nearest = np.cumsum(sizes, axis=1) - sizes <= self.k
        is_selected = (
            is_nearest
            if nearest_lists
            else ~is_nearest & (np.arange(ranked_lists.shape[1]) < self.probes)
        )
        probe_mask = np.zeros(ranked_lists.shape, bool)
        np.put_along_axis(probe_mask, ranked_lists, is_selected & (sizes > 0), axis=1)

        starts = self._list_starts
        ends = np.cumsum(self.list_sizes)
        for cell, first_row in enumerate(range(0, ends[-1], self.cell_rows)):
            list_start = np.searchsorted(ends, first_row, "right")
            list_stop = np.searchsorted(starts, first_row + self.cell_rows)
            rows, lists = np.nonzero(probe_mask[:, list_start:list_stop])
            if len(rows):
                query_indices, offsets = np.unique(rows, return_index=True)
                lists = pa.ListArray.from_arrays(
                    np.append(offsets, len(rows)),
                    pa.array(list_start + lists, pa.int32()),
                )
                cells = pa.array(np.full(len(query_indices), cell, np.int64))
                yield queries.take(query_indices).append_column(
                    "cell", cells
                ).append_column("lists", lists)

    def _compare(self, routed_queries: pa.Table, cell: pa.Table) -> pa.Table:
        query_ids = routed_queries["query_id"].to_numpy()
        bounds = routed_queries["bound"].to_numpy()
        queries = rescale_vectors(
            to_matrix(routed_queries["vector"], self.layout.dimensions)
        )
        query_dim_blocks = self.layout.blocks(self.layout.rotate(queries))
        probe_list_ids = pc.list_flatten(routed_queries["lists"]).to_numpy()
        probe_query_indices = np.repeat(
            np.arange(len(routed_queries)),
            pc.list_value_length(routed_queries["lists"]).to_numpy(),
        )

        ids, unique_indices = np.unique(cell["vec_id"].to_numpy(), return_index=True)
        cell = cell.take(unique_indices)
        list_ids = cell["list_id"].to_numpy()
        vectors = rescale_vectors(to_matrix(cell["vector"], self.layout.dimensions))
        widths = (block.shape[1] for block in query_dim_blocks)
        vector_dim_blocks = [
            to_matrix(cell[f"block_{start}"], width)
            for start, width in zip(self.layout.block_starts, widths)
        ]

        top_k = _TopKBuffer(len(routed_queries), self.k)
        for list_id in np.intersect1d(probe_list_ids, list_ids):
            query_indices, vector_indices = probe_query_indices[
                probe_list_ids == list_id
            ], np.flatnonzero(list_ids == list_id)
            active_dim_blocks = [block[query_indices] for block in query_dim_blocks]
            for chunk in np.split(
                vector_indices,
                range(_ROWS_PER_STEP, len(vector_indices), _ROWS_PER_STEP),
            ):
                radii = 2 - 2 * np.maximum(
                    bounds[query_indices], top_k.scores[query_indices, -1]
                )
                rows, columns = prune_candidates(
                    active_dim_blocks,
                    [block[chunk] for block in vector_dim_blocks],
                    radii,
                    self.caution,
                )
                rows = query_indices[rows]
                columns = chunk[columns]
                not_self_match = query_ids[rows] != ids[columns]
                rows = rows[not_self_match]
                columns = columns[not_self_match]
                top_k.offer(
                    rows,
                    ids[columns],
                    _cosine_similarities(queries, rows, vectors, columns),
                )

        rows, ranks = np.nonzero(top_k.scores > _NO_BOUND)
        return pa.table(
            {
                "query_id": query_ids[rows],
                "vec_id": top_k.ids[rows, ranks],
                "score": top_k.scores[rows, ranks],
            }
        )


def _cosine_similarities(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity per pair, not by matrix product, so identical vectors tie exactly at any position."""
    scores = np.empty(len(rows))
    for start in range(0, len(rows), BATCH_ROWS):
        batch = slice(start, start + BATCH_ROWS)
        left = queries[rows[batch]]
        right = vectors[columns[batch]]
        scores[batch] = (left * right).sum(axis=1) / np.sqrt(
            (left * left).sum(axis=1) * (right * right).sum(axis=1)
        )
    return scores
