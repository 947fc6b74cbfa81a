"""Tests for the vector index and nearest-neighbour search, checked against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from claimyard.llm import queries
from claimyard.llm.nearest_neighbours import (
    measure_recall,
    search_index,
    prune_candidates,
)
from claimyard.llm.vector_index import build_index, l2_normalize
from tests.builders import create_df, read_table
from tests.comparison import assert_same_rows

INPUT_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int = 5
) -> list[tuple]:
    ids = list(vectors)
    unit_vectors = np.array(
        [np.array(row) / math.hypot(*row) for row in vectors.values()]
    )
    neighbours = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids.index(query_id)]).sum(axis=1).tolist()
        ranked = sorted(
            (-score, vec_id) for score, vec_id in zip(scores, ids) if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_full_scan_is_exact_with_skewed_vectors_and_small_cells(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(600, 20)).tolist()))
    vectors.update({vec_id: vectors[0] for vec_id in range(0, 600, 3)})
    vectors_df = create_df(spark, INPUT_SCHEMA, vectors.items()).selectExpr(
        "*", "1 AS vector", "2 AS list_id", "3 AS query_id"
    )
    index = build_index(vectors_df)
    neighbours_df = search_index(
        index,
        vectors_df.filter("vec_id % 7 = 0"),
        probes=600,
        caution=math.inf,
        cell_rows=64,
    )
    assert index.list_sizes.sum() == 600
    assert_same_rows(
        neighbours_df.collect(),
        brute_force_nearest_neighbours(vectors, list(range(0, 600, 7))),
    )


def test_index_trained_on_sample_needs_few_probes_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 96))[rng.integers(30, size=3000)] + 0.4 * rng.normal(
        size=(3000, 96)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, INPUT_SCHEMA, vectors.items())
    index = build_index(vectors_df, sample_rows=1500)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    neighbours_df = search_index(index, queries_df)
    measured_recall = recall(
        neighbours_df.collect(),
        brute_force_nearest_neighbours(vectors, list(range(0, 3000, 50))),
    )
    assert index.layout.probes <= len(index.list_sizes) / 5
    assert measured_recall >= 0.9 and measure_recall(
        index, queries_df, neighbours_df
    ) == pytest.approx(measured_recall)


def test_candidate_is_pruned_on_first_block_unless_pruning_is_disabled():
    query = l2_normalize(np.ones((1, 64)))
    candidate = l2_normalize(np.array([[-1.0] * 2 + [1.0] * 62]))
    blocks = [
        np.split(vector.astype(np.float32), 4, axis=1) for vector in (query, candidate)
    ]
    radius = np.array([1.01 * ((query - candidate) ** 2).sum()])
    assert [
        len(prune_candidates(*blocks, radius, pruning_margin)[0])
        for pruning_margin in (2.1, math.inf)
    ] == [0, 1]


def test_handles_invalid_and_duplicate_rows_and_fewer_than_k_candidates(spark):
    vectors = {1: [1.0, 0.0], 2: [1e300, 1e300], 3: [-1e-300, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = create_df(
        spark,
        INPUT_SCHEMA,
        [
            *vectors.items(),
            *vectors.items(),
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 0.0]),
        ],
    )
    assert_same_rows(
        search_index(build_index(vectors_df), vectors_df).collect(),
        brute_force_nearest_neighbours(vectors, [1, 2, 3]),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors_df = create_df(spark, INPUT_SCHEMA, rows)
    assert search_index(build_index(vectors_df), vectors_df).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, data_root, size):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table(data_root / size, "embeddings").to_pylist()
    }
    expected = brute_force_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    actual = queries.nearest_neighbours(spark, str(data_root / size)).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
