"""Tests for connected components, cross-component candidate pairs and array utilities."""

from __future__ import annotations

import itertools
import random

import numpy as np

from claimyard.llm.arrays import compress, decompress, slice_by_size
from claimyard.llm.components import connected_components, cross_component_pairs
from claimyard.llm.sums import sum_over_partitions
from tests.builders import create_df
from tests.llm.corpus import find_connected_components

EDGE_SCHEMA = "left bigint, right bigint"


def test_finds_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(rng.sample(range(60), 60)),
        *[(1999, leaf) for leaf in range(1000, 1300)],
        *[(-rng.randrange(1, 200), -rng.randrange(1, 200)) for _ in range(120)],
        (5000, 5000),
    ]
    expected = find_connected_components(itertools.chain(*edges), edges)
    actual = connected_components(
        create_df(spark, EDGE_SCHEMA, [*edges, *edges[:9], (7, None)])
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(create_df(spark, EDGE_SCHEMA, [])).collect() == []


def test_skewed_bucket_yields_exactly_the_cross_component_pairs(spark):
    component_by_node = {
        node: 0 if node < 700 else node - node % 2 for node in range(705)
    }
    members_df = create_df(
        spark,
        "bucket bigint, node bigint",
        [(1, node) for node in component_by_node] + [(2, 3), (2, 4)],
    )
    pairs_df = cross_component_pairs(
        members_df,
        create_df(
            spark,
            EDGE_SCHEMA,
            [edge for edge in component_by_node.items() if len(set(edge)) > 1],
        ),
    )
    expected = [
        (left, right)
        for left in component_by_node
        for right in component_by_node
        if component_by_node[left] != component_by_node[right]
    ]
    assert sorted(pairs_df.select("left.node", "right.node").collect()) == expected


def test_sums_arrays_across_partitions_and_stripes(spark):
    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 40_000, minlength=40_000)
            for batch in batches
        )

    totals = sum_over_partitions(
        spark.range(100_000, numPartitions=3), compute_histogram, (2, 20_000), np.int64
    )
    assert totals.tolist() == [[3] * 20_000, [2] * 20_000]
    assert not sum_over_partitions(spark.range(0), compute_histogram, 40_000).any()


def test_slice_by_size_does_not_split_oversized_item():
    assert list(slice_by_size([3, 3, 50, 0, 1], 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(slice_by_size([], 5)) == []


def test_array_compression_round_trips():
    for values in (
        np.array([], np.int32),
        np.array([2**64 - 1, 0], np.uint64),
        np.linspace(-1, 1, 999),
    ):
        assert decompress(compress(values), values.dtype).tolist() == values.tolist()
