"""Distributed union-find, and generation of candidate edges that could still merge two components."""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.llm.joins import join_aggregate
from claimyard.session import materialize

# Target edges per task, and therefore per output file, for the many short stages of union-find.
_EDGES_PER_TASK = 100_000

# Approximate number of bucket members per salted join key, so that a skewed bucket is spread across many tasks.
_MEMBERS_PER_BLOCK = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node that is connected, directly or transitively, to a smaller node.

    ``edges`` has the integer columns left and right. A component's id is its smallest node, which is omitted from the
    result. Each iteration attaches every node to its smallest neighbour, compresses the paths and remaps the edges to
    the roots. The number of roots that still have edges halves within two iterations. Nothing is collected to the
    driver, and every step is a min aggregation or a join that Spark can split, so components can be of any size.
    """
    edges = canonicalize_edges(edges)
    num_partitions = math.ceil(edges.count() / _EDGES_PER_TASK)
    forests = []
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("right").alias("node")).agg(
            F.min("left").alias("component")
        )
        forests.append(
            _compress_paths(
                materialize(parents.coalesce(num_partitions), "parents"), num_partitions
            )
        )
        for side in ("left", "right"):
            edges = (
                with_component(edges, side, forests[-1])
                .drop(side)
                .withColumnRenamed("component", side)
            )
        edges = materialize(
            canonicalize_edges(edges).distinct().coalesce(num_partitions), "links"
        )
    if len(forests) > 1:
        return _compress_paths(
            functools.reduce(DataFrame.union, forests), num_partitions
        )
    return forests[0] if forests else edges.limit(0).toDF("node", "component")


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order each (left, right) edge so that the smaller node is on the left, and drop self-loops."""
    ordered = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return ordered.filter(F.col("left") < F.col("right"))


def _compress_paths(parents: DataFrame, num_partitions: int) -> DataFrame:
    """Point every node at its root by pointer jumping. Each iteration halves the depth of the trees."""
    while not parents.join(
        parents.select(F.col("node").alias("component")), "component", "semi"
    ).isEmpty():
        grandparents = with_component(
            parents.toDF("child", "parent"), "parent", parents
        )
        parents = materialize(
            grandparents.select(F.col("child").alias("node"), "component").coalesce(
                num_partitions
            ),
            "parents",
        )
    return parents


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the component of the node in ``node_col``. A node missing from ``components`` is its own component."""
    joined = df.join(components.toDF(node_col, "component"), node_col, "left")
    return joined.withColumn("component", F.coalesce("component", node_col))


def cross_component_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pair the members (bucket, node, ...) of each bucket that belong to different components, in both orders.

    The result has two structs, left and right, holding the member columns. Members of a bucket's largest component are
    never joined with each other, so once a large near-duplicate cluster is merged, its cost is linear in its size.
    """
    labelled = with_component(members, "node", components)
    counts_by_bucket = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = counts_by_bucket.agg(
        F.max(F.struct("count", "component")).alias("top"),
        F.sum("count").alias("total"),
    )
    mixed_buckets = bucket_stats.filter(F.col("total") > F.col("top.count")).select(
        "bucket",
        F.col("top.component").alias("largest"),
        F.ceil(F.col("top.count") / _MEMBERS_PER_BLOCK).alias("inner_blocks"),
        F.ceil((F.col("total") - F.col("top.count")) / _MEMBERS_PER_BLOCK).alias(
            "outer_blocks"
        ),
    )
    mixed_members = materialize(
        join_aggregate(labelled, mixed_buckets, "bucket"), "contested"
    )

    # The largest component is salted into negative block ids, which only members of other components probe.
    in_largest = F.col("component") == F.col("largest")
    salt = F.xxhash64("node")
    salted_block = F.when(in_largest, -1 - F.pmod(salt, "inner_blocks")).otherwise(
        F.pmod(salt, "outer_blocks")
    )
    probe_blocks = F.sequence(
        F.when(in_largest, 0).otherwise(-F.col("inner_blocks")),
        F.col("outer_blocks") - 1,
    )
    member = F.struct("component", *members.drop("bucket").columns)
    replicated = mixed_members.select(
        "bucket", F.explode(probe_blocks).alias("block"), member.alias("left")
    )
    salted = mixed_members.select(
        "bucket", salted_block.alias("block"), member.alias("right")
    )
    pairs = replicated.join(salted, ["bucket", "block"])
    return pairs.filter(F.col("left.component") != F.col("right.component")).select(
        "left", "right"
    )


def distinct_node_pairs(pairs: DataFrame) -> DataFrame:
    """Reduce the output of ``cross_component_pairs`` to distinct (left, right) node pairs, smaller node first."""
    return (
        pairs.filter("left.node < right.node")
        .select("left.node", "right.node")
        .toDF("left", "right")
        .distinct()
    )
