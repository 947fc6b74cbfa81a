"""Generate candidate pairs of sets from inverted-index postings (bucket, node, size, position, others).

A posting records that the set ``node``, which has ``size`` elements, contains the element ``bucket`` at ``position``
under a global ordering. ``others`` is the number of other sets that contain that element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimyard.llm.components import canonicalize_edges
from claimyard.llm.joins import join_aggregate

# Each set is compared with its top-ranked centre, plus a few more if each could save at least the threshold in pairs.
_NUM_CENTRES = 4
_LARGE_BUCKET_THRESHOLD = 256


def min_overlap(left_size: Column, right_size: Column, percent: int) -> Column:
    """Return the minimum intersection size for two sets to have a Jaccard similarity of ``percent`` %."""
    return F.ceil((left_size.cast("bigint") + right_size) * percent / (100 + percent))


def passes_positional_filter(percent: int) -> Column:
    """Check whether the left and right postings both leave enough elements to reach the minimum overlap."""
    required_overlap = min_overlap(F.col("left.size"), F.col("right.size"), percent)
    return (
        F.least(
            *(
                F.col(f"{side}.size") - F.col(f"{side}.position")
                for side in ("left", "right")
            )
        )
        >= required_overlap
    )


def pair_with_centres(postings: DataFrame, candidate_filter: Column) -> DataFrame:
    """Return the candidate pairs (left, right) to verify first, which connect near-duplicate clusters in linear time.

    A bucket's centre is the set in which that element has the lowest position. Each set is paired with the centres of
    its largest buckets, considering only those where its own posting (left) and the centre's posting (right) satisfy
    ``candidate_filter``.
    """
    posting = F.struct(
        "position",
        "node",
        *postings.drop("position", "node", "bucket", "others").columns,
    )
    centres = postings.groupBy("bucket").agg(F.min(posting).alias("right"))
    pairs = join_aggregate(postings.withColumn("left", posting), centres, "bucket")
    ranked_centres = (
        pairs.filter(candidate_filter & (F.col("node") != F.col("right.node")))
        .groupBy("node", F.col("right.node").alias("centre"))
        .agg(F.sum("others").alias("crowd"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("node").orderBy(F.desc("crowd"), "centre")
            ),
        )
    )
    is_selected = (F.col("rank") == 1) | (
        (F.col("rank") <= _NUM_CENTRES) & (F.col("crowd") >= _LARGE_BUCKET_THRESHOLD)
    )
    return canonicalize_edges(
        ranked_centres.filter(is_selected)
        .select("node", "centre")
        .toDF("left", "right")
    ).distinct()
