"""Fuzzy line-level deduplication with MinHash LSH.

Each line gets a MinHash signature over its character shingles. Lines that match in a band share a bucket, and are
connected by an edge if their exact Jaccard similarity meets the threshold. One line is kept per connected component.
The job uses only built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimyard.functions.expressions import any_of
from claimyard.llm.components import (
    connected_components,
    distinct_node_pairs,
    cross_component_pairs,
    with_component,
)
from claimyard.llm.joins import broadcast_if_small, semi_join, join_aggregate
from claimyard.llm.line_shingles import LineShingler, min_symmetric_difference
from claimyard.llm.postings import pair_with_centres, passes_positional_filter
from claimyard.session import default_settings, materialize

_TRIM_CHARACTERS = " \t\v\f\r"

# Hash aggregation is much faster for groups that fit the first-level hash map, so aim for this many bands per task.
_BANDS_PER_TASK = 180_000
_SPARK_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
        _BANDS_PER_TASK.bit_length()
    )
}
# For lines with more copies than this, only those in the first document are shuffled for signature computation.
_HIGH_DUPLICATE_COUNT = 100


@dataclass(frozen=True)
class LineDedup:
    """Deduplicates lines whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    Lines are split on LF and trimmed of ASCII whitespace before comparison; exact duplicates are identified by a 64-bit
    hash. Blank lines are always kept. Each component keeps the first line of the document with the smallest doc_id.
    Buckets larger than ``few_lines`` use prefix filtering, which finds the same edges as an all-pairs comparison.

    Null text stays null. Duplicate rows count as one document and get the same result. Rows with a null doc_id cannot
    be ordered, so they pass through unchanged and never cause other lines to be removed.
    """

    shingles: LineShingler = LineShingler()
    percent: int = 80
    few_lines: int = 16

    def drop_repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, text, removed_lines): the deduplicated text and the 1-based numbers of the removed lines."""
        duplicates = materialize(
            self.repeated_lines(docs).select("doc_id", "line_no"), "repeated"
        )
        removed_lines = F.sort_array(F.collect_set("line_no")).alias("removed_lines")
        removals = broadcast_if_small(
            duplicates.groupBy("doc_id").agg(removed_lines), 2 * duplicates.count()
        )
        docs_with_removals = docs.select("doc_id", "text").join(
            removals, "doc_id", "left"
        )
        retained_line_nos = F.array_except(
            F.sequence(F.lit(1), F.size("lines")), "removed_lines"
        )
        deduped_text = F.array_join(
            F.transform(
                retained_line_nos, lambda line_no: F.element_at("lines", line_no)
            ),
            "\n",
        )
        return docs_with_removals.withColumn(
            "lines", F.when(F.isnotnull("removed_lines"), F.split("text", "\n"))
        ).select(
            "doc_id",
            F.coalesce(deduped_text, "text").alias("text"),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
                "removed_lines"
            ),
        )

    def repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, line_no, keep_doc_id, keep_line_no), mapping each duplicate line to the retained line."""
        with default_settings(docs.sparkSession, _SPARK_CONF):
            occurrences = materialize(_explode_lines(docs).drop("line"), "places")
            counts = occurrences.groupBy("node").agg(
                F.count("*").alias("copies"), F.min("doc_id").alias("holder")
            )
            exact_duplicates = materialize(counts.filter(F.col("copies") > 1), "exact")
            bucket_members = materialize(
                _find_shared_buckets(
                    self._buckets(docs, occurrences, exact_duplicates)
                ),
                "members",
            )
            components = self._components(
                bucket_members,
                materialize(
                    _fetch_line_texts(bucket_members, docs, occurrences), "candidates"
                ),
            )
        near_duplicates = components.select(F.explode(F.array("node", "component")))
        clustered = with_component(
            semi_join(
                occurrences,
                exact_duplicates.select("node").union(near_duplicates).distinct(),
            ),
            "node",
            components,
        )
        location = F.struct("doc_id", "line_no")
        return (
            join_aggregate(
                clustered,
                clustered.groupBy("component").agg(F.min(location).alias("first")),
                "component",
            )
            .filter(location != F.col("first"))
            .select("doc_id", "line_no", "first.*")
            .toDF("doc_id", "line_no", "keep_doc_id", "keep_line_no")
        )

    def _buckets(
        self, docs: DataFrame, occurrences: DataFrame, exact_duplicates: DataFrame
    ) -> DataFrame:
        """Return (node, bucket) for each band of each distinct line, re-reading the few the fast pass cannot resolve.

        Lines are partitioned by node before signatures are computed, so each is shuffled once rather than per band.
        """
        frequent_lines = exact_duplicates.filter(
            F.col("copies") > _HIGH_DUPLICATE_COUNT
        ).select(F.col("node").alias("common"), "holder")
        is_redundant = (F.col("node") == F.col("common")) & (
            F.col("doc_id") != F.col("holder")
        )
        lines = _explode_lines(docs).join(
            broadcast_if_small(frequent_lines, 2 * frequent_lines.count()),
            is_redundant,
            "anti",
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, occurrences.count() * self.shingles.bands // _BANDS_PER_TASK
        )
        fast_buckets = materialize(
            self.shingles.quick_buckets(lines.repartition(num_partitions, "node")),
            "signatures",
        )
        unresolved_bands = (
            fast_buckets.filter(F.isnull("bucket"))
            .groupBy("node")
            .agg(F.collect_list("band").alias("bands"))
        )
        unresolved = materialize(unresolved_bands, "undecided")
        fallback_buckets = materialize(
            self.shingles.full_buckets(
                unresolved.join(
                    _fetch_line_texts(unresolved, docs, occurrences), "node"
                )
            ),
            "rest",
        )
        return (
            fast_buckets.filter(F.isnotnull("bucket"))
            .unionByName(fallback_buckets)
            .drop("band")
        )

    def _components(self, bucket_members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute the connected components of near-duplicate lines in two passes.

        The first compares each line with its bucket centres, which merges near-duplicate clusters in linear time. The
        second verifies all remaining candidate pairs that span two components, so no edge is missed.
        """
        postings = materialize(self._postings(bucket_members, texts), "postings")
        is_candidate = passes_positional_filter(self.percent) & F.arrays_overlap(
            "left.bands", "right.bands"
        )

        centre_pairs = materialize(pair_with_centres(postings, is_candidate), "pairs")
        components = connected_components(self._verify(centre_pairs, texts))
        pairs = cross_component_pairs(postings.drop("others"), components).filter(
            is_candidate
        )
        unverified_pairs = materialize(
            distinct_node_pairs(pairs).join(centre_pairs, ["left", "right"], "anti"),
            "untried",
        )
        if unverified_pairs.isEmpty():
            return components
        new_edges = self._verify(self._within_reach(unverified_pairs, texts), texts)
        return (
            components
            if new_edges.isEmpty()
            else connected_components(new_edges.union(components))
        )

    def _postings(self, bucket_members: DataFrame, texts: DataFrame) -> DataFrame:
        """Index each line by its small buckets, and by its rarest shingles instead of its large ones (``bands``)."""
        is_large_bucket = F.col("crowd") > self.few_lines
        small_bucket_postings = bucket_members.filter(~is_large_bucket).selectExpr(
            "bucket",
            "node",
            "array(bucket) AS bands",
            "0 AS size",
            "0 AS position",
            "crowd - 1 AS others",
        )
        large_buckets = (
            bucket_members.filter(is_large_bucket)
            .groupBy("node")
            .agg(F.collect_list("bucket").alias("bands"))
        )
        distinct_shingles = F.array_distinct(self.shingles.of(F.col("line")))
        shingle_sets = large_buckets.join(texts, "node").select(
            "node", "bands", distinct_shingles.alias("shingles")
        )
        shingle_sets = materialize(
            shingle_sets.withColumn("size", F.size("shingles")), "sets"
        )

        shingle = F.explode("shingles").alias("bucket")
        counts = (
            shingle_sets.select(shingle)
            .groupBy("bucket")
            .agg((F.count("*") - 1).alias("others"))
        )
        shared_shingles = materialize(counts.filter(F.col("others") > 0), "counts")
        rarest_first = Window.partitionBy("node").orderBy(
            F.asc_nulls_first("others"), "bucket"
        )
        prefixes = (
            shingle_sets.repartition("node")
            .select("node", "size", shingle)
            .join(
                broadcast_if_small(shared_shingles, 2 * shared_shingles.count()),
                "bucket",
                "left",
            )
            .withColumn("position", F.row_number().over(rarest_first) - 1)
            .filter(
                F.col("position")
                <= F.col("size").cast("bigint") * (100 - self.percent) / 100
            )
            .filter(F.isnotnull("others"))
        )
        return small_bucket_postings.unionByName(
            prefixes.join(shingle_sets.select("node", "bands"), "node")
        )

    def _within_reach(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Drop (left, right) pairs whose bitmaps prove they cannot meet the threshold. Each line is hashed once."""
        nodes = pairs.select(
            F.explode(F.array("left", "right")).alias("node")
        ).distinct()
        bitmaps = materialize(self.shingles.bitmaps(semi_join(texts, nodes)), "bitmaps")
        for side in ("left", "right"):
            pairs = pairs.join(
                bitmaps.toDF(side, f"{side}_count", f"{side}_bitmap"), side
            )
        min_difference = min_symmetric_difference(
            F.col("left_bitmap"), F.col("right_bitmap")
        )
        total_count = F.col("left_count") + F.col("right_count")
        return pairs.filter(
            (100 + self.percent) * min_difference <= (100 - self.percent) * total_count
        ).select("left", "right")

    def _verify(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the (left, right) pairs that meet the Jaccard threshold.

        Most dissimilar pairs already fail the cheaper first check, which counts repeated shingles.
        """

        def meets_threshold(left_shingles: Column, right_shingles: Column) -> Column:
            return 100 * (
                F.size(left_shingles).cast("bigint") + F.size(right_shingles)
            ) >= (100 + self.percent) * F.col("union")

        for side in ("left", "right"):
            pairs = pairs.join(texts.toDF(side, f"{side}_line"), side)
        hash_columns = {
            f"{side}_hashes": self.shingles.of(F.col(f"{side}_line"))
            for side in ("left", "right")
        }
        left, right = map(F.col, hash_columns)
        shingled_pairs = pairs.withColumns(hash_columns).withColumn(
            "union", F.size(F.array_union(left, right)).cast("bigint")
        )
        is_similar = meets_threshold(left, right) & meets_threshold(
            F.array_distinct(left), F.array_distinct(right)
        )
        # Materialize the flag before filtering; filtering on it directly would compute each shingle set twice.
        flagged_pairs = materialize(
            shingled_pairs.select("left", "right", is_similar.alias("similar")),
            "verdicts",
        )
        return flagged_pairs.filter("similar").drop("similar")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return (doc_id, line_no, line, node) for each non-blank line. Identical lines share a node ID."""
    exploded = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(F.split("text", "\n"))
    )
    # Trimming a custom character set scans the whole line, so skip it for the many lines that do not need it.
    raw_line = F.col("col")
    needs_trim = any_of(
        raw_line.startswith(character) | raw_line.endswith(character)
        for character in _TRIM_CHARACTERS
    )
    line = F.when(needs_trim, F.btrim(raw_line, F.lit(_TRIM_CHARACTERS))).otherwise(
        raw_line
    )
    lines = exploded.select(
        "doc_id", (F.col("pos") + 1).alias("line_no"), line.alias("line")
    )
    return lines.filter(F.col("line") != "").withColumn("node", F.xxhash64("line"))


def _fetch_line_texts(
    requested_nodes: DataFrame, docs: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return (node, line) for ``requested_nodes``, re-splitting only the first document that contains each."""
    nodes = materialize(requested_nodes.select("node").distinct(), "nodes")
    nodes = broadcast_if_small(nodes, nodes.count())
    first_docs = (
        occurrences.join(nodes, "node", "semi")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    lines = _explode_lines(semi_join(docs, first_docs.select("doc_id").distinct()))
    return lines.join(nodes, "node", "semi").select("node", "line").distinct()


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return (bucket, node, crowd) for each line in a bucket with multiple lines. ``crowd`` is the bucket size."""
    bucket_sizes = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1"),
        "crowds",
    )
    return entries.join(
        broadcast_if_small(bucket_sizes, 2 * bucket_sizes.count()), "bucket"
    )
