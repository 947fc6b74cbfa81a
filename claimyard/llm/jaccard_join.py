"""An exact Jaccard similarity self-join on word shingles, with adaptive prefix filtering.

With shingles in a global order, rarest first, two sets that overlap in ``o`` shingles share at least ``m`` of them
within their first ``size - o + m``. Candidate pairs are generated from the shortest prefixes, where ``m`` is 1. Each
document then extends its prefix to the ``m`` with the lowest estimated cost, and only candidates with that many matches
are verified (Wang, Li and Feng, "Can we beat the prefix filtering?").

Shingles are compared by 64-bit hashes. The order is estimated and only affects the cost, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions.expressions import let
from claimyard.llm.components import (
    connected_components,
    distinct_node_pairs,
    cross_component_pairs,
    with_component,
)
from claimyard.llm.joins import semi_join, join_aggregate, anti_join
from claimyard.llm.postings import (
    pair_with_centres,
    min_overlap,
    passes_positional_filter,
)
from claimyard.llm.shingles import overlaps, compute_shingle_prefixes
from claimyard.session import materialize

# Approximate cost of verifying one candidate shingle from its text, relative to comparing one prefix shingle.
_VERIFY_COST = 5


@dataclass(frozen=True)
class JaccardJoin:
    """Links two documents if the Jaccard similarity of their shingle sets is at least ``percent`` %.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. A text that is null or has no words has no shingles and matches nothing. Duplicate rows are returned
    once per occurrence; rows with a null doc_id cannot be identified and are excluded.

    ``max_matches`` caps the number of prefix matches a document may require. ``counters`` is the size of the hashed
    document frequency table, broadcast at two bytes per counter; more counters give a better order on a large corpus.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 4
    counters: int = 1 << 22

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_shingles, component_id), where component_id is the smallest doc_id in the component.

        Identical sets are deduplicated before the join. Each set is first compared with the centres of its buckets.
        Then every candidate pair that could still merge two components is verified, so that no match is missed.
        """
        docs = docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("bigint"), "text"
        )
        prefixes = materialize(self._prefixes(docs), "prefixes")
        canonical_ids = prefixes.groupBy("digest").agg(F.min("doc_id").alias("first"))
        node = (
            F.when(F.col("size") > 0, F.col("first"))
            .otherwise(F.col("doc_id"))
            .alias("node")
        )
        doc_nodes = materialize(
            join_aggregate(prefixes, canonical_ids, "digest").select(
                "doc_id", "size", node
            ),
            "sets",
        )

        duplicate_ids = doc_nodes.filter(F.col("doc_id") != F.col("node")).select(
            "doc_id"
        )
        shared_postings = materialize(
            _shared_postings(anti_join(prefixes, duplicate_ids)), "postings"
        )
        profiles = materialize(self._profiles(shared_postings), "profiles")
        postings = shared_postings.filter(F.col("position") <= self._spare())

        positional_filter = passes_positional_filter(self.percent)
        centre_candidates = self._candidates(
            pair_with_centres(postings, positional_filter), profiles
        )
        components = connected_components(self._verify(centre_candidates, docs))
        pairs = cross_component_pairs(postings.drop("others"), components).filter(
            positional_filter
        )
        remaining_pairs = distinct_node_pairs(pairs).join(
            centre_candidates, ["left", "right"], "anti"
        )
        new_edges = self._verify(self._candidates(remaining_pairs, profiles), docs)
        if not new_edges.isEmpty():
            components = connected_components(new_edges.union(components))
        return with_component(doc_nodes, "node", components).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("component").alias("component_id"),
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest doc_id per component, with all columns. All null-doc_id rows are kept."""
        return anti_join(
            docs,
            self.classes(docs)
            .filter(F.col("doc_id") != F.col("component_id"))
            .select("doc_id"),
        )

    def _prefixes(self, docs: DataFrame) -> DataFrame:
        """Compute, for each shingle set, the longest prefix that any candidate pair may need."""
        slack_percent = 100 - self.percent
        return compute_shingle_prefixes(
            docs,
            self.shingle_words,
            percent=slack_percent,
            extra=self.max_matches,
            counters=self.counters,
        )

    def _spare(self) -> Column:
        """Return the maximum number of a set's shingles that a matching set may lack."""
        return F.floor(F.col("size") * (100 - self.percent) / 100)

    def _profiles(self, shared_postings: DataFrame) -> DataFrame:
        """Return (node, size, postings, required): each set's postings and the match count that minimises its cost.

        A candidate with m matches accounts for m of the postings that the prefix hits, at least m - 1 of them outside
        the longest posting list. This bounds the number of candidates to verify, which is traded off against the cost
        of comparing longer prefixes.
        """
        slack, cost_options = self._spare(), []
        base_hits = F.sum(
            F.when(F.col("position") <= slack, F.col("others")).otherwise(0)
        )
        for matches in range(1, self.max_matches + 1):
            hits = F.when(
                F.col("position") < slack + matches, F.col("others")
            ).otherwise(0)
            total_hits = F.sum(hits)
            max_candidates = F.floor(
                F.least(
                    base_hits,
                    total_hits / matches,
                    F.try_divide(total_hits - F.max(hits), F.lit(matches - 1)),
                )
            )
            cost = (
                base_hits * (slack + matches)
                + max_candidates * F.col("size") * _VERIFY_COST
            )
            option = F.struct(cost.alias("cost"), F.lit(matches).alias("matches"))
            cost_options.append(F.when(F.col("size") - slack >= matches, option))
        return shared_postings.groupBy("node", "size").agg(
            F.collect_set(F.struct("position", "bucket")).alias("postings"),
            F.array_min(F.array(*cost_options))["matches"].alias("required"),
        )

    def _candidates(self, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        """Keep the (left, right) pairs whose extended prefixes reach the larger of the two required match counts."""
        for side in ("left", "right"):
            pairs = pairs.join(
                profiles.select(
                    F.col("node").alias(side), F.struct("*").alias(f"{side}_set")
                ),
                side,
            )
        left = F.col("left_set")
        right = F.col("right_set")
        required = F.greatest(left["required"], right["required"])

        def get_prefix(profile: Column) -> Column:
            length = (
                profile["size"]
                - min_overlap(left["size"], right["size"], self.percent)
                + required
            )
            return let(
                length,
                lambda end: F.filter(
                    profile["postings"], lambda posting: posting["position"] < end
                )["bucket"],
            )

        candidates = pairs.filter(
            F.size(F.array_intersect(get_prefix(left), get_prefix(right))) >= required
        )
        return materialize(candidates.select("left", "right"), "candidates")

    def _verify(self, candidates: DataFrame, docs: DataFrame) -> DataFrame:
        """Keep the (left, right) candidates whose full shingle sets meet the similarity threshold."""
        texts = semi_join(
            docs,
            candidates.select(
                F.explode(F.array("left", "right")).alias("doc_id")
            ).distinct(),
        )
        for side in ("right", "left"):
            candidates = candidates.join(texts.toDF(side, f"{side}_text"), side)
        is_similar = (F.col("common") > 0) & (
            100 * F.col("common") >= self.percent * F.col("union")
        )
        return materialize(
            overlaps(candidates, self.shingle_words)
            .filter(is_similar)
            .select("left", "right"),
            "links",
        )


def _shared_postings(prefixes: DataFrame) -> DataFrame:
    """Return (node, size, position, bucket, others) for each prefix shingle (bucket) shared with other prefixes."""
    postings = prefixes.select("doc_id", "size", F.posexplode("prefix")).toDF(
        "node", "size", "position", "bucket"
    )
    bucket_counts = postings.groupBy("bucket").agg((F.count("*") - 1).alias("others"))
    return join_aggregate(postings, bucket_counts.filter(F.col("others") > 0), "bucket")
