"""Skew-tolerant joins.

None of these forces a broadcast: Spark broadcasts the right side if its runtime size allows, and shuffles otherwise.
Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from a shuffle,
which is not the case when the right side has just been aggregated by the join keys. Null-safe equality (``<=>``) gives
that side its own shuffle, so these joins are always eligible for skew optimization.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Left join ``table``, which must have one row per key. Its non-key columns are null for unmatched rows."""
    return _join(rows, table, keys, "left", nulls_match)


def having(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key is in ``table`` (left semi join). ``table`` must have one row per key."""
    return _join(rows, table, keys, "left_semi", nulls_match)


def lacking(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``table`` (left anti join). ``table`` must have one row per key."""
    return _join(rows, table, keys, "left_anti", nulls_match)


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    aliases = {key: f"_wanted_{key}" for key in keys}
    if not nulls_match:
        table = table.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def reindex_by_labels(key: str, labels: Sequence[str], summary: DataFrame) -> DataFrame:
    """Return one row of ``summary`` per label, filled with nulls for labels that have no match."""
    return (
        summary.sparkSession.tvf.explode(F.lit(list(labels)))
        .toDF(key)
        .join(summary, key, "left")
    )


def symmetric_difference(
    left: DataFrame, right: DataFrame, side_labels: tuple[str, str]
) -> DataFrame:
    """Return the distinct rows found in only one input, labeled by a leading ``side`` column. Uses a single shuffle."""
    tagged = left.withColumn("_in_left", F.lit(True)).unionByName(
        right.withColumn("_in_left", F.lit(False))
    )
    membership = tagged.groupBy(*left.columns).agg(
        F.every("_in_left").alias("_always"), F.some("_in_left").alias("_ever")
    )
    side = F.when(F.col("_always"), side_labels[0]).otherwise(side_labels[1])
    return membership.filter("_always = _ever").select(
        side.alias("side"), *left.columns
    )
