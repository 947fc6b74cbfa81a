"""Join helpers that avoid shuffling wide rows when the other side is small enough to broadcast, and handle key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.operators.joins import lookup
from claimyard.session import materialize

# Maximum number of integers in a broadcast table. Above this threshold, both sides are shuffled.
BROADCAST_NUMBERS = 2_000_000


def broadcast_if_small(df: DataFrame, num_values: int) -> DataFrame:
    """Add a broadcast hint to a table of ``num_values`` integers if it is within the broadcast threshold."""
    return F.broadcast(df) if num_values <= BROADCAST_NUMBERS else df


def join_aggregate(df: DataFrame, agg_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to ``agg_df``, an aggregate by ``key``, in a way that lets Spark split skewed keys."""
    return (
        lookup(df, agg_df.withColumn("_found", F.lit(True)), [key])
        .filter("_found")
        .drop("_found")
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose join key is in ``keys``, which has a single integer column named after that key."""
    return _filter_by_keys(df, keys, "semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join`` excludes, including those with a null key."""
    return _filter_by_keys(df, keys, "anti")


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    (key,), materialized_keys = keys.columns, materialize(keys, "keys")
    return df.join(
        broadcast_if_small(materialized_keys, materialized_keys.count()),
        df[key] == materialized_keys[key],
        how,
    )
