"""Per-group ranking and deduplication that never sort a whole group in one task. Null is a valid grouping key."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimyard.functions.expressions import alias_columns
from claimyard.operators.joins import lookup
from claimyard.session import materialize


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Keep each group's row with the lowest ``order_by``. Partial aggregation deduplicates before the shuffle."""
    return _keep_one_per_group(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Keep each group's row with the highest ``order_by``."""
    return _keep_one_per_group(df, keys, order_by, F.max_by)


def _keep_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    non_key_cols = F.struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_fn(non_key_cols, order_by).alias("_kept"))
        .select(*keys, "_kept.*")
    )


def get_max_per_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the keys and the maximum of ``column`` for each group that has a non-null value."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(F.max(column).alias(column))
    )


def get_latest_per_group(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return each group's latest rows, including ties. Spark applies the rank limit before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(time_col)))
    return (
        df.filter(F.col(time_col).isNotNull())
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, output_col: str
) -> DataFrame:
    """Return each group's first ``n`` rows, numbered from 1. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def get_top_n(df: DataFrame, order_by: str, n: int, output_col: str) -> DataFrame:
    """Return the first ``n`` rows overall, numbered from 1. Each task emits at most ``n`` rows."""
    top_rows = df.orderBy(order_by).limit(n)
    sorted_rows = F.array_sort(
        F.collect_list(F.struct(F.col(order_by), F.struct("*").alias("row")))
    )["row"]
    numbered = top_rows.agg(sorted_rows.alias("rows")).select(
        F.posexplode("rows").alias("index", "row")
    )
    return numbered.select("row.*", (F.col("index") + 1).alias(output_col))


def add_row_numbers_from_runs(
    df: DataFrame,
    run_keys: Sequence[str],
    group_exprs: Mapping[str, Column],
    output_col: str,
    stabilize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Number each group's rows from 1, given sorted runs within partitions that ``run_keys`` identify and order.

    The ``group_exprs`` columns are derived from ``run_keys`` and replace them. A row's number is its position in its
    run plus the sizes of the group's earlier runs, so rows need no repartitioning and only one row per run is sorted.
    The input is read twice, to count and then to number, so ``stabilize_fn`` must make it deterministic across reads.
    """
    indexed = stabilize_fn(df.withColumn("_place", F.monotonically_increasing_id()))
    runs = indexed.groupBy(*run_keys).agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    runs = runs.withColumn("_group", F.struct(*alias_columns(group_exprs)))
    offset = F.sum("size").over(
        Window.partitionBy("_group").orderBy(*run_keys)
    ) - F.col("last")
    offsets = materialize(
        runs.select(*run_keys, "_group", offset.alias("_shift")), "shifts"
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(output_col)
    return lookup(indexed, offsets, run_keys, nulls_match=True).select(
        "_group.*", *df.drop(*run_keys).columns, row_number
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by a unique ``order_by``. Range partitioning splits large groups across tasks."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    runs = sorted_df.withColumn("_task", F.spark_partition_id())
    group_exprs = {key: F.col(key) for key in keys}
    materialize_runs = functools.partial(materialize, label="runs")
    return add_row_numbers_from_runs(
        runs, [*keys, "_task"], group_exprs, output_col, materialize_runs
    ).select(*df.columns, output_col)
