"""Partitioning helpers for cases where Spark's default size-based partitioning would leave cores idle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.sources.files import FileSystem

# On-disk bytes per task: the minimum that justifies a task, and the size above which an input is already parallel.
_TASK_BYTES = 200 << 10
_PARALLEL_BYTES = 256 << 20


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if the input has too few row groups to keep all cores busy.

    A single task reads an entire Parquet row group, which can hold a million documents. Large inputs are not shuffled.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_tasks = min(num_cores, size_bytes // _TASK_BYTES)
    if (
        num_tasks < 2
        or size_bytes > num_cores * _PARALLEL_BYTES
        or _has_enough_scan_splits(df, size_bytes, num_tasks)
    ):
        return df
    return df.repartition(num_tasks)


def _has_enough_scan_splits(df: DataFrame, size_bytes: int, num_tasks: int) -> bool:
    """Return whether the file scan already yields at least ``num_tasks`` splits.

    Spark splits files only at row group boundaries, and the split size is never below the file open cost.
    """
    spark, files = df.sparkSession, df.inputFiles()
    if len(files) >= num_tasks:
        return True
    row_group_counts = (
        FileSystem(spark, file).row_groups(file)
        for file in files
        if file.endswith(".parquet")
    )
    return (
        size_bytes >= num_tasks * spark._jconf.filesOpenCostInBytes()
        and sum(row_group_counts) >= num_tasks
    )


def pinned(scan: DataFrame) -> DataFrame:
    """Pin a file scan's partitioning so every read assigns the same rows to the same tasks, even after executor loss.

    Spark otherwise recomputes file splits for each query from the cores available at the time. Nothing is persisted
    and the rows stay in the JVM. Strings are round-tripped through binary to preserve invalid UTF-8.
    """
    spark = scan.sparkSession
    string_cols = [name for name, dtype in scan.dtypes if dtype == "string"]
    binary_jdf = scan.withColumns(
        {name: F.col(name).cast("binary") for name in string_cols}
    )._jdf
    pinned_df = DataFrame(
        spark._jsparkSession.createDataFrame(binary_jdf.rdd(), binary_jdf.schema()),
        spark,
    )
    return pinned_df.withColumns(
        {name: F.col(name).cast("string") for name in string_cols}
    )


def range_partition_and_sort(
    df: DataFrame, partition_cols: Sequence[Column | str], then: Sequence[str] = ()
) -> DataFrame:
    """Sort rows for writing; tasks are cut only between different values of ``by``.

    Naming the number of tasks keeps Spark from merging small ones, whose cost lies in opening files, not in bytes.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(num_partitions, *partition_cols).sortWithinPartitions(
        *partition_cols, *then
    )
