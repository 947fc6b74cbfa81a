"""Snapshots of the billing tables, so that downstream jobs never put load on the live database."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.functions.expressions import nested_literal
from claimyard.sources.database import Database
from claimyard.sources.store import AtomicOutput, Store

# Partition column for reading each table. Use a unique key or timestamp, since the data can be skewed by customer.
BILLING_TABLES = {
    "claim_responses": "created_at",
    "payments": "trans_id",
    "pre_billing": "pm_sk",
    "raw_bills": "id",
    "customers": None,
}


def snapshot_database(
    spark: SparkSession, database: Database, output_dir: str
) -> AtomicOutput:
    """Run ``snapshot_tables`` on the billing tables. Each partition is read in a separate transaction."""
    tables = {
        name: database.table(spark, name, partition_col)
        for name, partition_col in BILLING_TABLES.items()
    }
    return snapshot_tables(spark, tables, output_dir)


def snapshot_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> AtomicOutput:
    """Publish all tables atomically in the ``Warehouse`` layout, with a ``manifest`` of the stored columns.

    The source is read exactly once, one table at a time. Timestamps are wall-clock times and are stored as
    ``timestamp_ntz``.
    """
    with Store(spark, output_dir).next() as output:
        manifests = [
            _build_manifest(
                name, output.save(f"{name}.parquet", _cast_timestamps_to_ntz(df))
            )
            for name, df in tables.items()
        ]
        output.add("manifest", functools.reduce(DataFrame.unionByName, manifests))
    return output


def _cast_timestamps_to_ntz(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: df[name].cast("timestamp_ntz")
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
    )


def _build_manifest(table_name: str, df: DataFrame) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, df.columns)).alias("filled"),
    )
    exploded_schema = F.posexplode(
        nested_literal(df.dtypes, "array<array<string>>")
    ).alias("place", "described")
    return counts.select(
        "*", F.lit(table_name).alias("table_name"), exploded_schema
    ).selectExpr(
        "table_name",
        "place + 1 AS column_no",
        "described[0] AS column_name",
        "described[1] AS data_type",
        "row_count",
        "row_count - filled[place] AS null_count",
    )
