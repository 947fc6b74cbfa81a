"""Queries on extracts, snapshots, converted files and configuration workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators.exchange import (
    filter_readable_rows,
    get_unreadable_files,
    extract_workbook_rules,
)
from claimyard.plans import exchange, snapshot
from claimyard.session import new_scratch_path
from claimyard.sources.delimited import PIPE_DELIMITED_CRLF
from claimyard.sources.warehouse import Warehouse


def export_accepted_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accepted bills to per-customer extracts and read them back."""
    bills = Warehouse(spark, data_dir).table("raw_bills")
    output = exchange.export_accepted(bills, new_scratch_path(spark, "extract"))
    return PIPE_DELIMITED_CRLF.read(
        spark, output.path("extract"), exchange.select_accepted_bills(bills).schema
    )


def export_customer_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a sample of ten accepted bills per customer and return the sampled rows."""
    output = exchange.export_samples(
        Warehouse(spark, data_dir).table("raw_bills"),
        new_scratch_path(spark, "samples"),
    )
    return output.read("samples").select(
        "id", "cust_id", "sample_no", "pat_acct", "created_at", "gross_charges"
    )


def convert_line_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the feeds, dumps and logs with CRLF line endings and return the file manifest."""
    lines = (
        Warehouse(spark, data_dir)
        .table("file_lines")
        .filter("folder IN ('feed', 'dump', 'log')")
    )
    return exchange.convert_line_endings(
        lines, new_scratch_path(spark, "windows-files")
    ).read("manifest")


def convert_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the configuration workbooks to pipe-delimited text and return the rows written."""
    output = exchange.convert_workbooks(
        Warehouse(spark, data_dir).table("workbooks"),
        new_scratch_path(spark, "workbooks"),
    )
    return filter_readable_rows(output.read("sheets"))


def config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account-return rules that differ between the workbooks and the stored customer configuration."""
    tables = map(Warehouse(spark, data_dir).table, ("workbooks", "customers"))
    return exchange.find_config_drift(*tables, new_scratch_path(spark, "drift")).read(
        "differences"
    )


def list_unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unreadable configuration workbooks with their failure reason and file size."""
    return get_unreadable_files(
        extract_workbook_rules(Warehouse(spark, data_dir).table("workbooks"))
    )


def load_config_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's latest readable workbook, if any, and return its distinct account-return rules."""
    table = exchange.get_customers_table(spark, new_scratch_path(spark, "customers"))
    exchange.load_workbooks(
        *map(Warehouse(spark, data_dir).table, ("workbooks", "customers")), table
    )
    return (
        table.read()
        .selectExpr("cust_id", "inline(return_config)", "source_file")
        .distinct()
    )


def snapshot_database_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the billing tables from the warehouse directory and return the manifest of columns, types and counts."""
    tables = {
        name: Warehouse(spark, data_dir).table(name) for name in snapshot.BILLING_TABLES
    }
    return snapshot.snapshot_tables(
        spark, tables, new_scratch_path(spark, "snapshot")
    ).read("manifest")
