"""Queries on the requests in the daily work logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.office import load_postal_index
from claimyard.operators.worklogs import resolve_requests, count_requests
from claimyard.plans.worklogs import fill_zips, resolve_logs
from claimyard.session import new_scratch_path
from claimyard.sources.store import AtomicOutput
from claimyard.sources.textfiles import read_logs
from claimyard.sources.warehouse import Warehouse
from claimyard.streaming import files as file_streams


def _run_log_resolution(warehouse: Warehouse) -> AtomicOutput:
    output_dir = new_scratch_path(warehouse.spark, "change-logs")
    return resolve_logs(
        warehouse.lines("log"),
        load_postal_index(warehouse),
        warehouse.lists,
        output_dir,
    )


def resolve_billing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an abbreviation for each overlong company name in the logs and a ZIP code for each address missing one."""
    return (
        _run_log_resolution(Warehouse(spark, data_dir))
        .read("resolutions")
        .drop("first_asked")
    )


def hand_on_change_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log lines from ``outgoing`` as the downstream job does, under the original log names."""
    return read_logs(
        spark, _run_log_resolution(Warehouse(spark, data_dir)).path("outgoing")
    )


def fill_log_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ZIP code for each logged address that is missing one, requiring a full street match."""
    warehouse = Warehouse(spark, data_dir)
    return fill_zips(
        warehouse.lines("log"),
        load_postal_index(warehouse),
        new_scratch_path(spark, "zips"),
    ).read("zips")


def summarize_log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resolved and unresolved requests per log and flag whether its change log is released downstream."""
    warehouse = Warehouse(spark, data_dir)
    logs = warehouse.lines("log")
    return count_requests(
        logs, resolve_requests(logs, load_postal_index(warehouse), warehouse.lists)
    )


def stream_log_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the logs as a stream and return the resulting resolutions."""
    warehouse = Warehouse(spark, data_dir)
    logs = warehouse.line_stream("log")
    postal_index = load_postal_index(warehouse)
    store = file_streams.resolve_logs(
        logs, postal_index, warehouse.lists, new_scratch_path(spark, "log-stream")
    )
    return store.appended("resolutions").drop("first_asked")
