"""Queries on the outbound claim dumps."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.office import RUN_DATE, load_postal_index
from claimyard.operators import dumps, worklogs
from claimyard.operators.dumps import LINE_KEY
from claimyard.plans import outbound
from claimyard.session import materialize, new_scratch_path
from claimyard.sources.warehouse import Warehouse
from claimyard.streaming import files as file_streams


def _read_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).lines("dump")


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).lines("log")


def parse_claim_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each dump line and classify it as a claim (with its document), a malformed line, or other text."""
    output = outbound.parse_claims(
        _read_dumps(spark, data_dir), new_scratch_path(spark, "parsed")
    )
    return output.read("parsed").select(*LINE_KEY, "outcome", "document")


def audit_claim_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit summary of each complete outbound claim, including the sum of its service lines."""
    output = outbound.audit_claims(
        _read_dumps(spark, data_dir), new_scratch_path(spark, "audit")
    )
    return dumps.select_audit_summaries(output.read("ledger"))


def screen_loss_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each outbound claim's loss date precedes its first service date."""
    ledger = outbound.screen_loss_dates(
        _read_dumps(spark, data_dir), new_scratch_path(spark, "loss-dates")
    ).read("ledger")
    return dumps.select_validated_claims(ledger).select(
        *LINE_KEY, "cust_id", "pat_acct", "loss_date", "first_service_date", "outcome"
    )


def loss_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted report, per dump, of the claims whose first service date precedes their loss date."""
    claims = dumps.select_validated_claims(
        dumps.screen_loss_dates(_read_dumps(spark, data_dir))
    )
    return dumps.build_violation_report(materialize(claims.drop("line"), "screened"))


def drop_unresolved_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the outbound claims that have an unresolved issue in the work logs and return the rest."""
    output = outbound.drop_unresolved(
        _read_dumps(spark, data_dir),
        _read_logs(spark, data_dir),
        new_scratch_path(spark, "removal"),
    )
    return dumps.filter_passed(output.read("ledger")).select(
        *LINE_KEY, "vx_pm_sk", "cust_id", "pat_acct"
    )


def summarize_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines, keys and removed claims per type of unresolved issue."""
    return worklogs.removal_counts(
        _read_logs(spark, data_dir), dumps.parse_dumps(_read_dumps(spark, data_dir))
    )


def resolve_then_drop_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the logs' ZIP requests, then label each outbound claim ``kept``, ``removed`` or ``rescued``.

    A ``rescued`` claim would have been removed had the ZIP requests not been resolved first.
    """
    warehouse = Warehouse(spark, data_dir)
    postal_index = load_postal_index(warehouse)
    suffixes = warehouse.lists.terms("street_suffix")
    output = outbound.resolve_zips_and_drop_unresolved(
        warehouse.lines("dump"),
        warehouse.lines("log"),
        postal_index,
        suffixes,
        new_scratch_path(spark, "rescue"),
    )
    is_removed = F.col("outcome") == "unresolved"
    was_flagged = F.col("flagged_before")
    outcome = (
        F.when(is_removed, "removed").when(was_flagged, "rescued").otherwise("kept")
    )
    return (
        output.read("ledger")
        .filter("vx_pm_sk IS NOT NULL")
        .select(*LINE_KEY, "vx_pm_sk", outcome.alias("outcome"))
    )


def daily_outbound_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily outbound job and return line counts and charges per file and outcome, covering every dump line."""
    readers = functools.partial(_read_dumps, spark, data_dir), functools.partial(
        _read_logs, spark, data_dir
    )
    return outbound.run_daily_outbound(
        spark, *readers, RUN_DATE, new_scratch_path(spark, "outbound")
    ).read("accounting")


def stream_claim_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and audit the outbound claims as a stream and return their audit summaries."""
    warehouse = Warehouse(spark, data_dir)
    store = file_streams.digest_claims(
        warehouse.line_stream("dump"),
        warehouse.lines("log"),
        new_scratch_path(spark, "digests"),
    )
    return dumps.select_audit_summaries(store.appended("ledger"))
