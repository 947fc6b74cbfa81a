"""Path-based job entry points. Each is a subcommand of ``python -m claimyard`` and returns its published output."""

from __future__ import annotations

import functools
import os
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard import office
from claimyard.functions.money import REPAIR_TOLERANCE
from claimyard.office import FEED_CUSTOMER, OWN_CHANNEL, OWN_PAYER, REMIT_TO
from claimyard.operators.bills import get_settled_accounts
from claimyard.operators.forms import RemitAddress
from claimyard.operators.records import BackfillScope
from claimyard.operators.repairs import UNLISTED_PLACES, RepairPolicy
from claimyard.plans import (
    counties,
    daily,
    exchange,
    forms,
    ingest,
    outbound,
    reconcile,
    records,
    repair,
    snapshot,
    worklogs,
)
from claimyard.sources.database import Database
from claimyard.sources.files import read_files
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.textfiles import (
    LATIN_1,
    read_exact_lines,
    read_lines,
    read_logs,
    stream_lines,
)
from claimyard.sources.warehouse import Warehouse
from claimyard.streaming import bills as bill_streams
from claimyard.streaming import files as file_streams
from claimyard.streaming import remittances as remittance_streams


def _read_feed_lines(warehouse: Warehouse, folder: str) -> DataFrame:
    return read_lines(warehouse.spark, folder, encoding=LATIN_1)


def ingest_feeds(
    warehouse: Warehouse,
    source: str,
    output: str,
    feed_customer: int = FEED_CUSTOMER,
    own_payer: str = OWN_PAYER,
) -> AtomicOutput:
    """Parse a folder of account feeds into claim documents."""
    spec = office.load_feed_spec(warehouse, feed_customer, own_payer)
    return ingest.ingest_feed_folder(warehouse.spark, source, spec, output)


def route_feeds(
    warehouse: Warehouse,
    source: str,
    output: str,
    feed_customer: int = FEED_CUSTOMER,
    own_payer: str = OWN_PAYER,
) -> AtomicOutput:
    """Ingest account feeds and route each claim by whether its account already exists."""
    spec = office.load_feed_spec(warehouse, feed_customer, own_payer)
    return ingest.route_feed(
        _read_feed_lines(warehouse, source), spec, warehouse.table("raw_bills"), output
    )


def audit_feeds(
    warehouse: Warehouse,
    source: str,
    output: str,
    feed_customer: int = FEED_CUSTOMER,
    own_payer: str = OWN_PAYER,
) -> AtomicOutput:
    """Ingest account feeds with their service lines and validate the totals."""
    spec = office.load_feed_spec(warehouse, feed_customer, own_payer)
    return ingest.audit_feed_charges(_read_feed_lines(warehouse, source), spec, output)


def load_feeds(
    warehouse: Warehouse,
    source: str,
    output: str,
    feed_customer: int = FEED_CUSTOMER,
    own_payer: str = OWN_PAYER,
) -> AtomicOutput:
    """Incrementally merge new feed files into the current claims table."""
    spec = office.load_feed_spec(warehouse, feed_customer, own_payer)
    return ingest.load_feed_folder(
        source, spec, ingest.get_claims_table(warehouse.spark, output)
    )


def stage_bills(warehouse: Warehouse, run_date: date, output: str) -> AtomicOutput:
    """Stage recent pending bills for unsettled accounts."""
    return repair.stage_bills(
        warehouse.table("raw_bills"),
        warehouse.table("customers"),
        warehouse.lists,
        run_date,
        output,
    )


def list_pending(warehouse: Warehouse, run_date: date, output: str) -> AtomicOutput:
    """Write the staff worklist of pending bills."""
    return repair.write_worklist(
        warehouse.table("raw_bills"), warehouse.lists, run_date, output
    )


def repair_bills(
    warehouse: Warehouse,
    run_date: date,
    output: str,
    tolerance: Decimal = REPAIR_TOLERANCE,
    allowed_places: Sequence[tuple[str, str]] = UNLISTED_PLACES,
) -> AtomicOutput:
    """Repair the facility names, cities, totals and ZIPs of held bills."""
    bills = warehouse.table("raw_bills")
    customers = warehouse.table("customers")
    policy = RepairPolicy(tolerance, allowed_places)
    return repair.repair_bills(
        bills, customers, office.load_directories(warehouse), run_date, output, policy
    )


def run_pending(
    warehouse: Warehouse,
    run_date: date,
    output: str,
    tolerance: Decimal = REPAIR_TOLERANCE,
    allowed_places: Sequence[tuple[str, str]] = UNLISTED_PLACES,
) -> AtomicOutput:
    """Run the daily bill queue pipeline: ingest new bills, repair held bills and accept released batches."""
    table = daily.get_queues_table(warehouse.spark, output)
    policy = RepairPolicy(tolerance, allowed_places)
    bills = warehouse.table("raw_bills")
    directories = office.load_directories(warehouse).stored()
    return daily.process_pending_bills(bills, directories, run_date, table, policy)


def merge_repairs(warehouse: Warehouse, source: str, output: str) -> AtomicOutput:
    """Merge the newest run in the output folder of repair-bills into the stored bills."""
    staging = Store(warehouse.spark, source).current().read("staging")
    return repair.merge_repairs(
        staging,
        warehouse.table("raw_bills"),
        repair.get_bills_table(warehouse.spark, output),
    )


def release_city_fixes(
    warehouse: Warehouse, run_date: date, output: str
) -> AtomicOutput:
    """Correct invalid cities and export the batches with no remaining issues."""
    bills = warehouse.table("raw_bills")
    customers = warehouse.table("customers")
    return repair.release_city_fixes(
        bills, customers, office.load_postal_index(warehouse), run_date, output
    )


def load_released(warehouse: Warehouse, source: str, output: str) -> AtomicOutput:
    """Accept the bills exported by the latest run in the release-city-fixes output folder."""
    export_path = Store(warehouse.spark, source).current().path("keyed_export")
    return repair.load_released(
        export_path,
        warehouse.table("raw_bills"),
        repair.get_bills_table(warehouse.spark, output),
    )


def reconcile_remittances(
    warehouse: Warehouse,
    output: str,
    customer: int | None = None,
    by_insurer: bool = False,
    own_channel: str = OWN_CHANNEL,
) -> AtomicOutput:
    """Reconcile 'already paid' responses against posted payments."""
    tables = map(
        warehouse.table, ("claim_responses", "payments", "pre_billing", "customers")
    )
    rules = office.load_response_rules(warehouse, own_channel)
    return reconcile.reconcile_remittances(*tables, rules, output, customer, by_insurer)


def backfill_descriptions(
    warehouse: Warehouse,
    output: str,
    after_key: int | None = None,
    skip_customers: Sequence[int] = (),
) -> AtomicOutput:
    """Backfill missing diagnosis descriptions in the billing records table."""
    table = records.get_records_table(warehouse.spark, output)
    diagnosis_lookup = warehouse.lists.entries("diagnosis")
    scope = BackfillScope(after_key, skip_customers)
    return records.backfill_descriptions(
        warehouse.table("pre_billing"), table, diagnosis_lookup, scope
    )


def run_billing(warehouse: Warehouse, logs: str, output: str) -> AtomicOutput:
    """Run the daily billing pipeline: resolve log requests, correct and enrich records, and export those ready."""
    log_lines = read_logs(warehouse.spark, logs)
    table = records.get_records_table(warehouse.spark, output)
    postal_index = office.load_postal_index(warehouse)
    return daily.run_daily_billing(
        warehouse.table("pre_billing"), log_lines, postal_index, warehouse.lists, table
    )


def apply_log_changes(warehouse: Warehouse, logs: str, output: str) -> AtomicOutput:
    """Merge corrections from the work logs into the billing records."""
    return records.apply_log_changes(
        warehouse.table("pre_billing"), read_logs(warehouse.spark, logs), output
    )


def resolve_logs(
    warehouse: Warehouse, logs: str, output: str, day: date | None = None
) -> AtomicOutput:
    """Suggest abbreviated company names and missing ZIP codes for work log requests."""
    return worklogs.resolve_logs(
        read_logs(warehouse.spark, logs, day),
        office.load_postal_index(warehouse),
        warehouse.lists,
        output,
    )


def fill_zips(
    warehouse: Warehouse, logs: str, output: str, day: date | None = None
) -> AtomicOutput:
    """Resolve only the missing ZIP codes in the work logs."""
    return worklogs.fill_zips(
        read_logs(warehouse.spark, logs, day),
        office.load_postal_index(warehouse),
        output,
    )


def audit_claims(spark: SparkSession, source: str, output: str) -> AtomicOutput:
    """Pass through a folder of claim dumps and write a digest of each claim."""
    return outbound.audit_claims(read_lines(spark, source), output)


def screen_loss_dates(spark: SparkSession, source: str, output: str) -> AtomicOutput:
    """Quarantine claims in the dumps whose service date precedes their loss date."""
    return outbound.screen_loss_dates(read_lines(spark, source), output)


def drop_unresolved(
    spark: SparkSession, source: str, logs: str, output: str
) -> AtomicOutput:
    """Drop claims from the dumps that are still flagged in the work logs."""
    return outbound.drop_unresolved(
        read_lines(spark, source), read_logs(spark, logs), output
    )


def resolve_then_drop(
    warehouse: Warehouse, source: str, logs: str, output: str
) -> AtomicOutput:
    """Resolve ZIP code requests in the work logs, then drop claims from the dumps that are still flagged."""
    lines = read_lines(warehouse.spark, source)
    log_lines = read_logs(warehouse.spark, logs)
    suffixes = warehouse.lists.terms("street_suffix")
    return outbound.resolve_zips_and_drop_unresolved(
        lines, log_lines, office.load_postal_index(warehouse), suffixes, output
    )


def send_claims(
    spark: SparkSession, source: str, logs: str, run_date: date, output: str
) -> AtomicOutput:
    """Run all checks on the daily claim dumps, resuming an interrupted run if there is one."""
    readers = functools.partial(read_lines, spark, source), functools.partial(
        read_logs, spark, logs
    )
    return outbound.run_daily_outbound(spark, *readers, run_date, output)


def verify_forms(
    spark: SparkSession, source: str, output: str, remit_to: RemitAddress = REMIT_TO
) -> AtomicOutput:
    """Validate a folder of tax form OCR text and route each form to the folder for its result."""
    return forms.route_forms(read_lines(spark, source), remit_to, output)


def export_bills(
    warehouse: Warehouse, output: str, customer: int | None = None
) -> AtomicOutput:
    """Export the accepted bills per customer as pipe-delimited files for Windows."""
    return exchange.export_accepted(warehouse.table("raw_bills"), output, customer)


def export_samples(warehouse: Warehouse, output: str) -> AtomicOutput:
    """Export ten accepted bills per customer."""
    return exchange.export_samples(warehouse.table("raw_bills"), output)


def convert_line_endings(spark: SparkSession, source: str, output: str) -> AtomicOutput:
    """Rewrite a folder of text files with Windows line endings."""
    folder = source.rstrip("/").rpartition("/")[2]
    return exchange.convert_line_endings(
        read_exact_lines(spark, source).withColumn("folder", F.lit(folder)), output
    )


def convert_workbooks(spark: SparkSession, source: str, output: str) -> AtomicOutput:
    """Convert a folder of configuration workbooks to pipe-delimited text."""
    return exchange.convert_workbooks(read_files(spark, source), output)


def find_config_drift(warehouse: Warehouse, source: str, output: str) -> AtomicOutput:
    """Compare a folder of configuration workbooks with the stored customer rules."""
    return exchange.find_config_drift(
        read_files(warehouse.spark, source), warehouse.table("customers"), output
    )


def load_workbooks(warehouse: Warehouse, source: str, output: str) -> AtomicOutput:
    """Update the stored customer rules from a folder of configuration workbooks."""
    table = exchange.get_customers_table(warehouse.spark, output)
    return exchange.load_workbooks(
        read_files(warehouse.spark, source), warehouse.table("customers"), table
    )


def study_counties(
    warehouse: Warehouse, votes: str, mandates: str, output: str
) -> AtomicOutput:
    """Analyse the relationship between mask mandate coverage and vote margin by county."""
    return counties.analyze_csv_files(
        warehouse.spark, votes, mandates, warehouse.lists.entries("gazetteer"), output
    )


def snapshot_database(spark: SparkSession, url: str, output: str) -> AtomicOutput:
    """Snapshot the billing tables over JDBC, authenticating with CLAIMYARD_DB_USER and CLAIMYARD_DB_PASSWORD if set."""
    env_vars = {"user": "CLAIMYARD_DB_USER", "password": "CLAIMYARD_DB_PASSWORD"}
    credentials = {
        option: os.environ[env_var]
        for option, env_var in env_vars.items()
        if env_var in os.environ
    }
    return snapshot.snapshot_database(spark, Database(url, credentials), output)


def stream_feeds(
    warehouse: Warehouse,
    source: str,
    output: str,
    every: str | None = None,
    batch_files: int | None = None,
    feed_customer: int = FEED_CUSTOMER,
    own_payer: str = OWN_PAYER,
) -> Store:
    """Ingest account feeds as they arrive."""
    lines = stream_lines(warehouse.spark, source, LATIN_1, batch_files)
    return file_streams.ingest_feeds(
        lines, office.load_feed_spec(warehouse, feed_customer, own_payer), output, every
    )


def stream_claims(
    spark: SparkSession,
    source: str,
    logs: str,
    output: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> Store:
    """Filter claim dumps as they arrive and write a digest of each claim."""
    lines = stream_lines(spark, source, files_per_batch=batch_files)
    return file_streams.digest_claims(lines, read_logs(spark, logs), output, every)


def stream_logs(
    warehouse: Warehouse,
    logs: str,
    output: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> Store:
    """Resolve work log requests as they arrive."""
    lines = stream_lines(warehouse.spark, logs, files_per_batch=batch_files)
    return file_streams.resolve_logs(
        lines, office.load_postal_index(warehouse), warehouse.lists, output, every
    )


def stream_forms(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    batch_files: int | None = None,
    remit_to: RemitAddress = REMIT_TO,
) -> Store:
    """Validate and route tax form text files as they arrive."""
    return file_streams.route_forms(
        stream_lines(spark, source, files_per_batch=batch_files),
        remit_to,
        output,
        every,
    )


def stream_repairs(
    warehouse: Warehouse,
    run_date: date,
    output: str,
    every: str | None = None,
    batch_files: int | None = None,
    tolerance: Decimal = REPAIR_TOLERANCE,
    allowed_places: Sequence[tuple[str, str]] = UNLISTED_PLACES,
) -> Store:
    """Repair held bills as they arrive in the warehouse."""
    bills = warehouse.stream("raw_bills", batch_files)
    settled_accounts = get_settled_accounts(warehouse.table("raw_bills"))
    directories = office.load_directories(warehouse)
    policy = RepairPolicy(tolerance, allowed_places)
    return bill_streams.repair_bills(
        bills, settled_accounts, directories, run_date, output, every, policy
    ).store


def stream_notices(
    warehouse: Warehouse,
    output: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> Store:
    """Maintain the outbox of invalid-city notifications."""
    return bill_streams.record_notifications(
        warehouse.stream("raw_bills", batch_files), output, every
    )


def stream_descriptions(
    warehouse: Warehouse,
    output: str,
    every: str | None = None,
    batch_files: int | None = None,
) -> Store:
    """Enrich billing records with diagnosis descriptions as they arrive."""
    record_stream = warehouse.stream("pre_billing", batch_files)
    diagnosis_lookup = warehouse.lists.entries("diagnosis")
    return bill_streams.enrich_records(
        record_stream, diagnosis_lookup, output, every
    ).store


def stream_statuses(
    warehouse: Warehouse,
    output: str,
    every: str | None = None,
    batch_files: int | None = None,
    own_channel: str = OWN_CHANNEL,
    buckets: int = remittance_streams.DEFAULT_NUM_BUCKETS,
) -> Store:
    """Track the latest actionable status per account and insurer."""
    responses = warehouse.stream("claim_responses", batch_files)
    rules = office.load_response_rules(warehouse, own_channel)
    return remittance_streams.track_latest_responses(
        responses, rules, output, every, buckets
    ).store


def stream_remittances(
    warehouse: Warehouse,
    output: str,
    every: str | None = None,
    batch_files: int | None = None,
    own_channel: str = OWN_CHANNEL,
    buckets: int = remittance_streams.DEFAULT_NUM_BUCKETS,
) -> Store:
    """Incrementally update the remittance reconciliation."""
    streams = [
        warehouse.stream(name, batch_files) for name in ("claim_responses", "payments")
    ]
    rules = office.load_response_rules(warehouse, own_channel)
    return remittance_streams.track_remittances(
        *streams, rules, output, every, buckets
    ).store
