"""Queries on the billing records: diagnoses, service lines, employers and patient addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.functions.addresses import format_canonical_address
from claimyard.office import load_postal_index
from claimyard.operators import addresses, service_lines
from claimyard.operators import records as billing
from claimyard.operators.addresses import PATIENT_ADDRESS_FIELDS, patient_address
from claimyard.operators.documents import with_document, with_fields
from claimyard.operators.ranking import get_top_n
from claimyard.operators.worklogs import load_abbreviations, extract_corrections
from claimyard.plans import daily
from claimyard.plans import records as updates
from claimyard.session import new_scratch_path
from claimyard.sources.warehouse import Warehouse
from claimyard.streaming import bills as bill_streams

BACKFILL_BATCH_SIZE = 2_000


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("pre_billing")


def _read_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).lists.entries("diagnosis")


def _resolve_patient_addresses(warehouse: Warehouse) -> DataFrame:
    patients = with_fields(
        with_document(warehouse.table("pre_billing")), *PATIENT_ADDRESS_FIELDS
    )
    postal_index = load_postal_index(warehouse)
    suffixes = warehouse.lists.terms("street_suffix")
    return addresses.resolve_addresses(
        patients.select("pm_sk", *PATIENT_ADDRESS_FIELDS),
        patient_address(),
        postal_index,
        suffixes,
    )


def backfill_diagnosis_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing diagnosis descriptions in a scratch copy of the records and return each candidate's outcome."""
    table = updates.get_records_table(spark, new_scratch_path(spark, "records"))
    return updates.backfill_descriptions(
        _read_records(spark, data_dir), table, _read_diagnoses(spark, data_dir)
    ).read("outcomes")


def match_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the description of each record's diagnosis codes in the diagnosis dictionary."""
    return billing.match_codes(
        _read_records(spark, data_dir), _read_diagnoses(spark, data_dir)
    )


def report_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis codes missing from the dictionary, with the number of records blocked by each."""
    return billing.count_unknown_codes(
        billing.filter_missing_descriptions(_read_records(spark, data_dir)),
        _read_diagnoses(spark, data_dir),
    )


def next_backfill_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch of records missing a diagnosis description, lowest ``pm_sk`` first."""
    batch = get_top_n(
        billing.filter_missing_descriptions(_read_records(spark, data_dir)),
        "pm_sk",
        BACKFILL_BATCH_SIZE,
        "batch_position",
    )
    return batch.select("pm_sk", "batch_position", "cust_id", "codes")


def stream_diagnosis_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the records as a stream and return each record's diagnosis description from the resulting table."""
    records = Warehouse(spark, data_dir).stream("pre_billing")
    table = bill_streams.enrich_records(
        records,
        _read_diagnoses(spark, data_dir),
        new_scratch_path(spark, "record-stream"),
    )
    return with_fields(with_document(table.read()), "dx_code_desc").select(
        "pm_sk", "outcome", "dx_code_desc"
    )


def explode_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the service lines in each record's document into typed rows."""
    return service_lines.explode_service_lines(
        _read_records(spark, data_dir), ["pm_sk"]
    )


def check_charge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's stated total against the sum of its service lines."""
    return service_lines.validate_totals(_read_records(spark, data_dir), ["pm_sk"])


def approx_discrepancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile discrepancy of each customer's mismatched totals."""
    return service_lines.compute_discrepancy_quantiles(
        service_lines.validate_totals(_read_records(spark, data_dir), ["cust_id"]),
        "cust_id",
    )


def clean_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each distinct employer name to its base form."""
    return billing.clean_employers(_read_records(spark, data_dir))


def abbreviate_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviate each record's employer to fit a claim's length limit, or wrap it in brackets if that fails."""
    warehouse = Warehouse(spark, data_dir)
    return billing.abbreviate_employers(
        warehouse.table("pre_billing"), load_abbreviations(warehouse.lists)
    )


def apply_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the work log corrections into the records and return each record's employer and ZIP code."""
    warehouse = Warehouse(spark, data_dir)
    output = updates.apply_log_changes(
        warehouse.table("pre_billing"),
        warehouse.lines("log"),
        new_scratch_path(spark, "corrected"),
    )
    fields = ("employer", "patient_zip")
    return with_fields(with_document(output.read("records")), *fields).select(
        "pm_sk", *fields, "fields_patched"
    )


def list_unapplied_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the work log corrections that match no open, parseable record, with the reason for each."""
    warehouse = Warehouse(spark, data_dir)
    return billing.find_unapplied_corrections(
        extract_corrections(warehouse.lines("log")), warehouse.table("pre_billing")
    )


def daily_billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily billing job, from work logs to dump, and return each record's readiness and correctable fields."""
    warehouse = Warehouse(spark, data_dir)
    table = updates.get_records_table(spark, new_scratch_path(spark, "billing"))
    logs = warehouse.lines("log")
    postal_index = load_postal_index(warehouse)
    output = daily.run_daily_billing(
        warehouse.table("pre_billing"), logs, postal_index, warehouse.lists, table
    )
    fields = ("employer", "patient_zip", "dx_code_desc")
    stored_records = with_fields(with_document(table.read()), *fields)
    records_with_outcome = stored_records.join(
        output.read("reviewed").select("pm_sk", "outcome"), "pm_sk", "left"
    )
    return records_with_outcome.select("pm_sk", "outcome", *fields).fillna(
        {"outcome": "not_open"}
    )


def standardize_patient_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's patient address in canonical postal format, with the attempt that matched it."""
    resolved = _resolve_patient_addresses(Warehouse(spark, data_dir))
    return resolved.select(
        "pm_sk", "match_try", format_canonical_address(F.col("postal")).alias("address")
    )


def suggest_nearest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each patient address that has no exact match to the nearest street within an edit distance of two."""
    warehouse = Warehouse(spark, data_dir)
    unmatched = (
        _resolve_patient_addresses(warehouse)
        .filter("match_try IS NULL")
        .select("pm_sk", *PATIENT_ADDRESS_FIELDS)
    )
    suggestions = addresses.find_nearest_streets(
        unmatched, patient_address(), warehouse.table("address_directory")
    )
    return suggestions.drop(*PATIENT_ADDRESS_FIELDS)
