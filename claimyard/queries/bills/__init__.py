"""Queries on held bills and their repairs, as of the office's run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard import office
from claimyard.office import RUN_DATE
from claimyard.operators import bills as queues
from claimyard.operators import facilities, releases, repair_reports, repairs
from claimyard.operators.documents import with_document, with_fields
from claimyard.operators.repairs import REPAIRED_FIELDS
from claimyard.plans import daily, repair
from claimyard.session import new_scratch_path
from claimyard.sources.keyed import OUTBOX, KeyedTable
from claimyard.sources.store import AtomicOutput
from claimyard.sources.warehouse import Warehouse
from claimyard.streaming import bills as bill_streams

_FLAG_COLUMNS = ("holding_flag", "reject_flag")


def _load_repair_inputs(warehouse: Warehouse) -> DataFrame:
    return repairs.get_staged_repair_inputs(
        warehouse.table("raw_bills"), RUN_DATE, warehouse.lists
    )


def _compute_repair_decisions(warehouse: Warehouse) -> DataFrame:
    return repairs.repair_all(
        _load_repair_inputs(warehouse), office.load_directories(warehouse)
    )


def _run_city_fixes(warehouse: Warehouse) -> AtomicOutput:
    bills = warehouse.table("raw_bills")
    customers = warehouse.table("customers")
    output_dir = new_scratch_path(warehouse.spark, "city-fixes")
    return repair.release_city_fixes(
        bills, customers, office.load_postal_index(warehouse), RUN_DATE, output_dir
    )


def _create_scratch_bills_table(warehouse: Warehouse) -> KeyedTable:
    return repair.get_bills_table(
        warehouse.spark, new_scratch_path(warehouse.spark, "bills")
    )


def stage_pending_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the recent, unprocessed pending bills of unsettled accounts and flag the domestic ones."""
    warehouse = Warehouse(spark, data_dir)
    bills = warehouse.table("raw_bills")
    customers = warehouse.table("customers")
    output = repair.stage_bills(
        bills, customers, warehouse.lists, RUN_DATE, new_scratch_path(spark, "staging")
    )
    return output.read("staging").select(
        "id",
        "created_at",
        "cust_id",
        "cust_name",
        "pat_acct",
        "gross_charges",
        "notes",
        "domestic",
    )


def pending_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff worklist of staged domestic bills, before any repairs are applied."""
    warehouse = Warehouse(spark, data_dir)
    output = repair.write_worklist(
        warehouse.table("raw_bills"),
        warehouse.lists,
        RUN_DATE,
        new_scratch_path(spark, "worklist"),
    )
    return output.read("worklist")


def classify_hold_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pending bill's hold reason by the repairs it requires and whether one would release the bill."""
    return queues.classify_holds(Warehouse(spark, data_dir).table("raw_bills"))


def clean_registry_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each provider's registered names, keeping only the distinctive tokens."""
    return facilities.normalize_registry_names(
        Warehouse(spark, data_dir).table("provider_registry")
    )


def choose_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proper name for each distinct facility name and provider id on any bill."""
    warehouse = Warehouse(spark, data_dir)
    key_cols = ("facility", "facility_npi")
    pairs = (
        with_fields(with_document(warehouse.table("raw_bills")), *key_cols)
        .select(*key_cols)
        .filter("facility IS NOT NULL")
    )
    registry = warehouse.table("provider_registry")
    overrides = warehouse.lists.rules("facility_override")
    return facilities.resolve_facilities(
        pairs.distinct(), F.col("facility"), registry, overrides
    )


def repair_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged bills held for their facility name, after that repair alone."""
    warehouse = Warehouse(spark, data_dir)
    held_bills = (
        _load_repair_inputs(warehouse)
        .filter(repairs.needs_repair("facility"))
        .withColumn("old_facility", F.col("facility"))
    )
    decisions = repairs.repair_facility(held_bills, office.load_directories(warehouse))
    return repairs.apply_single_repair(decisions, "facility").select(
        "id", "outcome", "old_facility", "facility", "reported_npi", *_FLAG_COLUMNS
    )


def repair_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the city/state repair to the staged bills that need it."""
    warehouse = Warehouse(spark, data_dir)
    held_bills = _load_repair_inputs(warehouse).filter(
        repairs.needs_repair("city_state")
    )
    decisions = repairs.repair_city_state(
        held_bills, office.load_directories(warehouse)
    )
    return repairs.apply_single_repair(decisions, "city_state").select(
        "id", "outcome", "patient_city", "patient_state", *_FLAG_COLUMNS
    )


def repair_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the total charges repair to the staged bills that need it."""
    held_bills = _load_repair_inputs(Warehouse(spark, data_dir)).filter(
        repairs.needs_repair("charges")
    )
    return repairs.apply_single_repair(
        repairs.repair_charges(held_bills), "charges"
    ).select(
        "id",
        "outcome",
        "total_charges",
        "balance",
        "holding_flag",
        "holding_info",
        "reject_flag",
        "reject_info",
    )


def repair_pending_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily repair job and return its staging table, with each bill released, rejected or still held."""
    warehouse = Warehouse(spark, data_dir)
    bills = warehouse.table("raw_bills")
    customers = warehouse.table("customers")
    output = repair.repair_bills(
        bills,
        customers,
        office.load_directories(warehouse),
        RUN_DATE,
        new_scratch_path(spark, "repairs"),
    )
    return output.read("staging").select(
        "id", "cust_id", "cust_name", "pat_acct", *REPAIRED_FIELDS
    )


def build_facility_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The doubtful facility names, with their frequency and their proper names where a repair found one."""
    warehouse = Warehouse(spark, data_dir)
    bills = warehouse.table("raw_bills")
    directories = office.load_directories(warehouse)
    output = repair.build_facility_map(
        bills, directories, RUN_DATE, new_scratch_path(spark, "facility-map")
    )
    return output.read("facility_map")


def summarize_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts and bills per hold flag after the repair run."""
    return repair_reports.hold_counts(
        _compute_repair_decisions(Warehouse(spark, data_dir))
    )


def summarize_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bills attempted, changed, rejected and left unresolved per repair type."""
    return repair_reports.repair_counts(
        _compute_repair_decisions(Warehouse(spark, data_dir))
    )


def list_repair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair run's audit trail: the old and new value of every field set by a repair."""
    return repair_reports.build_change_log(
        _compute_repair_decisions(Warehouse(spark, data_dir))
    )


def merge_repairs_into_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the repaired documents into a scratch copy of the bills table and return all bills, flagging changed rows."""
    warehouse = Warehouse(spark, data_dir)
    raw_bills = warehouse.table("raw_bills")
    table = _create_scratch_bills_table(warehouse)
    decisions_with_patch = _compute_repair_decisions(warehouse).filter(
        "size(patch) > 0"
    )
    merged = repair.merge_repairs(
        repair.build_staging_rows(raw_bills, decisions_with_patch), raw_bills, table
    ).read("merged")
    bills = with_fields(with_document(table.read()), *REPAIRED_FIELDS)
    flagged_bills = bills.join(
        merged.selectExpr("id", "true AS changed"), "id", "left"
    ).fillna({"changed": False})
    return flagged_bills.select("id", "queue", "changed", *REPAIRED_FIELDS)


def release_city_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strict city repair to the staged bills and flag those whose customer batch qualifies for export."""
    staging = _run_city_fixes(Warehouse(spark, data_dir)).read("staging")
    return staging.select(
        "id",
        "cust_id",
        "cust_name",
        "patient_city",
        "patient_state",
        *_FLAG_COLUMNS,
        "city_fixed",
        "released",
    )


def summarize_release_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed, professional and total bill counts that decide if each customer's city fixes are exported."""
    warehouse = Warehouse(spark, data_dir)
    staged_bills = repairs.get_staged_repair_inputs(
        warehouse.table("raw_bills"), RUN_DATE
    )
    return releases.release_batches(
        releases.fix_bad_cities(staged_bills, office.load_postal_index(warehouse))
    )


def load_released_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the released city fixes as accepted bills and return each customer's queue sizes before and after."""
    warehouse = Warehouse(spark, data_dir)
    export_path = _run_city_fixes(warehouse).path("keyed_export")
    return repair.load_released(
        export_path,
        warehouse.table("raw_bills"),
        _create_scratch_bills_table(warehouse),
    ).read("queue_sizes")


def export_released_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corrected documents of the released batches and read them back from the daily export."""
    exported_claims = repair.read_export(
        _run_city_fixes(Warehouse(spark, data_dir)), RUN_DATE
    )
    return with_document(exported_claims).drop("content")


def daily_pending_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bill queues after two daily runs: one mid-month on the bills created by then, one on the run date."""
    warehouse = Warehouse(spark, data_dir)
    bills = warehouse.table("raw_bills")
    directories = office.load_directories(warehouse).stored()
    table = daily.get_queues_table(spark, new_scratch_path(spark, "queues"))
    mid_month = RUN_DATE.replace(day=15)
    daily.process_pending_bills(
        bills.filter(F.col("created_at").cast("date") <= mid_month),
        directories,
        mid_month,
        table,
    )
    daily.process_pending_bills(bills, directories, RUN_DATE, table)
    stored_bills = with_fields(with_document(table.read()), *REPAIRED_FIELDS)
    return stored_bills.select(
        "id", "queue", "repair_runs", "released_on", *REPAIRED_FIELDS
    )


def stream_pending_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the pending bills as a stream and return the resulting staging table."""
    warehouse = Warehouse(spark, data_dir)
    bills = warehouse.stream("raw_bills")
    settled_accounts = queues.get_settled_accounts(warehouse.table("raw_bills"))
    directories = office.load_directories(warehouse)
    staging = bill_streams.repair_bills(
        bills,
        settled_accounts,
        directories,
        RUN_DATE,
        new_scratch_path(spark, "repair-stream"),
    )
    return staging.read().select("id", *REPAIRED_FIELDS)


def stream_daily_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate invalid-city notifications from a stream of bills and return the resulting outbox."""
    bills = Warehouse(spark, data_dir).stream("raw_bills")
    return bill_streams.record_notifications(
        bills, new_scratch_path(spark, "notices")
    ).appended(OUTBOX)
