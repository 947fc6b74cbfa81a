"""Queries on the customer's account feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard import office
from claimyard.operators import feed_claims, feeds, service_lines
from claimyard.operators.documents import with_document, with_fields
from claimyard.operators.feeds import CLAIM_KEY, RECORD_KEY, Feed
from claimyard.plans import ingest
from claimyard.session import new_scratch_path
from claimyard.sources.warehouse import Warehouse
from claimyard.streaming import files as file_streams


def _load_feed(spark: SparkSession, data_dir: str) -> Feed:
    warehouse = Warehouse(spark, data_dir)
    return Feed(warehouse.lines("feed"), office.load_feed_spec(warehouse))


def check_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed file's header against the expected headers and report the reason for any mismatch."""
    warehouse = Warehouse(spark, data_dir)
    headers = feeds.extract_normalized_headers(warehouse.lines("feed"))
    return feeds.build_header_report(
        feeds.validate_headers(headers, office.load_feed_spec(warehouse))
    )


def detect_feed_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each feed file's field delimiter from its header."""
    headers = feeds.extract_normalized_headers(Warehouse(spark, data_dir).lines("feed"))
    return feeds.detect_delimiter(headers).select(
        "file_name", "delimiter", "occurrences"
    )


def map_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the selected columns of each well-formed record to document keys. Malformed records are quarantined."""
    warehouse = Warehouse(spark, data_dir)
    output = ingest.map_feed(
        warehouse.lines("feed"),
        office.load_feed_spec(warehouse),
        new_scratch_path(spark, "feed-records"),
    )
    return output.read("records").filter("line IS NULL").drop("line")


def dedupe_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line of the accepted feeds as kept, duplicate, missing a physician, or malformed."""
    return _load_feed(spark, data_dir).outcomes()


def format_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each incoming claim's dates and hours to the billing format."""
    feed = _load_feed(spark, data_dir)
    return feed_claims.select_claim_columns(
        feed.claims(), feed_claims.build_date_fields(feed)
    )


def format_feed_amounts_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each incoming claim's total, bill type, main diagnoses and phone number."""
    feed = _load_feed(spark, data_dir)
    return feed_claims.select_claim_columns(
        feed.claims(), feed_claims.build_amount_and_code_fields(feed)
    )


def pack_feed_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each incoming claim's numbered code columns into nine comma-separated lists."""
    feed = _load_feed(spark, data_dir)
    return feed_claims.select_claim_columns(
        feed.claims(), feed_claims.build_code_lists(feed)
    )


def number_feed_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payer of each incoming claim, with the office's own organization as payer 0."""
    return feed_claims.explode_payers(_load_feed(spark, data_dir))


def total_feed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the prior payments on each incoming claim."""
    feed = _load_feed(spark, data_dir)
    return feed_claims.select_claim_columns(
        feed_claims.with_payers(feed.claims(), feed),
        feed_claims.build_payment_fields(feed),
    )


def number_feed_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numbered row per service line of each incoming claim, to support claims too large for one value."""
    return service_lines.extract_feed_service_lines(_load_feed(spark, data_dir))


def attach_feed_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each incoming claim's records into numbered service-line keys for its document."""
    return service_lines.aggregate_service_lines(
        number_feed_service_lines(spark, data_dir)
    )


def feed_date_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats used in the feeds' date fields, to help detect new ones."""
    return feed_claims.profile_date_formats(_load_feed(spark, data_dir))


def ingest_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all feed files and return the validated, deduplicated claim documents."""
    warehouse = Warehouse(spark, data_dir)
    output = ingest.ingest_feed(
        warehouse.lines("feed"),
        office.load_feed_spec(warehouse),
        new_scratch_path(spark, "ingest"),
    )
    return with_document(output.read("claims")).drop("content")


def route_ingested_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming claim by whether its account is new or already in a bill queue."""
    warehouse = Warehouse(spark, data_dir)
    lines = warehouse.lines("feed")
    bills = warehouse.table("raw_bills")
    routes = ingest.route_feed(
        lines,
        office.load_feed_spec(warehouse),
        bills,
        new_scratch_path(spark, "routes"),
    ).read("routes")
    return routes.select(
        *RECORD_KEY, "pat_acct", "statement_period", "known_bills", "route"
    )


def audit_ingested_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed file, the claims whose total matches the sum of their service lines."""
    warehouse = Warehouse(spark, data_dir)
    lines = warehouse.lines("feed")
    spec = office.load_feed_spec(warehouse)
    return ingest.audit_feed_charges(
        lines, spec, new_scratch_path(spark, "feed-charges")
    ).read("verdicts")


def upsert_feed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each claim after two upserts: files dated before the run date, then all files."""
    warehouse = Warehouse(spark, data_dir)
    lines = warehouse.lines("feed")
    spec = office.load_feed_spec(warehouse)
    table = ingest.get_claims_table(spark, new_scratch_path(spark, "claims"))
    backlog = lines.filter(F.col("file_name") < f"accounts_{office.RUN_DATE:%Y%m%d}")
    for batch in (backlog, lines):
        ingest.load_feed_claims(batch, spec, table)
    fields = ("total_charges", "payment", "principal_diagnosis")
    return with_fields(with_document(table.read()), *fields).select(
        *CLAIM_KEY, *RECORD_KEY, *fields, "versions"
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed files as a stream and return the main fields of the resulting claims."""
    warehouse = Warehouse(spark, data_dir)
    lines = warehouse.line_stream("feed")
    spec = office.load_feed_spec(warehouse)
    claims = file_streams.ingest_feeds(
        lines, spec, new_scratch_path(spark, "ingest-stream")
    ).appended("claims")
    fields = (
        "patient_account",
        "patient_lastname",
        "statement_period",
        "total_charges",
        "payment",
        "other_diagnoses",
    )
    return with_fields(with_document(claims), *fields).select(*RECORD_KEY, *fields)
