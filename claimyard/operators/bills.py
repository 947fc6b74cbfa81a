"""Incoming bill queues: stage pending bills for repair and move released bills to the accepted queue."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimyard.functions import holds
from claimyard.functions.addresses import format_display_address
from claimyard.functions.dates import age_days
from claimyard.functions.expressions import nested_literal, is_true, alias_columns
from claimyard.functions.money import MONEY_TYPE, amount, sum_money, round_to_dollars
from claimyard.functions.text import blank_if, contains_any, digits, null_to_empty
from claimyard.operators.addresses import PATIENT_ADDRESS_FIELDS
from claimyard.operators.documents import with_document
from claimyard.operators.joins import lookup
from claimyard.sources.lists import LookupLists
from claimyard.sources.warehouse import ACCOUNT_KEY

HORIZON_DAYS = 30

# Notes containing this marker were written by the loader, not by staff.
LOADER_NOTE_MARKER = "AUTOLOAD"

# The postal directory does not cover this state's addresses.
UNSUPPORTED_STATE = "PR"


def filter_pending(bills: DataFrame) -> DataFrame:
    """Return the bills in the pending queue."""
    return bills.filter("queue = 'pending'")


def get_settled_accounts(bills: DataFrame) -> DataFrame:
    """Return the distinct accounts with an accepted or rejected bill of any age."""
    return (
        bills.filter("queue IN ('accepted', 'rejected')")
        .select(*ACCOUNT_KEY)
        .distinct()
    )


def filter_recent_unprocessed(
    bills: DataFrame, run_date: datetime.date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return unprocessed pending bills less than ``horizon_days`` old, including any dated after ``run_date``."""
    cutoff = F.lit(run_date - datetime.timedelta(days=horizon_days - 1)).cast(
        "timestamp_ntz"
    )
    return (
        filter_pending(bills)
        .filter("processed = false")
        .filter(F.col("created_at") >= cutoff)
    )


def parse_recent_bills(
    bills: DataFrame, run_date: datetime.date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the bills from ``filter_recent_unprocessed`` with ``document`` parsed and loader notes cleared."""
    return with_document(
        clear_loader_notes(
            filter_recent_unprocessed(bills, run_date, horizon_days).drop("queue")
        )
    )


def exclude_settled(df: DataFrame, settled_accounts: DataFrame) -> DataFrame:
    """Drop the rows whose account is in ``settled_accounts``.

    Uses an outer join and a filter because Spark would push an anti join below the parsing step and shuffle whole
    documents. The outer join is not pushed down, so only the projected fields are shuffled.
    """
    return (
        lookup(df, settled_accounts.withColumn("settled", F.lit(True)), ACCOUNT_KEY)
        .filter("settled IS NULL")
        .drop("settled")
    )


def stage(bills: DataFrame, lists: LookupLists, run_date: datetime.date) -> DataFrame:
    """Stage the recent unprocessed bills of unsettled accounts for repair, adding a ``domestic`` flag."""
    flagged_df = (
        parse_recent_bills(bills, run_date)
        .withColumn("domestic", is_domestic(lists))
        .drop("document")
    )
    return exclude_settled(flagged_df, get_settled_accounts(bills))


def clear_loader_notes(bills: DataFrame) -> DataFrame:
    """Set loader-generated notes to null."""
    return bills.withColumn("notes", blank_if(F.col("notes"), LOADER_NOTE_MARKER, None))


def with_customer_name(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``cust_name``, which is null for an unknown customer."""
    return df.join(customers.select("cust_id", "cust_name"), "cust_id", "left").select(
        *df.columns, "cust_name"
    )


def is_domestic(lists: LookupLists) -> Column:
    """Check whether ``document`` has a complete patient address within the postal directory's coverage area."""
    street, city, state, zip_code = (
        F.col("document")[key] for key in PATIENT_ADDRESS_FIELDS
    )
    return is_true(
        F.length(digits(zip_code)).isin(5, 9)
        & (state != UNSUPPORTED_STATE)
        & (street.isNotNull() & ~contains_any(street, lists.terms("foreign_street")))
        & (
            city.isNotNull()
            & ~F.array_contains(
                nested_literal(lists.terms("foreign_city"), "array<string>"), city
            )
        )
    )


def build_worklist(
    bills: DataFrame, lists: LookupLists, run_date: datetime.date
) -> DataFrame:
    """Build the staff worklist of domestic staged bills, with their reason, addresses, charges and age in days."""
    document = F.col("document")
    created_at = F.col("created_at")
    document_total = round_to_dollars(amount(document["total_charges"])).cast(
        MONEY_TYPE
    )
    columns = {
        "id": F.col("id"),
        "created_date": created_at.cast("date"),
        "inst_prof": document["claim_type"],
        "cust_id": F.col("cust_id"),
        "pat_acct": F.col("pat_acct"),
        "total_charges": F.ifnull("gross_charges", document_total),
        "reason": holds.pending_reason(F.col("notes"), document),
        "billing_provider_taxid": document["billing_provider_taxid"],
        "patient_addr": format_display_address(document, "patient"),
        "facility": document["facility"],
        "facility_npi": document["facility_npi"],
        "facility_addr": format_display_address(document, "facility"),
        "holding_flag": document["holding_flag"],
        "reject_flag": document["reject_flag"],
        "aging": age_days(created_at, run_date),
    }
    domestic_df = parse_recent_bills(bills, run_date).filter(is_domestic(lists))
    return exclude_settled(
        domestic_df.select(*alias_columns(columns)), get_settled_accounts(bills)
    )


def classify_holds(bills: DataFrame) -> DataFrame:
    """Classify each pending bill's hold reason by the repairs it needs and whether one repair would release it."""
    reason = F.col("reason")
    issue_columns = {
        "issue_count": holds.count_issues(reason),
        "city_issue": holds.has_city_issue(reason),
        "charge_issue": holds.has_charge_issue(reason),
        "facility_issue": holds.has_facility_issue(reason),
        "bad_city_issue": holds.has_bad_city_issue(reason),
        "hold_after_fix": holds.hold_after_fix(reason),
    }
    reasons_df = with_document(filter_pending(bills)).withColumn(
        "reason", null_to_empty(F.col("document")["holding_info"])
    )
    return reasons_df.select("id", *alias_columns(issue_columns))


def build_bad_city_notices(bills: DataFrame) -> DataFrame:
    """Return (notice_date, message) for each pending bill that is held for an invalid city name."""
    pending_df = with_document(
        filter_pending(bills).filter("cust_id IS NOT NULL AND created_at IS NOT NULL")
    )
    return pending_df.filter(
        holds.has_bad_city_name(F.col("document")["holding_info"])
    ).select(
        F.col("created_at").cast("date").alias("notice_date"),
        F.format_string("city names to fix for customer %d", "cust_id").alias(
            "message"
        ),
    )


def accept_released_bills(bills: DataFrame, released: DataFrame) -> DataFrame:
    """Convert ``released`` bills to accepted-queue rows. Missing columns come from ``bills``, or are null if unmatched."""
    existing_df = bills.drop(*released.drop("id").columns).join(
        released, "id", "left_semi"
    )
    return (
        released.join(existing_df, "id", "left")
        .withColumn("queue", F.lit("accepted"))
        .select(*bills.columns)
    )


def queue_sizes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count bills per customer and queue in two snapshots of the table, and sum the charges in ``after``."""

    def tag_snapshot(bills: DataFrame, is_after: bool) -> DataFrame:
        return bills.select(
            "cust_id", "queue", "gross_charges", F.lit(is_after).alias("is_after")
        )

    is_after = F.col("is_after")
    return (
        tag_snapshot(before, False)
        .unionByName(tag_snapshot(after, True))
        .groupBy("cust_id", "queue")
        .agg(
            F.count_if(~is_after).alias("bills_before"),
            F.count_if(is_after).alias("bills_after"),
            sum_money(F.when(is_after, F.col("gross_charges"))).alias("charges_after"),
        )
    )
