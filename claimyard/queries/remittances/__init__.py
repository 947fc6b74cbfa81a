"""Queries on payer responses and posted payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard import office
from claimyard.functions.codes import remittance_fields
from claimyard.operators import remittances
from claimyard.operators.remittances import ACCOUNT_INSURER_KEY, ALREADY_PAID_CODE
from claimyard.plans import reconcile
from claimyard.session import new_scratch_path
from claimyard.sources.warehouse import ACCOUNT_KEY, Warehouse
from claimyard.streaming import remittances as remittance_streams


def actionable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer responses that require action, based on their code and note."""
    warehouse = Warehouse(spark, data_dir)
    return remittances.filter_actionable(
        warehouse.table("claim_responses"), office.load_response_rules(warehouse)
    )


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest actionable responses for each account and insurer."""
    return remittances.get_latest_responses(actionable_responses(spark, data_dir))


def responses_at_any_latest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actionable responses that match the latest timestamp of any account and insurer.

    This is looser than ``latest_responses``, so it can include stale responses, which are flagged.
    """
    return remittances.match_any_latest_timestamp(actionable_responses(spark, data_dir))


def response_action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account and insurer that requires action."""
    warehouse = Warehouse(spark, data_dir)
    records = warehouse.table("pre_billing")
    customers = warehouse.table("customers")
    return remittances.action_list(
        latest_responses(spark, data_dir), records, customers
    )


def summarize_account_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's posted payments: total, dates and breakdown by payer."""
    return remittances.summarize_payments(Warehouse(spark, data_dir).table("payments"))


def summarize_insurer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total paid, posting count and latest payment date per account and insurer."""
    insurer_payments = remittances.aggregate_payments_by_insurer(
        Warehouse(spark, data_dir).table("payments")
    )
    return insurer_payments.selectExpr(
        *ACCOUNT_INSURER_KEY,
        "postings",
        "trans_amt AS paid",
        "trans_date AS last_paid_on",
    )


def extract_remittance_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the adjustment, check number and amount from the note of each 'already paid' response."""
    paid_responses = (
        Warehouse(spark, data_dir)
        .table("claim_responses")
        .filter(F.col("code") == ALREADY_PAID_CODE)
    )
    return paid_responses.select(
        *ACCOUNT_INSURER_KEY, "created_at", "note"
    ).withColumns(remittance_fields(F.col("note")))


def reconcile_remittances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when a payment was posted for each insurer whose latest response is 'already paid'."""
    warehouse = Warehouse(spark, data_dir)
    tables = map(
        warehouse.table, ("claim_responses", "payments", "pre_billing", "customers")
    )
    output = reconcile.reconcile_remittances(
        *tables,
        office.load_response_rules(warehouse),
        new_scratch_path(spark, "remittances"),
    )
    return output.read("report")


def approx_accounts_needing_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of accounts with actionable responses, per code and month and across all months."""
    return remittances.estimate_distinct_accounts(actionable_responses(spark, data_dir))


def stream_latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the responses as a stream and return the resulting table of latest statuses."""
    warehouse = Warehouse(spark, data_dir)
    responses = warehouse.stream("claim_responses")
    rules = office.load_response_rules(warehouse)
    table = remittance_streams.track_latest_responses(
        responses, rules, new_scratch_path(spark, "statuses")
    )
    return table.read().drop("codes")


def stream_remittance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process responses and payments as two streams and return the resulting reconciliation report."""
    warehouse = Warehouse(spark, data_dir)
    streams = map(warehouse.stream, ("claim_responses", "payments"))
    rules = office.load_response_rules(warehouse)
    report = remittance_streams.track_remittances(
        *streams, rules, new_scratch_path(spark, "remittance-stream")
    ).read()
    payment_cols = (
        "remit_payment",
        "tot_trans_amt",
        "latest_cust_trans",
        "trans_meet_payment",
        "trans_after_response",
    )
    return report.select(
        *ACCOUNT_KEY, "remit_carrier", "latest_response", *payment_cols
    )
