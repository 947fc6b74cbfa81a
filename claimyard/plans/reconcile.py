"""Reconciliation of insurer remittances against posted payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.operators import remittances
from claimyard.operators.remittances import ResponseRules
from claimyard.session import materialize
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.warehouse import ACCOUNT_KEY


def reconcile_remittances(
    responses: DataFrame,
    payments: DataFrame,
    records: DataFrame,
    customers: DataFrame,
    rules: ResponseRules,
    output_dir: str,
    cust_id: int | None = None,
    by_insurer: bool = False,
) -> AtomicOutput:
    """Publish the ``action_list`` and the ``report`` (latest response first), optionally filtered to one customer.

    The report collects all of an account's payments into a single value. For catch-all accounts with millions of
    payments, set ``by_insurer`` to list one total per insurer instead; all other columns are unaffected.
    """
    if cust_id is not None:
        responses, payments, records = (
            df.filter(F.col("cust_id") == cust_id)
            for df in (responses, payments, records)
        )
    latest_responses = remittances.get_latest_responses(
        remittances.filter_actionable(responses, rules)
    )
    with Store(responses.sparkSession, output_dir).next() as output:
        actions = output.save(
            "action_list", remittances.action_list(latest_responses, records, customers)
        )
        report_payments = (
            remittances.aggregate_payments_by_insurer(payments)
            if by_insurer
            else payments
        )
        report = materialize(remittances.reconcile(actions, report_payments), "report")
        output.add(
            "report",
            report.orderBy(F.desc("latest_response"), *ACCOUNT_KEY, "remit_carrier"),
        )
    return output
