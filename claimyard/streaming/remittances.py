"""Streaming jobs that incrementally update payer statuses and the remittance reconciliation.

Responses can arrive weeks late and must not be dropped, so there is no watermark. Instead, state is limited to each
account's latest responses and payment totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.functions.money import round_to_dollars
from claimyard.operators import remittances
from claimyard.operators.ranking import get_latest_per_group
from claimyard.operators.remittances import (
    ACCOUNT_INSURER_KEY,
    WIDE_SEPARATOR,
    ResponseRules,
)
from claimyard.session import materialize
from claimyard.sources.keyed import KeyedTable
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.warehouse import ACCOUNT_KEY
from claimyard.streaming.batches import run_batches

_RESPONSE_COLUMNS = (*ACCOUNT_INSURER_KEY, "created_at", "charges", "code", "note")

# A batch reads only the buckets containing its accounts. For very large tables, use more buckets than there are
# accounts in a batch.
DEFAULT_NUM_BUCKETS = 16


def track_latest_responses(
    responses_df: DataFrame,
    rules: ResponseRules,
    output_dir: str,
    trigger_interval: str | None = None,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> KeyedTable:
    """Maintain and return a table of the latest actionable timestamp, codes and charge per account and insurer.

    The table is the stream's only state and stores ``codes`` as data, so the rules can change between runs. New rules
    apply only to responses that arrive after the change.
    """
    table = KeyedTable(
        Store(responses_df.sparkSession, output_dir),
        "statuses",
        ACCOUNT_INSURER_KEY,
        buckets=num_buckets,
    )
    actionable_df = remittances.filter_actionable(responses_df, rules).filter(
        "created_at IS NOT NULL"
    )
    status_updates_df = actionable_df.select(
        *ACCOUNT_INSURER_KEY,
        F.col("created_at").alias("latest_at"),
        F.array("code").alias("codes"),
        round_to_dollars(F.col("charges")).alias("claim_charge"),
    )

    def process_batch(output: AtomicOutput, batch_df: DataFrame) -> None:
        statuses_df = _get_latest_statuses(batch_df)
        if table.exists():
            statuses_df = _get_latest_statuses(
                table.with_stored(materialize(statuses_df, "statuses"))
            )
        table.upsert(output, statuses_df)

    run_batches(status_updates_df, table.store, process_batch, trigger_interval)
    return table


def _get_latest_statuses(statuses_df: DataFrame) -> DataFrame:
    codes = F.sort_array(F.array_distinct(F.flatten(F.collect_set("codes"))))
    return (
        get_latest_per_group(statuses_df, ACCOUNT_INSURER_KEY, "latest_at")
        .groupBy(*ACCOUNT_INSURER_KEY, "latest_at")
        .agg(
            F.array_join(codes, WIDE_SEPARATOR).alias("x12_response"),
            F.max("claim_charge").alias("claim_charge"),
            codes.alias("codes"),
        )
    )


def track_remittances(
    responses_df: DataFrame,
    payments_df: DataFrame,
    rules: ResponseRules,
    output_dir: str,
    trigger_interval: str | None = None,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> KeyedTable:
    """Maintain and return the reconciliation of the response and payment streams, regardless of arrival order.

    Two state tables in the same store hold each account's latest responses and payment totals. Each batch merges its
    rows into both and reconciles the affected accounts. All three tables are updated in one atomic commit.
    """
    store = Store(responses_df.sparkSession, output_dir)
    latest_table, totals_table, report_table = (
        KeyedTable(store, name, ACCOUNT_KEY, buckets=num_buckets)
        for name in ("latest_responses", "payment_totals", "reconciliation")
    )
    actionable_df = (
        remittances.filter_actionable(responses_df, rules)
        .filter("created_at IS NOT NULL")
        .select(*_RESPONSE_COLUMNS)
    )
    postings_df = remittances.exclude_duplicate_payments(payments_df).selectExpr(
        *ACCOUNT_KEY, "trans_amt AS paid", "trans_date AS latest_cust_trans"
    )

    def process_batch(output: AtomicOutput, batch_df: DataFrame) -> None:
        events_df = materialize(batch_df, "events")
        affected_keys_df = events_df.select(*ACCOUNT_KEY).distinct()
        new_responses_df = events_df.filter("code IS NOT NULL").select(
            *actionable_df.columns
        )
        new_postings_df = events_df.filter("code IS NULL").select(*postings_df.columns)
        totals_df = _aggregate_postings(
            totals_table.with_stored(new_postings_df, affected_keys_df)
        )
        totals_table.upsert(output, totals_df)
        candidates_df = latest_table.with_stored(new_responses_df, affected_keys_df)
        latest_df = materialize(
            remittances.get_latest_responses(candidates_df).distinct(),
            "latest-responses",
        )
        latest_table.upsert(output, latest_df)
        rounded_totals_df = totals_df.withColumn(
            "tot_trans_amt", round_to_dollars(F.col("paid"))
        ).drop("paid")
        report_df = remittances.compare_with_payments(
            remittances.summarize_latest_responses(latest_df), rounded_totals_df
        )
        report_table.upsert(output, report_df, cleared=affected_keys_df)

    run_batches(
        actionable_df.unionByName(postings_df, allowMissingColumns=True),
        store,
        process_batch,
        trigger_interval,
    )
    return report_table


def _aggregate_postings(postings_df: DataFrame) -> DataFrame:
    return postings_df.groupBy(*ACCOUNT_KEY).agg(
        F.sum("paid").cast("decimal(28,2)").alias("paid"),
        F.max("latest_cust_trans").alias("latest_cust_trans"),
    )
