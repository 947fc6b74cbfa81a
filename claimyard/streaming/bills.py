"""Streaming jobs that repair bills and enrich billing records."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame

from claimyard.operators import bills as queues
from claimyard.operators import records as billing
from claimyard.operators import repairs
from claimyard.operators.documents import apply_patches
from claimyard.operators.repairs import ReferenceData, RepairPolicy
from claimyard.plans.records import get_records_table
from claimyard.plans.repair import build_staging_rows
from claimyard.session import materialize
from claimyard.sources.keyed import OUTBOX, KeyedTable, filter_new_notifications
from claimyard.sources.store import AtomicOutput, Store
from claimyard.streaming.batches import run_batches


def repair_bills(
    bills_df: DataFrame,
    settled_accounts_df: DataFrame,
    reference_data: ReferenceData,
    run_date: datetime.date,
    output_dir: str,
    trigger_interval: str | None = None,
    policy: RepairPolicy = RepairPolicy(),
) -> KeyedTable:
    """Repair a stream of bills against the settled accounts, upsert them by id, and return the staging table."""
    staging_table = KeyedTable(
        Store(bills_df.sparkSession, output_dir), "staging", ["id"]
    )
    settled_accounts_df = materialize(settled_accounts_df, "settled-accounts")
    reference_data = reference_data.stored()

    def process_batch(output: AtomicOutput, batch_df: DataFrame) -> None:
        staged_df = repairs.get_staged_repair_inputs(
            batch_df, run_date, reference_data.lists, settled_accounts_df
        )
        decisions_df = output.save(
            "decisions", repairs.repair_all(staged_df, reference_data, policy)
        )
        staging_table.upsert(output, build_staging_rows(batch_df, decisions_df))

    run_batches(
        queues.filter_pending(bills_df),
        staging_table.store,
        process_batch,
        trigger_interval,
    )
    return staging_table


def record_notifications(
    bills_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> Store:
    """Maintain an ``outbox`` with one notification per day for each customer that has invalid cities to fix.

    Notifications are deduplicated against the outbox itself. No watermark is needed, so late bills never cause a
    duplicate or lost notification.
    """
    store = Store(bills_df.sparkSession, output_dir)
    notifications_df = queues.build_bad_city_notices(bills_df)
    run_batches(
        notifications_df,
        store,
        lambda output, batch_df: output.add(
            OUTBOX, filter_new_notifications(store, batch_df)
        ),
        trigger_interval,
    )
    return store


def enrich_records(
    records_df: DataFrame,
    diagnosis_lookup_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Fill in missing diagnosis descriptions, upsert every incoming record, and return the records table.

    The ``outcome`` column is 'updated', 'unknown' or 'untouched'. Unknown records are also reported in an ``outbox``.
    """
    table = get_records_table(records_df.sparkSession, output_dir)

    def process_batch(output: AtomicOutput, batch_df: DataFrame) -> None:
        outcomes_df = output.save(
            "outcomes",
            billing.add_diagnosis_descriptions(
                billing.filter_missing_descriptions(batch_df), diagnosis_lookup_df
            ),
        )
        enriched_df = apply_patches(
            batch_df,
            billing.build_description_patches(outcomes_df),
            "pm_sk",
            keep_others=True,
        )
        table.upsert(output, enriched_df.fillna({"outcome": "untouched"}))
        output.add(
            OUTBOX,
            filter_new_notifications(
                table.store, billing.build_unknown_code_notifications(outcomes_df)
            ),
        )

    run_batches(records_df, table.store, process_batch, trigger_interval)
    return table
