"""The two daily jobs that update the stored billing records and bill queues. Each publishes atomically."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.functions.documents import to_single_line
from claimyard.functions.expressions import is_true
from claimyard.operators import bills as queues
from claimyard.operators import records as billing
from claimyard.operators import releases, repairs, worklogs
from claimyard.operators.addresses import PostalIndex
from claimyard.operators.documents import apply_patches
from claimyard.operators.joins import having
from claimyard.operators.repairs import ReferenceData, RepairPolicy
from claimyard.plans.repair import add_export, get_export_name
from claimyard.plans.worklogs import add_resolutions
from claimyard.session import materialize
from claimyard.sources.keyed import OUTBOX, KeyedTable
from claimyard.sources.lists import LookupLists
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.textfiles import read_logs, write_json_lines


def run_daily_billing(
    records: DataFrame,
    logs: DataFrame,
    postal_index: PostalIndex,
    lookup_lists: LookupLists,
    table: KeyedTable,
) -> AtomicOutput:
    """Resolve work log requests, correct and enrich the stored records, and export those that are ready to send.

    In addition to the ``add_resolutions`` datasets, publishes ``dump`` (JSON Lines), ``reviewed`` (the outcome of
    every open record), ``held_back`` and ``outcome_counts``. New records are inserted. Each log's notes are retained
    until a log with the same name is read again, so records and logs may arrive in any order.
    """
    notes_table = KeyedTable(table.store, "log_notes", ["file_name"])
    with table.store.next() as output:
        add_resolutions(output, logs, postal_index, lookup_lists)
        resolved_logs = worklogs.merge_change_logs(
            logs, read_logs(output.spark, output.path("outgoing"))
        )
        new_notes = materialize(worklogs.filter_relevant_lines(resolved_logs), "notes")
        log_names = logs.select("file_name").distinct()
        notes_table.upsert(output, new_notes, log_names)
        notes = notes_table.after(new_notes, log_names)

        current_records = table.including(records)
        corrections = worklogs.build_latest_patches(
            worklogs.exclude_overlong_names(worklogs.extract_corrections(notes))
        )
        descriptions = billing.add_diagnosis_descriptions(
            billing.filter_missing_descriptions(current_records),
            lookup_lists.entries("diagnosis"),
        )
        flagged_keys = worklogs.extract_open_issues(notes).select(
            F.col("vx_pm_sk").cast("bigint").alias("pm_sk")
        )
        reviewed = output.save(
            "reviewed",
            billing.review_open_records(
                current_records, corrections, descriptions, flagged_keys
            ),
        )

        table.take_in(
            output, records, reviewed.filter("changed").select(*records.columns)
        )
        ready_documents = reviewed.filter("outcome = 'ready'").select(
            to_single_line(F.col("content")).alias("content")
        )
        output.add("dump", ready_documents, write_json_lines)
        output.add(
            "held_back",
            reviewed.filter("outcome != 'ready'").select("pm_sk", "cust_id", "outcome"),
        )
        output.add(
            "outcome_counts",
            reviewed.groupBy("outcome").agg(F.count("*").alias("records")),
        )
    return output


def get_queues_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the bills table maintained by ``process_pending_bills``, including ``repair_runs`` and ``released_on``."""
    return KeyedTable(Store(spark, table_dir), "queues", ["id"])


def process_pending_bills(
    bills: DataFrame,
    reference_data: ReferenceData,
    run_date: datetime.date,
    table: KeyedTable,
    policy: RepairPolicy = RepairPolicy(),
) -> AtomicOutput:
    """Insert new bills, repair held bills, and accept the batches released by city fixes.

    Publishes the day's ``export`` of released documents, an ``outbox`` notification per released batch, and ``counts``.
    Idempotent per ``run_date``: a rerun returns the existing output and changes nothing.
    """
    for previous_output in map(table.store.version, reversed(table.store.versions())):
        if previous_output.has(get_export_name(run_date)):
            return previous_output

    source = bills.withColumns(
        {"repair_runs": F.lit(0), "released_on": F.lit(None).cast("date")}
    )
    with table.store.next() as output:
        current_bills = table.including(source)
        pending_bills = materialize(
            queues.filter_recent_unprocessed(current_bills, run_date), "waiting"
        )
        settled_accounts = queues.get_settled_accounts(current_bills)
        repaired = _apply_repairs(
            pending_bills, settled_accounts, reference_data, run_date, policy
        )
        staged = repairs.get_staged_repair_inputs(
            repaired, run_date, settled=settled_accounts
        )
        city_fixes = materialize(
            releases.fix_bad_cities(staged, reference_data.postal), "city-fixes"
        )
        batches = output.save("batches", releases.release_batches(city_fixes))
        updated = output.save(
            "updated",
            _release_bills(repaired, city_fixes, batches, run_date).filter(
                "repaired OR released"
            ),
        )

        table.take_in(output, source, updated.select(*source.columns))
        add_export(output, updated.filter("released"), run_date)
        output.add(OUTBOX, releases.build_release_notifications(batches, run_date))
        counts = updated.selectExpr(
            "count_if(changed) AS changed", "count_if(released) AS released"
        )
        inserted_count = table.arrivals(source).agg(F.count("*")).scalar()
        output.add(
            "counts",
            counts.select(
                F.lit(run_date).alias("run_date"), inserted_count.alias("taken_in"), "*"
            ),
        )
    return output


def _apply_repairs(
    pending_bills: DataFrame,
    settled_accounts: DataFrame,
    reference_data: ReferenceData,
    run_date: datetime.date,
    policy: RepairPolicy,
) -> DataFrame:
    """Return the pending bills with repairs applied. The ``repaired`` column flags those staged for repair."""
    staged = repairs.get_staged_repair_inputs(
        pending_bills, run_date, reference_data.lists, settled_accounts
    )
    patches = repairs.repair_all(staged, reference_data, policy).selectExpr(
        "id", "patch", "size(patch) > 0 AS changed"
    )
    was_staged = F.isnotnull("changed")
    status_cols = {
        "repaired": was_staged,
        "repair_runs": F.col("repair_runs") + was_staged.cast("int"),
        "changed": is_true(F.col("changed")),
    }
    return materialize(
        apply_patches(pending_bills, patches, "id", keep_others=True).withColumns(
            status_cols
        ),
        "repaired",
    )


def _release_bills(
    bills: DataFrame, city_fixes: DataFrame, batches: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Return all bills, applying the city fix to those in ``released`` batches and marking them as accepted."""
    released_fixes = having(
        city_fixes,
        batches.filter("released").select("cust_id"),
        ["cust_id"],
        nulls_match=True,
    )
    patched = apply_patches(
        bills,
        released_fixes.selectExpr("id", "patch", "true AS released"),
        "id",
        keep_others=True,
    )
    is_released = F.isnotnull("released")
    return patched.withColumns(
        {
            "released": is_released,
            "changed": F.col("changed") | is_released,
            "queue": F.when(is_released, "accepted").otherwise(F.col("queue")),
            "released_on": F.when(is_released, F.lit(run_date)),
        }
    )
