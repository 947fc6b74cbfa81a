"""The daily repair of held bills, and the jobs that merge its results back into the bill queues."""

from __future__ import annotations

import datetime
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.functions.documents import to_single_line
from claimyard.operators import bills as queues
from claimyard.operators import releases, repair_reports, repairs
from claimyard.operators.addresses import PostalIndex
from claimyard.operators.documents import apply_patches
from claimyard.operators.joins import lookup
from claimyard.operators.repairs import REPAIRED_FIELDS, ReferenceData, RepairPolicy
from claimyard.session import materialize
from claimyard.sources.keyed import OUTBOX, KeyedTable, filter_new_notifications
from claimyard.sources.lists import LookupLists
from claimyard.sources.store import AtomicOutput, Store
from claimyard.sources.textfiles import write_json_lines
from claimyard.sources.warehouse import ACCOUNT_KEY


def stage_bills(
    bills: DataFrame,
    customers: DataFrame,
    lookup_lists: LookupLists,
    run_date: datetime.date,
    output_dir: str,
) -> AtomicOutput:
    """Publish ``staging``: the bills pending repair, with their documents, customer name and ``domestic`` flag."""
    staged = queues.stage(bills, lookup_lists, run_date)
    with Store(bills.sparkSession, output_dir).next() as output:
        output.add("staging", queues.with_customer_name(staged, customers))
    return output


def write_worklist(
    bills: DataFrame,
    lookup_lists: LookupLists,
    run_date: datetime.date,
    output_dir: str,
) -> AtomicOutput:
    """Publish ``worklist``: the domestic staged bills, sorted newest first, then by customer and account."""
    worklist = materialize(
        queues.build_worklist(bills, lookup_lists, run_date), "worklist"
    )
    sort_cols = (
        F.desc_nulls_last("created_date"),
        F.asc_nulls_last("cust_id"),
        F.asc_nulls_last("pat_acct"),
        "id",
    )
    with Store(bills.sparkSession, output_dir).next() as output:
        output.add("worklist", worklist.orderBy(*sort_cols))
    return output


def repair_bills(
    bills: DataFrame,
    customers: DataFrame,
    reference_data: ReferenceData,
    run_date: datetime.date,
    output_dir: str,
    policy: RepairPolicy = RepairPolicy(),
) -> AtomicOutput:
    """Repair facility names, cities, totals and ZIPs on a staged copy of the held bills.

    Publishes ``staging`` (the repaired bills), ``decisions`` (each repair's outcome), ``changes`` (old and new
    values), ``facility_map``, ``hold_counts`` and ``repair_counts``.
    """
    staged = repairs.get_staged_repair_inputs(bills, run_date, reference_data.lists)
    with Store(bills.sparkSession, output_dir).next() as output:
        decisions = output.save(
            "decisions", repairs.repair_all(staged, reference_data, policy)
        )
        output.add(
            "staging",
            queues.with_customer_name(build_staging_rows(bills, decisions), customers),
        )
        output.add("changes", repair_reports.build_change_log(decisions))
        output.add("facility_map", repair_reports.facility_map(decisions))
        output.add("hold_counts", repair_reports.hold_counts(decisions))
        output.add("repair_counts", repair_reports.repair_counts(decisions))
    return output


def build_staging_rows(
    bills: DataFrame, decisions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the bills in ``decisions`` with patched documents, plus the repaired fields and ``extra_cols``."""
    patches = repairs.apply_field_patch(decisions).select(
        "id", *REPAIRED_FIELDS, *extra_cols, "patch"
    )
    return apply_patches(
        queues.clear_loader_notes(queues.filter_pending(bills).drop("queue")),
        patches,
        "id",
    )


def build_facility_map(
    bills: DataFrame,
    reference_data: ReferenceData,
    run_date: datetime.date,
    output_dir: str,
) -> AtomicOutput:
    """Publish ``facility_map`` as a standalone job: suspect facility names, their counts and their corrections."""
    staged = repairs.get_staged_repair_inputs(bills, run_date, reference_data.lists)
    columns = (
        "cust_id",
        "reason",
        "facility",
        "facility_npi",
        "facility_outcome",
        "facility_patch",
    )
    with Store(bills.sparkSession, output_dir).next() as output:
        decisions = output.save(
            "decisions",
            repairs.repair_facility(staged, reference_data).select(*columns),
        )
        output.add("facility_map", repair_reports.facility_map(decisions))
    return output


def release_city_fixes(
    bills: DataFrame,
    customers: DataFrame,
    postal_index: PostalIndex,
    run_date: datetime.date,
    output_dir: str,
) -> AtomicOutput:
    """Correct invalid cities, and export each customer's batch if all its bills are fixed and are professional claims.

    Publishes ``staging``, ``batches`` (the counts behind each release decision), ``export`` (see ``add_export``),
    ``keyed_export`` (the same documents with their bill IDs), and an ``outbox`` notification for each released batch
    that does not already have one for that day.
    """
    store = Store(bills.sparkSession, output_dir)
    staged = repairs.get_staged_repair_inputs(bills, run_date).drop("line_sum")
    with store.next() as output:
        city_fixes = output.save(
            "decisions", releases.fix_bad_cities(staged, postal_index)
        )
        batches = output.save("batches", releases.release_batches(city_fixes))
        output.add(
            OUTBOX,
            filter_new_notifications(
                store, releases.build_release_notifications(batches, run_date)
            ),
        )
        with_release_flag = lookup(
            city_fixes,
            batches.select("cust_id", "released"),
            ["cust_id"],
            nulls_match=True,
        )
        corrected = build_staging_rows(
            bills, with_release_flag, "city_fixed", "released"
        )
        staging = output.save(
            "staging", queues.with_customer_name(corrected, customers)
        )
        add_export(output, staging.filter("released"), run_date)
        output.add("keyed_export", staging.filter("released"), _write_keyed_export)
    return output


def get_export_name(run_date: datetime.date) -> str:
    """Return the dataset name for a day's released documents. Every run creates it, even if nothing is released."""
    return f"export/run_date={run_date}"


def add_export(
    output: AtomicOutput, released: DataFrame, run_date: datetime.date
) -> None:
    """Add the released bills as plain claim documents in dump format (JSON Lines), partitioned by customer."""
    documents = released.select(
        "cust_id", to_single_line(F.col("content")).alias("content")
    ).hint("rebalance", "cust_id")
    output.add(
        get_export_name(run_date),
        documents,
        functools.partial(write_json_lines, folder_by=["cust_id"]),
    )


def read_export(output: AtomicOutput, run_date: datetime.date) -> DataFrame:
    """Read a day's export as (cust_id, content) rows, parsing ``cust_id`` from the partition path."""
    lines = output.spark.read.text(
        output.path(get_export_name(run_date)), recursiveFileLookup=True
    )
    cust_id = F.regexp_extract(
        "_metadata.file_path", r"/cust_id=([^/]*)/[^/]*\z", 1
    ).try_cast("bigint")
    return lines.select(cust_id.alias("cust_id"), F.col("value").alias("content"))


def _write_keyed_export(released: DataFrame, path: str) -> None:
    """Write one JSON line per bill with its ID, account key and ``document`` as serialized in the staging table."""
    json_prefix = F.rtrim(F.to_json(F.struct("id", *ACCOUNT_KEY)), F.lit("}"))
    line = F.format_string(
        '%s,"document":%s}', json_prefix, to_single_line(F.col("content"))
    )
    write_json_lines(released.withColumn("content", line), path)


def get_bills_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the bill queues table updated by ``merge_repairs`` and ``load_released``."""
    return KeyedTable(Store(spark, table_dir), "bills", ["id"])


def merge_repairs(
    staging: DataFrame, source: DataFrame, table: KeyedTable
) -> AtomicOutput:
    """Insert new ``source`` bills and update the stored bills with their repaired documents.

    Publishes the number of changed documents as ``merge_counts``.
    """
    repaired = staging.selectExpr("id", "content AS repaired")
    with table.store.next() as output:
        current_bills = table.including(source)
        outdated_bills = current_bills.join(repaired, "id").filter(
            "NOT content <=> repaired"
        )
        updated_bills = output.save(
            "merged",
            outdated_bills.withColumn("content", F.col("repaired")).select(
                *current_bills.columns
            ),
        )
        table.take_in(output, source, updated_bills)
        output.add(
            "merge_counts", updated_bills.selectExpr("count(*) AS affected_rows")
        )
    return output


def load_released(
    export_dir: str, source: DataFrame, table: KeyedTable
) -> AtomicOutput:
    """Insert new ``source`` bills and move the bills listed in a ``keyed_export`` to the accepted queue.

    Also publishes the ``queue_sizes`` before and after the move.
    """
    reader = table.store.spark.read.schema(
        "id bigint, cust_id bigint, pat_acct string, document string"
    )
    exported = reader.json(str(export_dir), mode="FAILFAST", recursiveFileLookup=True)
    released = exported.withColumnRenamed("document", "content")
    with table.store.next() as output:
        bills_before = table.including(source)
        accepted = output.save(
            "accepted", queues.accept_released_bills(bills_before, released)
        )
        table.take_in(output, source, accepted)
        bills_after = bills_before.join(accepted, "id", "left_anti").unionByName(
            accepted
        )
        output.add("queue_sizes", queues.queue_sizes(bills_before, bills_after))
    return output
