"""Jobs that update the stored billing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import records as billing
from claimyard.operators.documents import apply_patches
from claimyard.operators.records import BackfillScope
from claimyard.operators.worklogs import build_latest_patches, extract_corrections
from claimyard.sources.keyed import OUTBOX, KeyedTable, filter_new_notifications
from claimyard.sources.store import AtomicOutput, Store


def get_records_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the billing records table updated by ``backfill_descriptions``."""
    return KeyedTable(Store(spark, table_dir), "records", ["pm_sk"])


def backfill_descriptions(
    source: DataFrame,
    table: KeyedTable,
    diagnosis_lookup: DataFrame,
    scope: BackfillScope = BackfillScope(),
) -> AtomicOutput:
    """Insert new ``source`` records and backfill missing diagnosis descriptions in one atomic commit.

    Also publishes ``outcomes`` (one per pending record) and their ``counts``. An ``outbox`` is added if there are
    previously unreported records whose codes are all unknown.
    """
    with table.store.next() as output:
        records = table.including(source)
        outcomes = output.save(
            "outcomes",
            billing.add_diagnosis_descriptions(
                billing.filter_missing_descriptions(records, scope), diagnosis_lookup
            ),
        )
        patches = billing.build_description_patches(
            outcomes.filter("outcome = 'updated'")
        ).drop("outcome")
        table.take_in(
            output,
            source,
            output.save("described", apply_patches(records, patches, "pm_sk")),
        )
        output.add(
            "counts",
            outcomes.selectExpr(
                "count(dx_code_desc) AS updated", "count(*) AS waiting"
            ),
        )
        notifications = filter_new_notifications(
            table.store, billing.build_unknown_code_notifications(outcomes)
        )
        if not notifications.isEmpty():
            output.add(OUTBOX, notifications)
    return output


def apply_log_changes(
    records: DataFrame, logs: DataFrame, output_dir: str
) -> AtomicOutput:
    """Merge the name and ZIP corrections from the work logs into the billing records.

    Publishes all ``records``, the ``corrections``, ``not_applied`` (corrections with no matching open, readable
    record) and ``counts``.
    """
    with Store(records.sparkSession, output_dir).next() as output:
        corrections = output.save("corrections", extract_corrections(logs))
        output.add(
            "not_applied", billing.find_unapplied_corrections(corrections, records)
        )
        merged = output.save(
            "records",
            billing.apply_corrections(records, build_latest_patches(corrections)),
        )
        affected = merged.filter("fields_patched > 0")
        output.add(
            "counts",
            affected.selectExpr(
                "count(*) AS affected_records",
                "zeroifnull(sum(fields_patched)) AS fields",
            ),
        )
    return output
