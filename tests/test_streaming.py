"""Tests that streaming jobs match batch results despite out-of-order input and failures before and after publishing."""

from __future__ import annotations

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from claimyard import commands, office
from claimyard.operators import dumps
from claimyard.operators.bills import get_settled_accounts
from claimyard.operators.documents import with_document, with_fields
from claimyard.operators.remittances import (
    ACCOUNT_INSURER_KEY,
    REPORT_COLUMNS,
    ResponseRules,
)
from claimyard.operators.repairs import REPAIRED_FIELDS
from claimyard.plans.records import get_records_table
from claimyard.sources.keyed import OUTBOX, KeyedTable
from claimyard.sources.store import Store
from claimyard.sources.warehouse import ACCOUNT_KEY, Warehouse
from claimyard.streaming import bills as bill_streams
from claimyard.streaming.remittances import track_latest_responses
from tests.builders import (
    read_archived_files,
    write_landing_files,
    read_table,
    stopped_at_publishing,
    table,
    read_output_lines,
)
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows

NUM_DELIVERIES = 3


def _get_delivery_items(items, delivery_index):
    shuffled = list(items)
    random.Random(5).shuffle(shuffled)
    return shuffled[delivery_index::NUM_DELIVERIES]


def _run_with_interruptions(deliver, run_stream):
    """Run the stream after each delivery, failing the second batch twice: before publishing, then after publishing but before Spark commits it."""
    deliver(0)
    run_stream()
    deliver(1)
    for published in (False, True):
        with stopped_at_publishing(published=published):
            run_stream()
    run_stream()
    deliver(2)
    return run_stream()


def _make_file_delivery(warehouse, folder, target_dir, encoding="utf-8"):
    files = read_archived_files(warehouse.root, folder)
    return lambda delivery_index: write_landing_files(
        target_dir, dict(_get_delivery_items(files.items(), delivery_index)), encoding
    )


def _make_incremental_warehouse(warehouse, target_dir, *names, repeated=()):
    """Return a warehouse and a function that appends one delivery to the named tables; ``repeated`` tables also get the first delivery again."""
    target_dir.mkdir()
    pq.write_table(
        read_table(warehouse.root, "lookup_lists"), target_dir / "lookup_lists.parquet"
    )

    def deliver(delivery_index):
        for name in names:
            source_table = read_table(warehouse.root, name)
            row_indices = _get_delivery_items(
                range(len(source_table)), delivery_index
            ) + (
                _get_delivery_items(range(len(source_table)), 0)
                if name in repeated
                else []
            )
            (target_dir / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                source_table.take(row_indices),
                target_dir / f"{name}.parquet" / f"{delivery_index}.parquet",
            )

    return Warehouse(warehouse.spark, target_dir), deliver


def _read_all_output_lines(store, name):
    return [line for path in store.paths(name) for line in read_output_lines(path)]


def test_feed_files_are_ingested_exactly_once(warehouse, tmp_path):
    deliver = _make_file_delivery(warehouse, "feed", tmp_path / "in", "latin-1")
    store = _run_with_interruptions(
        deliver,
        lambda: commands.stream_feeds(warehouse, tmp_path / "in", tmp_path / "out"),
    )
    assert store.versions() == list(range(NUM_DELIVERIES))
    documents_df = with_document(store.appended("claims")).drop("content")
    claim_count = assert_matches_sql(documents_df, "ingest_claim_feed", warehouse.root)
    assert len(_read_all_output_lines(store, "documents")) == claim_count
    assert_matches_sql(store.appended("files"), "check_feed_headers", warehouse.root)


def test_claims_are_processed_exactly_once(spark, warehouse, tmp_path):
    deliver = _make_file_delivery(warehouse, "dump", tmp_path / "in")
    log_dir = write_landing_files(
        tmp_path / "logs", read_archived_files(warehouse.root, "log")
    )
    store = _run_with_interruptions(
        deliver,
        lambda: commands.stream_claims(
            spark, tmp_path / "in", log_dir, tmp_path / "out"
        ),
    )
    claim_count = assert_matches_sql(
        dumps.select_audit_summaries(store.appended("ledger")),
        "stream_claim_digest",
        warehouse.root,
    )
    assert len(_read_all_output_lines(store, "claims")) == claim_count


def test_log_entries_are_resolved_exactly_once(warehouse, tmp_path):
    deliver = _make_file_delivery(warehouse, "log", tmp_path / "in")
    store = _run_with_interruptions(
        deliver,
        lambda: commands.stream_logs(warehouse, tmp_path / "in", tmp_path / "out"),
    )
    assert_matches_sql(
        store.appended("resolutions").drop("first_asked"),
        "resolve_billing_log",
        warehouse.root,
    )
    assert_matches_sql(store.appended("counts"), "summarize_log_runs", warehouse.root)


def test_form_counts_accumulate_across_batches(spark, warehouse, tmp_path):
    deliver = _make_file_delivery(warehouse, "form", tmp_path / "in")
    store = _run_with_interruptions(
        deliver, lambda: commands.stream_forms(spark, tmp_path / "in", tmp_path / "out")
    )
    assert_matches_sql(
        store.current().read("running_counts"), "stream_form_routing", warehouse.root
    )


def test_redelivered_bills_are_repaired_exactly_once(warehouse, tmp_path):
    source, deliver = _make_incremental_warehouse(
        warehouse, tmp_path / "in", "raw_bills", repeated=["raw_bills"]
    )
    repair_args = (
        get_settled_accounts(warehouse.table("raw_bills")),
        office.load_directories(warehouse),
        office.RUN_DATE,
        tmp_path / "out",
    )
    staging_table = _run_with_interruptions(
        deliver,
        lambda: bill_streams.repair_bills(source.stream("raw_bills"), *repair_args),
    )
    assert_matches_sql(
        staging_table.read().select("id", *REPAIRED_FIELDS),
        "stream_pending_repairs",
        warehouse.root,
    )


def test_notifications_are_deduplicated_across_restarts(warehouse, tmp_path):
    source, deliver = _make_incremental_warehouse(
        warehouse, tmp_path / "in", "raw_bills", repeated=["raw_bills"]
    )
    store = _run_with_interruptions(
        deliver, lambda: commands.stream_notices(source, tmp_path / "out")
    )
    assert_matches_sql(store.appended(OUTBOX), "stream_daily_notices", warehouse.root)


def test_records_are_backfilled_and_unknown_codes_reported_exactly_once(
    spark, warehouse, tmp_path
):
    source, deliver = _make_incremental_warehouse(
        warehouse, tmp_path / "in", "pre_billing", repeated=["pre_billing"]
    )
    store = _run_with_interruptions(
        deliver, lambda: commands.stream_descriptions(source, tmp_path / "out")
    )
    records_df = with_fields(
        with_document(get_records_table(spark, store.root).read()), "dx_code_desc"
    )
    assert_matches_sql(
        records_df.select("pm_sk", "outcome", "dx_code_desc"),
        "stream_diagnosis_backfill",
        warehouse.root,
    )
    assert (
        store.appended(OUTBOX).count()
        == records_df.filter("outcome = 'unknown'").count()
    )


def test_late_arriving_responses_do_not_overwrite_newer_ones(warehouse, tmp_path):
    source, deliver = _make_incremental_warehouse(
        warehouse, tmp_path / "in", "claim_responses", repeated=["claim_responses"]
    )
    store = _run_with_interruptions(
        deliver, lambda: commands.stream_statuses(source, tmp_path / "out")
    )
    statuses_df = (
        KeyedTable(store, "statuses", ACCOUNT_INSURER_KEY).read().drop("codes")
    )
    assert_matches_sql(statuses_df, "stream_latest_responses", warehouse.root)


def test_status_codes_are_preserved_when_rules_change_between_runs(spark, tmp_path):
    # Synthetic responses with identical timestamps. Each run is (codes that have a rule, code received per account).
    runs = [
        ("B", {"1": "B", "2": "B"}),
        ("C", {"1": "C", "3": "C"}),
        ("AC", {"2": "A"}),
        ("A", {"1": "A", "3": "C"}),
    ]
    responses_path = tmp_path / "claim_responses.parquet"
    for rule_codes, code_by_account in runs:
        rows = [
            {
                "pat_acct": account,
                "code": code,
                "note": "act",
                "created_at": datetime(2024, 6, 1),
            }
            for account, code in code_by_account.items()
        ]
        table(spark, "claim_responses", rows).write.parquet(
            str(responses_path), mode="append"
        )
        rules = ResponseRules([(code, "act") for code in rule_codes], [], "IGNORED")
        status_table = track_latest_responses(
            Warehouse(spark, tmp_path).stream("claim_responses"),
            rules,
            tmp_path / "out",
        )
    actual = dict(status_table.read().select("pat_acct", "x12_response").collect())
    assert actual == {"1": "A;  B;  C", "2": "A;  B", "3": "C"}


def test_reconciliation_rows_are_inserted_updated_and_deleted(warehouse, tmp_path):
    source, deliver = _make_incremental_warehouse(
        warehouse,
        tmp_path / "in",
        "claim_responses",
        "payments",
        repeated=["claim_responses"],
    )
    store = _run_with_interruptions(
        deliver, lambda: commands.stream_remittances(source, tmp_path / "out")
    )
    columns = [name for name in REPORT_COLUMNS if name != "trans_carrier"]
    key_columns = [*ACCOUNT_KEY, "remit_carrier"]
    report_df = KeyedTable(store, "reconciliation", ACCOUNT_KEY).read()
    assert_same_rows(
        report_df.select(columns).collect(),
        fetch_sql_rows("reconcile_remittances", warehouse.root, columns),
    )
    assert (
        not store.version(0)
        .read("reconciliation")
        .select(key_columns)
        .subtract(report_df.select(key_columns))
        .isEmpty()
    )


def test_backlog_is_processed_in_multiple_micro_batches(warehouse, tmp_path):
    source, deliver = _make_incremental_warehouse(
        warehouse, tmp_path / "in", "raw_bills"
    )
    for delivery_index in range(NUM_DELIVERIES):
        deliver(delivery_index)
    store = bill_streams.record_notifications(
        source.stream("raw_bills", files_per_batch=1), tmp_path / "out"
    )
    assert store.versions() == list(range(NUM_DELIVERIES))
    assert_matches_sql(store.appended(OUTBOX), "stream_daily_notices", warehouse.root)


def test_stream_and_batch_job_cannot_share_output_directory(spark, small, tmp_path):
    with Store(spark, tmp_path / "batch").next() as output:
        output.add("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        commands.stream_notices(small, tmp_path / "batch")
    with pytest.raises(FileExistsError):
        commands.stream_notices(small, tmp_path / "stream").next()
