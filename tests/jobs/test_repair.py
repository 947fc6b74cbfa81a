"""Tests for the jobs that repair, release and merge held bills."""

from __future__ import annotations

import json

from claimyard import commands
from claimyard.office import RUN_DATE
from claimyard.operators.repairs import REPAIRED_FIELDS
from claimyard.plans import repair
from claimyard.sources.keyed import OUTBOX
from claimyard.sources.store import Store
from tests.awkward_rows import CLEAN_CUSTOMER
from tests.builders import (
    create_partial_warehouse,
    write_landing_files,
    stopped_at_publishing,
    read_output_documents,
)
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.jobs.reading import (
    get_typed_fields_except,
    read_rows_by_key,
    read_output_rows,
)


def test_worklist_is_sorted_newest_first(warehouse, tmp_path):
    output = commands.list_pending(warehouse, RUN_DATE, tmp_path)
    sort_keys = [
        (
            -row["created_date"].toordinal(),
            row["cust_id"] is None,
            row["cust_id"] or 0,
            row["pat_acct"] is None,
            row["pat_acct"] or "",
        )
        for row in read_output_rows(output.path("worklist"))
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_repair_outputs_match_sql_and_merge_is_atomic_and_idempotent(
    spark, warehouse, tmp_path
):
    output = commands.repair_bills(warehouse, RUN_DATE, tmp_path / "repairs")
    report_queries = {
        "changes": "list_repair_changes",
        "facility_map": "build_facility_map",
        "hold_counts": "summarize_holds",
        "repair_counts": "summarize_repair_run",
    }
    for dataset_name, query_name in report_queries.items():
        assert_matches_sql(output.read(dataset_name), query_name, warehouse.root)
    originals = read_rows_by_key(warehouse, "raw_bills")
    staged_bills = output.read("staging").collect()
    for bill in staged_bills:
        fields = json.loads(bill.content, parse_int=str, parse_float=str)
        assert [fields.get(name) for name in REPAIRED_FIELDS] == [
            bill[name] for name in REPAIRED_FIELDS
        ]
        assert get_typed_fields_except(
            bill.content, REPAIRED_FIELDS
        ) == get_typed_fields_except(originals[bill.id]["content"], REPAIRED_FIELDS)

    def run_merge(snapshot=warehouse):
        merge_output = commands.merge_repairs(
            snapshot, tmp_path / "repairs", tmp_path / "bills"
        )
        return merge_output.read("merge_counts").first().affected_rows

    table = repair.get_bills_table(spark, tmp_path / "bills")
    with stopped_at_publishing():
        run_merge()
    assert not table.exists()
    updates = {
        bill.id: {"content": bill.content}
        for bill in staged_bills
        if bill.content != originals[bill.id]["content"]
    }
    assert len(updates) == fetch_sql_rows(
        "merge_repairs_into_bills", warehouse.root, ["changed"]
    ).count((True,))
    first_merge_count = run_merge(
        create_partial_warehouse(warehouse, tmp_path / "earlier", "raw_bills")
    )
    assert 0 < first_merge_count < len(updates) and [run_merge(), run_merge()] == [
        len(updates) - first_merge_count,
        0,
    ]
    assert_same_rows(
        table.read().collect(),
        [
            (bill | updates.get(bill_id, {})).values()
            for bill_id, bill in originals.items()
        ],
    )


def test_exports_notifies_and_loads_only_clean_batches(spark, warehouse, tmp_path):
    commands.release_city_fixes(warehouse, RUN_DATE, tmp_path / "fixes")
    output = commands.release_city_fixes(warehouse, RUN_DATE, tmp_path / "fixes")
    released_bills = {
        bill.id: bill for bill in output.read("staging").filter("released").collect()
    }
    customer_ids = {bill.cust_id for bill in released_bills.values()}
    assert CLEAN_CUSTOMER in customer_ids
    assert_matches_sql(
        output.read("batches"), "summarize_release_batches", warehouse.root
    )
    assert Store(spark, tmp_path / "fixes").appended(OUTBOX).count() == len(
        customer_ids
    )
    documents = [
        (bill_id, json.loads(bill.content)) for bill_id, bill in released_bills.items()
    ]
    keyed_records = read_output_documents(output.path("keyed_export"))
    assert_same_rows(
        [(record["id"], record["document"]) for record in keyed_records], documents
    )
    exported_documents = read_output_documents(
        output.path(f"export/run_date={RUN_DATE}")
    )
    assert_same_rows(
        zip(exported_documents), [(document,) for _, document in documents]
    )
    audit_rows = (
        commands.audit_claims(spark, output.path("export"), tmp_path / "audit")
        .read("ledger")
        .collect()
    )
    assert len({(row.file_name, row.line_no) for row in audit_rows}) == len(documents)
    assert {row.outcome for row in audit_rows} <= {"claim", "missing_field"}

    partial_bills_df = create_partial_warehouse(
        warehouse, tmp_path / "earlier", "raw_bills"
    ).table("raw_bills")
    repair.load_released(
        write_landing_files(tmp_path / "no export", {}),
        partial_bills_df,
        repair.get_bills_table(spark, tmp_path / "bills"),
    )
    first_run, second_run = (
        commands.load_released(warehouse, tmp_path / "fixes", tmp_path / "bills")
        for _ in range(2)
    )
    assert_matches_sql(
        first_run.read("queue_sizes"), "load_released_bills", warehouse.root
    )
    assert (
        second_run.read("queue_sizes").filter("bills_before != bills_after").isEmpty()
    )
    accepted_bills = (
        repair.get_bills_table(spark, tmp_path / "bills")
        .read()
        .filter("queue = 'accepted'")
        .collect()
    )
    assert_same_rows(
        [
            (bill.id, json.loads(bill.content))
            for bill in accepted_bills
            if bill.id in released_bills
        ],
        documents,
    )


def test_load_released_inserts_new_bill(spark, small, tmp_path):
    # Synthetic export record.
    line = '{"id":-1,"cust_id":7,"pat_acct":"A","document":{"total_charges": 1.50}}'
    table = repair.get_bills_table(spark, tmp_path / "bills")
    repair.load_released(
        write_landing_files(tmp_path / "export", {"batch.json": [line]}),
        small.table("raw_bills"),
        table,
    )
    inserted_df = (
        table.read().filter("id = -1").select("queue", "cust_id", "pat_acct", "content")
    )
    assert inserted_df.collect() == [("accepted", 7, "A", '{"total_charges": 1.50}')]
