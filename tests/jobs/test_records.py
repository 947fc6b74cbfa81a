"""Tests for the jobs that update billing records."""

from __future__ import annotations

import json

from claimyard import commands
from claimyard.plans import records
from claimyard.sources.keyed import OUTBOX
from tests.builders import create_partial_warehouse, stopped_at_publishing
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.jobs.reading import get_typed_fields_except, read_rows_by_key


def test_backfill_is_atomic_and_idempotent(spark, warehouse, tmp_path):
    originals = read_rows_by_key(warehouse, "pre_billing")
    table = records.get_records_table(spark, tmp_path)
    with stopped_at_publishing():
        commands.backfill_descriptions(warehouse, tmp_path)
    assert not table.exists()

    first_run, second_run = (
        commands.backfill_descriptions(warehouse, tmp_path) for _ in range(2)
    )
    expected_rows = fetch_sql_rows("backfill_diagnosis_descriptions", warehouse.root)
    descriptions = {
        pm_sk: description for pm_sk, _, description, _ in expected_rows if description
    }
    assert [run.read("counts").first().updated for run in (first_run, second_run)] == [
        len(descriptions),
        0,
    ]
    expected_notifications = [
        (f"{pm_sk}: {codes or ''}",)
        for pm_sk, codes, description, _ in expected_rows
        if not description
    ]
    assert_same_rows(first_run.read(OUTBOX).collect(), expected_notifications)
    assert not second_run.has(OUTBOX)
    stored_records = table.read().collect()
    assert len(stored_records) == len(originals)
    for record in stored_records:
        original = originals[record.pm_sk]
        if record.pm_sk in descriptions:
            assert json.loads(record.content) == json.loads(original["content"]) | {
                "dx_code_desc": descriptions[record.pm_sk]
            }
        else:
            assert record.asDict() == original


def test_backfill_includes_records_added_since_last_run(spark, small, tmp_path):
    for snapshot in (
        create_partial_warehouse(small, tmp_path / "earlier", "pre_billing"),
        small,
    ):
        assert (
            commands.backfill_descriptions(snapshot, tmp_path / "daily")
            .read("counts")
            .first()
            .updated
            > 0
        )
    commands.backfill_descriptions(small, tmp_path / "fresh")
    assert_same_rows(
        *(
            records.get_records_table(spark, tmp_path / run_name).read().collect()
            for run_name in ("daily", "fresh")
        )
    )


def test_apply_log_changes_is_idempotent(warehouse, landed, tmp_path):
    output = commands.apply_log_changes(warehouse, landed["log"], tmp_path)
    merged_records = output.read("records").collect()
    originals = read_rows_by_key(warehouse, "pre_billing")
    patched_records = [record for record in merged_records if record.fields_patched]
    patched_fields = ("employer", "patient_zip")
    assert all(
        get_typed_fields_except(row.content, patched_fields)
        == get_typed_fields_except(originals[row.pm_sk]["content"], patched_fields)
        for row in patched_records
    )
    assert output.read("counts").first().affected_records == len(patched_records) > 0
    assert {9000025, 9999999} <= {
        patch.pm_sk for patch in output.read("not_applied").collect()
    }
    rerun_output = records.apply_log_changes(
        output.read("records"), warehouse.lines("log"), tmp_path
    )
    assert_same_rows(rerun_output.read("records").collect(), merged_records)
