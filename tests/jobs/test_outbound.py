"""Tests for the outbound claim validation jobs."""

from __future__ import annotations

import json

from claimyard import commands
from claimyard.office import RUN_DATE
from claimyard.operators.dumps import DIGEST_FIELDS, REQUIRED_KEYS
from tests.builders import stopped_at_publishing, read_output_lines
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.jobs.reading import read_archived_lines_at, read_output_records


def _assert_passed_verbatim(warehouse, output, passed_rows):
    """Assert that the passed lines are written verbatim as claims and all other non-skipped lines are quarantined."""
    assert sorted(read_output_lines(output.path("claims"))) == read_archived_lines_at(
        warehouse, "dump", passed_rows
    )
    candidate_keys = {
        row[:2]
        for row in fetch_sql_rows("parse_claim_dumps", warehouse.root)
        if row[2] != "skipped"
    }
    quarantined_rows = output.read("quarantine").collect()
    assert_same_rows(
        [row[:2] for row in quarantined_rows],
        candidate_keys - {row[:2] for row in passed_rows},
    )
    assert sorted(row.line for row in quarantined_rows) == read_archived_lines_at(
        warehouse, "dump", quarantined_rows
    )


def test_audit_writes_valid_claims_and_digest(spark, warehouse, landed, tmp_path):
    output = commands.audit_claims(spark, landed["dump"], tmp_path)
    expected_digests = fetch_sql_rows("audit_claim_dumps", warehouse.root)
    _assert_passed_verbatim(warehouse, output, expected_digests)
    incomplete_rows = (
        output.read("quarantine").filter("outcome = 'missing_field'").collect()
    )
    assert incomplete_rows and all(
        set(row.missing_keys) == REQUIRED_KEYS - json.loads(row.line).keys()
        for row in incomplete_rows
    )
    digest_rows = read_output_records(output.path("digest"), "|")
    assert list(digest_rows[0]) == ["file_name", "line_no", *DIGEST_FIELDS]
    assert_same_rows(
        [row.values() for row in digest_rows],
        [
            ["" if value is None else str(value) for value in row]
            for row in expected_digests
        ],
    )


def test_loss_date_validation_reports_violations_in_order(
    spark, warehouse, landed, tmp_path
):
    output = commands.screen_loss_dates(spark, landed["dump"], tmp_path)
    claims = fetch_sql_rows("screen_loss_dates", warehouse.root)
    valid_claims = [row for row in claims if row[-1] == "kept"]
    _assert_passed_verbatim(warehouse, output, valid_claims)
    expected_report = fetch_sql_rows(
        "loss_date_report", warehouse.root, ["file_name", "report_no", "report_line"]
    )
    assert read_output_lines(output.path("report")) == [
        line for *_, line in sorted(expected_report)
    ]
    assert output.read("counts").collect() == [
        (len(valid_claims), len(expected_report), len(claims))
    ]


def test_drops_unresolved_claims_with_and_without_zip_resolution(
    spark, warehouse, landed, tmp_path
):
    output = commands.drop_unresolved(
        spark, landed["dump"], landed["log"], tmp_path / "plain"
    )
    _assert_passed_verbatim(
        warehouse, output, fetch_sql_rows("drop_unresolved_claims", warehouse.root)
    )
    assert_matches_sql(
        output.read("removal_counts"), "summarize_removals", warehouse.root
    )

    output = commands.resolve_then_drop(
        warehouse, landed["dump"], landed["log"], tmp_path / "answered"
    )
    retained_claims = [
        row
        for row in fetch_sql_rows("resolve_then_drop_claims", warehouse.root)
        if row[-1] != "removed"
    ]
    _assert_passed_verbatim(warehouse, output, retained_claims)


def test_daily_run_resumes_after_last_completed_stage(
    spark, warehouse, landed, tmp_path
):
    with stopped_at_publishing(after=2):
        commands.send_claims(spark, landed["dump"], landed["log"], RUN_DATE, tmp_path)
    assert sorted(stage.name for stage in tmp_path.glob("*/[a-z]*")) == [
        "checks",
        "flags",
    ]

    output = commands.send_claims(
        spark, tmp_path / "no dumps", tmp_path / "no logs", RUN_DATE, tmp_path
    )
    assert_matches_sql(output.read("accounting"), "daily_outbound_run", warehouse.root)
    valid_loss_date_keys = {
        row[:2]
        for row in fetch_sql_rows("screen_loss_dates", warehouse.root)
        if row[-1] == "kept"
    }
    sent_claims = [
        row
        for row in fetch_sql_rows("stream_claim_digest", warehouse.root)
        if row[:2] in valid_loss_date_keys
    ]
    _assert_passed_verbatim(warehouse, output, sent_claims)
    assert len(read_output_records(output.path("digest"), "|")) == len(sent_claims)
