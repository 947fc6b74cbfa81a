"""Tests for the work log resolution jobs."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date
from pathlib import Path

from claimyard import commands
from claimyard.sources import textfiles
from tests.builders import (
    read_archived_files,
    write_landing_files,
    create_warehouse,
    read_output_lines,
)
from tests.comparison import assert_same_rows, fetch_sql_rows


def test_change_logs_list_names_then_zips_then_counts(warehouse, landed, tmp_path):
    output = commands.resolve_logs(
        warehouse, landed["log"], tmp_path / "first", day=date(2024, 6, 29)
    )
    expected_rows = sorted(fetch_sql_rows("hand_on_change_logs", warehouse.root))
    expected_lines = [
        line
        for file_name, _, line in expected_rows
        if file_name == "20240629_awkward.txt"
    ]
    change_log = read_output_lines(
        output.path("outgoing/file_name=20240629_awkward.txt")
    )
    assert change_log == [
        *expected_lines[:-3],
        "",
        "name changed 3, name remaining 1",
        "zip changed 2, zip remaining 4",
    ]
    assert not output.has("outgoing/file_name=20240629_quiet.txt") and output.has(
        "withheld/file_name=20240629_quiet.txt"
    )
    assert all(
        row.file_name.startswith("20240629") for row in output.read("counts").collect()
    )

    rerun_output = commands.resolve_logs(
        warehouse,
        write_landing_files(tmp_path / "answered", {"log.txt": change_log}),
        tmp_path / "second",
    )
    assert rerun_output.read("resolutions").filter("proposal IS NOT NULL").isEmpty()


def test_downstream_jobs_read_multipart_change_logs(spark, tmp_path, monkeypatch):
    # Synthetic logs that repeatedly request a shortened name for the same record.
    def build_name_request(firm_no):
        return f"0000001 | FIRM {firm_no} LLC AND A LONG TAIL THAT IS CUT OFF"

    monkeypatch.setattr(textfiles, "LINES_PER_PART", 20)
    logs = {
        "20240101 a%+b.txt": [build_name_request(999), "I0000002|NOWHERE"],
        "20240102=2.txt": list(map(build_name_request, range(200))),
    }
    warehouse = create_warehouse(
        spark, tmp_path, pre_billing=[{"pm_sk": 1, "status": "W", "content": "{}"}]
    )
    outgoing_dir = commands.resolve_logs(
        warehouse, write_landing_files(tmp_path / "logs", logs), tmp_path / "answers"
    ).path("outgoing")
    assert len(list(Path(outgoing_dir).rglob("part-*"))) > 3
    line_keys = (
        textfiles.read_logs(spark, outgoing_dir)
        .select("file_name", "line_no")
        .collect()
    )
    assert sorted(line_keys) == [
        (file_name, index + 1)
        for file_name, lines in logs.items()
        for index in range(len(lines) + 3)
    ]
    assert textfiles.read_logs(spark, outgoing_dir, date(2024, 1, 1)).count() == 5

    corrected_df = commands.apply_log_changes(
        warehouse, outgoing_dir, tmp_path / "records"
    ).read("records")
    assert json.loads(corrected_df.first().content) == {"employer": "FIRM 199"}
    claims = [json.dumps({"vx_pm_sk": pm_sk}) for pm_sk in ("0000001", "0000002")]
    output = commands.drop_unresolved(
        spark,
        write_landing_files(tmp_path / "dumps", {"claims": claims}),
        outgoing_dir,
        tmp_path / "sent",
    )
    assert read_output_lines(output.path("claims")) == claims[:1]


def test_fill_zips_writes_change_logs_and_counts(warehouse, landed, tmp_path):
    output = commands.fill_zips(warehouse, landed["log"], tmp_path)
    expected_rows = fetch_sql_rows(
        "fill_log_zips",
        warehouse.root,
        ["file_name", "line_no", "zip5 IS NULL", "change_line"],
    )
    assert read_output_lines(output.path("change_logs")) == [
        line for *_, line in sorted(expected_rows)
    ]
    outcome_counts = Counter(
        (file_name, is_unresolved) for file_name, _, is_unresolved, _ in expected_rows
    )
    expected_counts = [
        (file_name, outcome_counts[file_name, False], outcome_counts[file_name, True])
        for file_name in read_archived_files(warehouse.root, "log")
    ]
    assert_same_rows(output.read("counts").collect(), expected_counts)
