"""Tests for the extract, line-ending conversion and workbook jobs."""

from __future__ import annotations

import zipfile
from pathlib import Path

from claimyard import commands
from claimyard.operators.exchange import RETURN_RULE_COLUMNS
from claimyard.plans.exchange import get_customers_table
from claimyard.sources.store import Store
from tests.builders import (
    write_landing_files,
    read_table,
    sha256,
    create_warehouse,
    build_workbook,
    read_output_bytes,
)
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.jobs.reading import read_output_records


def test_new_extract_replaces_previous_extract(spark, small, tmp_path):
    accepted_bills = [
        bill
        for bill in read_table(small.root, "raw_bills").to_pylist()
        if bill.pop("queue") == "accepted"
    ]
    extract_dir = Path(commands.export_bills(small, tmp_path).path("extract"))
    exported_rows = [
        (partition_dir.name, int(row["id"]))
        for partition_dir in extract_dir.glob("customer=*")
        for row in read_output_records(partition_dir, "|")
    ]
    assert_same_rows(
        exported_rows,
        [
            (f"customer={bill['cust_id'] or 'unknown'}", bill["id"])
            for bill in accepted_bills
        ],
    )
    for content in map(Path.read_bytes, extract_dir.rglob("part-*")):
        assert content.startswith("|".join(accepted_bills[0]).encode() + b"\r\n")
        assert content.count(b"\n") == content.count(b"\r\n") and b"\r\r" not in content

    commands.export_bills(small, tmp_path, customer=accepted_bills[0]["cust_id"])
    partition_dirs = Path(Store(spark, tmp_path).current().path("extract")).glob(
        "customer=*"
    )
    assert [partition_dir.name for partition_dir in partition_dirs] == [
        f"customer={accepted_bills[0]['cust_id']}"
    ]


def test_samples_are_written_with_all_columns(warehouse, tmp_path):
    sample_rows = read_output_records(
        commands.export_samples(warehouse, tmp_path).path("extract"), "|"
    )
    assert list(sample_rows[0]) == warehouse.table("raw_bills").drop("queue").columns
    assert_same_rows(
        [(int(row["id"]),) for row in sample_rows],
        fetch_sql_rows("export_customer_samples", warehouse.root, ["id"]),
    )


def test_line_ending_conversion_is_idempotent(spark, warehouse, landed, tmp_path):
    output = commands.convert_line_endings(spark, landed["log"], tmp_path / "first")
    manifest = output.read("manifest").collect()
    assert_same_rows(
        manifest,
        [
            row
            for row in fetch_sql_rows("convert_line_endings", warehouse.root)
            if row[0] == "log"
        ],
    )
    converted_dir = Path(write_landing_files(tmp_path / "log", {}))
    for entry in manifest:
        content = read_output_bytes(
            output.path(f"files/folder=log/file_name={entry.file_name}")
        )
        assert sha256(content) == entry.sha256
        (converted_dir / entry.file_name).write_bytes(content)
    assert_same_rows(
        commands.convert_line_endings(spark, str(converted_dir), tmp_path / "second")
        .read("manifest")
        .collect(),
        manifest,
    )


def test_line_ending_conversion_preserves_other_bytes(spark, tmp_path):
    input_dir = write_landing_files(
        tmp_path / "in", {"mixed.txt": ["Ñ\r", "a\rb\t", "", "é"]}, "latin-1"
    )
    output = commands.convert_line_endings(spark, input_dir, tmp_path / "out")
    expected = "Ñ\r\na\rb\t\r\n\r\né\r\n".encode("latin-1")
    assert read_output_bytes(output.path("files")) == expected
    assert output.read("manifest").collect() == [
        ("in", "mixed.txt", 4, len(expected), sha256(expected))
    ]


def test_converts_workbooks_to_text_and_reports_corrupt_files(
    spark, warehouse, landed, tmp_path
):
    output = commands.convert_workbooks(spark, landed["workbook"], tmp_path / "text")
    valid_rows = (
        output.read("sheets")
        .filter("problem IS NULL")
        .orderBy("file_name", "row_no")
        .collect()
    )
    assert valid_rows and read_output_records(output.path("text"), "|") == [
        {column: row[column] for column in RETURN_RULE_COLUMNS} for row in valid_rows
    ]
    corrupt_files = {
        file.name
        for file in Path(landed["workbook"]).glob("config_*.xlsx")
        if not zipfile.is_zipfile(file)
    }
    drift_output = commands.find_config_drift(
        warehouse, landed["workbook"], tmp_path / "drift"
    )
    for run in (output, drift_output):
        assert (
            {row.file_name for row in run.read("unreadable").collect() if row.reason}
            == corrupt_files
            != set()
        )


def test_loads_latest_readable_workbook_version_regardless_of_arrival_order(
    spark, tmp_path
):
    def build_rules_workbook(*rows):
        xml_rows = (
            "".join(f'<c t="str"><v>{value}</v></c>' for value in row)
            for row in [["header"], *rows]
        )
        return build_workbook("".join(f"<row>{row}</row>" for row in xml_rows))

    def load_batch(batch_name, workbooks):
        landing_dir = Path(write_landing_files(tmp_path / batch_name, {}))
        for name, content in workbooks.items():
            (landing_dir / f"config_{name}.xlsx").write_bytes(content)
        return commands.load_workbooks(warehouse, str(landing_dir), tmp_path / "out")

    # Synthetic customers and rules.
    customers = [
        {"cust_id": cust_id, "cust_name": "KEPT", "return_config": [{"state": "OLD"}]}
        for cust_id in (1, 2, 3)
    ]
    warehouse = create_warehouse(spark, tmp_path / "tables", customers=customers)
    rules_workbook = build_rules_workbook(
        [1, "TEN"], [2, "NOT ITS OWN"], [1, "", "", "", "", "1.5"]
    )
    first_run = load_batch(
        "first",
        {
            "1_v10": rules_workbook,
            "1_v11": b"",
            "2_v1": build_rules_workbook(),
            "03_v1": build_rules_workbook(),
            "4_v1": build_rules_workbook([4, "X"]),
        },
    )
    expected_changes = [(1, "config_1_v10.xlsx", 1, 1), (2, "config_2_v1.xlsx", 0, 1)]
    assert sorted(first_run.read("rule_changes").collect()) == expected_changes
    assert sorted(row.row_no for row in first_run.read("quarantine").collect()) == [
        3,
        4,
    ]
    assert first_run.read("unreadable").collect() == [("config_1_v11.xlsx", "empty", 0)]

    second_run = load_batch(
        "second",
        {"1_v9": build_rules_workbook([1, "NINE"]), "2_v1": build_rules_workbook()},
    )
    assert second_run.read("rule_changes").collect() == [(2, "config_2_v1.xlsx", 0, 0)]
    customers_df = (
        get_customers_table(spark, tmp_path / "out")
        .read()
        .select("cust_id", "cust_name", "return_config.state")
    )
    assert sorted(customers_df.collect()) == [
        (1, "KEPT", ["TEN"]),
        (2, "KEPT", []),
        (3, "KEPT", ["OLD"]),
    ]
