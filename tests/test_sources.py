"""Tests for readers and writers, mostly round-trip tests."""

from __future__ import annotations

import itertools
from datetime import date, datetime
from unittest import mock

import pytest

from claimyard.plans.snapshot import snapshot_tables
from claimyard.sources import textfiles
from claimyard.sources.database import Database, build_range_predicates
from claimyard.sources.delimited import CSV, PIPE_DELIMITED, PIPE_DELIMITED_CRLF
from claimyard.sources.files import read_files
from claimyard.sources.named_files import read_named_files, write_named_files
from claimyard.sources.textfiles import (
    LATIN_1,
    read_exact_lines,
    read_lines,
    read_logs,
    read_new_lines,
    write_files,
)
from claimyard.sources.warehouse import Warehouse
from claimyard.sources.workbooks import read_first_sheets
from tests.builders import (
    create_df,
    write_landing_files,
    create_file_lines_df,
    build_workbook,
    read_output_bytes,
    read_output_lines,
)
from tests.comparison import assert_same_rows

EDGE_CASE_TEXTS = [
    "".join(text)
    for size in range(4)
    for text in itertools.product('é|,"\\ #\r\n', repeat=size)
] + [None]


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 2_000)
    files = {
        "long a+b%.txt": [f"Ñ {number}" * (number % 4) for number in range(3_000)],
        "short.txt": ["", " x "],
    }
    lines_df = read_lines(
        spark, write_landing_files(tmp_path, files, "latin-1"), encoding=LATIN_1
    )
    assert_same_rows(lines_df.collect(), create_file_lines_df(spark, files).collect())


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, set_conf):
    files = {name: [f"{name}{number}" for number in range(1_000)] for name in "abc"}
    set_conf("spark.sql.files.maxPartitionBytes", 1_500)
    lines_df = read_lines(spark, write_landing_files(tmp_path, files))
    set_conf("spark.sql.files.maxPartitionBytes", 4_000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    two_scan_df = lines_df.filter("line LIKE '%7'").union(
        lines_df.filter("line NOT LIKE '%7'")
    )
    assert_same_rows(
        two_scan_df.collect(), create_file_lines_df(spark, files).collect()
    )


def test_line_numbering_does_not_materialize_line_text(spark, tmp_path):
    offset_files = read_lines(
        spark,
        write_landing_files(tmp_path, {"a.txt": ["x"] * 500, "b.txt": ["y"] * 500}),
    ).inputFiles()
    offsets_df = spark.read.parquet(*offset_files)
    assert offsets_df.count() == 2 and "line" not in offsets_df.columns


def test_read_exact_lines_preserves_invalid_utf8_bytes(spark, tmp_path):
    # Synthetic bytes that are deliberately invalid UTF-8.
    (tmp_path / "mixed.txt").write_bytes(b"\xff\xfe\r\n\xd1\rz\n")
    lines_df = read_exact_lines(spark, tmp_path).selectExpr("line_no", "hex(line)")
    assert sorted(lines_df.collect()) == [(1, "FFFE"), (2, "D10D7A")]


def test_read_new_lines_skips_already_ingested_files(spark, tmp_path):
    input_dir = write_landing_files(
        tmp_path, {"old.txt": ["a"], "new [2] 50%+*.txt": ["b", "c"]}
    )
    lines_df = read_new_lines(
        spark, input_dir, create_df(spark, "file_name string", [("old.txt",)])
    )
    assert_same_rows(
        lines_df.collect(),
        [("new [2] 50%+*.txt", 1, "b"), ("new [2] 50%+*.txt", 2, "c")],
    )


def test_read_logs_filters_files_by_date(spark, tmp_path):
    log_dir = write_landing_files(
        tmp_path,
        {"20240101_1.txt": ["a"], "20240102_1.txt": ["b"], "20240102.txt": ["c"]},
    )
    assert sorted(
        row.line for row in read_logs(spark, log_dir, date(2024, 1, 2)).collect()
    ) == ["b", "c"]


def test_large_file_is_written_as_ordered_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(textfiles, "LINES_PER_PART", 100)
    files = {"long": [str(number) for number in range(1_000)], "short": ["b", "", "a"]}
    write_files(
        create_file_lines_df(spark, files).repartition(5), str(tmp_path / "out")
    )
    assert {
        name: read_output_lines(tmp_path / f"out/file_name={name}") for name in files
    } == files
    assert len(list(tmp_path.glob("out/file_name=long/part-*"))) > 1
    assert len(list(tmp_path.glob("out/file_name=short/part-*"))) == 1


@pytest.mark.parametrize(
    ("dialect", "as_read"),
    [
        (CSV, lambda text: text),
        (PIPE_DELIMITED, lambda text: text or None),
        (
            PIPE_DELIMITED_CRLF,
            lambda text: text.replace("\r\n", "\n") if text else None,
        ),
    ],
)
def test_delimited_text_round_trip(spark, tmp_path, dialect, as_read):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    schema = "first string, id int, moment timestamp_ntz, last string"
    path = str(tmp_path / "out")
    dialect.write(
        create_df(
            spark,
            schema,
            [(text, i, timestamp, text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        ),
        path,
    )
    expected = [
        (as_read(text), i, timestamp, as_read(text))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(dialect.read(spark, path, schema).collect(), expected)


def test_crlf_dialect_normalizes_line_endings(spark, tmp_path):
    PIPE_DELIMITED_CRLF.write(
        create_df(spark, "a string, b string, c string", [("x\r\ny\nz", None, "p|q")]),
        str(tmp_path / "out"),
    )
    assert read_output_bytes(tmp_path) == b'a|b|c\r\n"x\r\ny\r\nz"||"p|q"\r\n'


def test_csv_read_rejects_header_that_does_not_match_schema(spark, tmp_path):
    with pytest.raises(Exception, match="header does not conform"):
        CSV.read(
            spark,
            write_landing_files(tmp_path, {"swapped.csv": ["b,a", "1,2"]}),
            "a int, b int",
        ).collect()


def test_read_first_sheets_parses_cell_types_and_reports_corrupt_files(spark, tmp_path):
    rows_xml = """<row><c t="s"><v>0</v></c></row>
              <row><c><v>1.2E3</v></c><c t="s"><v>1</v></c><c t="inlineStr"><is><t> NA </t></is></c></row>
              <row r="5"><c r="B5" s="1"/><c r="AB5"><v>1</v></c></row>
              <row r="9"><c r="B9"><v>2.5</v></c><c t="str"><f>A1</f><v>007</v></c></row>"""
    shared_strings_xml = "<si><t>id</t></si><si><r><t>É</t></r><r><t>&amp;</t></r><rPh><t>hint</t></rPh></si>"
    # Every file except the first is deliberately corrupt.
    files = {
        "good one.xlsx": build_workbook(rows_xml, shared_strings_xml),
        "no strings.xlsx": build_workbook(rows_xml),
        "cut.xlsx": build_workbook(rows_xml)[:90],
        "50% empty+.xlsx": b"",
        "other archive.xlsx": build_workbook(rows_xml).replace(
            b"xl/workbook.xml", b"xl/document.xml"
        ),
        "torn sheet.xlsx": build_workbook("<row>", shared_strings_xml),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    sheet_rows = read_first_sheets(
        read_files(spark, tmp_path), ["a", "b", "c"]
    ).collect()
    assert_same_rows(
        [row[:-1] for row in sheet_rows if not row.problem],
        [
            ("good one.xlsx", 2, "1200", "É&", " NA "),
            ("good one.xlsx", 9, "", "2.5", "007"),
        ],
    )
    reasons = ["bad_sheet", "bad_archive", "empty", "no_workbook", "bad_sheet"]
    expected_errors = {
        name: (reason, len(files[name]))
        for name, reason in zip(list(files)[1:], reasons)
    }
    assert {
        row.file_name: row.problem for row in sheet_rows if row.problem
    } == expected_errors


def test_rules_lookup_rejects_non_rule_list(small):
    with pytest.raises(KeyError):
        small.lists.rules("diagnosis")


def test_named_files_round_trip_with_special_characters_in_names(spark, tmp_path):
    files = {
        "_a/b: 100%+é.gz": ["x ", "", "\fé"],
        ".hidden": [""],
        "long": [str(number) for number in range(30_000)],
    }
    path = str(tmp_path / "my forms")
    write_named_files(
        create_file_lines_df(spark, files)
        .repartition(4)
        .selectExpr("*", "'ok' AS folder"),
        path,
    )
    expected = [
        (name, "ok", "".join(f"{line}\n" for line in lines))
        for name, lines in files.items()
    ]
    assert_same_rows(read_named_files(spark, path).collect(), expected)


@pytest.mark.parametrize(
    ("column", "low", "high", "conditions"),
    [
        ("cust_id", 1010, 1300, 5),
        ("cust_id", 1001, 1002, 2),
        ("cust_id", None, None, 1),
        ("trans_date", date(2024, 2, 1), date(2024, 6, 1), 5),
        ("created_at", datetime(2024, 2, 1), datetime(2024, 6, 1, 0, 0, 0, 7), 5),
    ],
)
def test_range_predicates_match_each_row_exactly_once(
    warehouse, column, low, high, conditions
):
    predicates = build_range_predicates(column, low, high, 5)
    match_count_expr = " + ".join(f"if({predicate}, 1, 0)" for predicate in predicates)
    assert (
        len(predicates) == conditions
        and warehouse.table("payments").filter(f"{match_count_expr} != 1").isEmpty()
    )


def test_jdbc_read_is_partitioned_by_range_predicates():
    mock_spark = mock.MagicMock()
    mock_spark.read.jdbc.return_value.first.return_value = (0, 10)
    # The JDBC URL and user are placeholders; no connection is opened.
    Database("jdbc:example:billing", {"user": "reader"}, connections=2).table(
        mock_spark, "bills", "id"
    )
    bounds_call, read_call = mock_spark.read.jdbc.call_args_list
    assert bounds_call.args == (
        "jdbc:example:billing",
        "(SELECT min(id) AS low, max(id) AS high FROM bills) answer",
    )
    assert read_call.args == ("jdbc:example:billing", "bills")
    assert read_call.kwargs["predicates"] == ["id IS NULL OR id < 5", "id >= 5"]
    assert read_call.kwargs["properties"]["user"] == "reader"


def test_snapshot_is_readable_as_warehouse(spark, small, tmp_path):
    payments_df = small.table("payments")
    tz_aware_df = payments_df.withColumn(
        "created_at", payments_df["created_at"].cast("timestamp")
    )
    snapshot = Warehouse(
        spark, snapshot_tables(spark, {"payments": tz_aware_df}, tmp_path).folder
    )
    assert_same_rows(snapshot.table("payments").collect(), payments_df.collect())
