"""Test each named query against its DuckDB SQL, or a brute-force implementation where SQL cannot express it."""

from __future__ import annotations

import bisect
import html
import io
import re
import zipfile
from collections import defaultdict
from pathlib import Path

import pytest

from claimyard.operators.exchange import RETURN_RULE_COLUMNS
from claimyard.plans.snapshot import BILLING_TABLES
from claimyard.queries.sql import load_sql
from tests.awkward_rows import build_edge_case_rows
from tests.builders import read_table, write_warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.named_queries import QUERIES, QUERIES_WITH_SQL


@pytest.fixture(scope="module")
def odd_tables(data_root, warehouse, tmp_path_factory):
    """Append edge-case rows to ``odd``, the medium-sized dataset with nulls and duplicates, if it is available."""
    if not (data_root / "odd").exists():
        return warehouse.root
    return write_warehouse(
        tmp_path_factory.mktemp("odd"),
        data_root / "odd",
        build_edge_case_rows(data_root / "sf0.01"),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_tables, name):
    assert assert_matches_sql(QUERIES[name](spark, odd_tables), name, odd_tables) > 0


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"^- `(\w+)`",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented_queries == list(QUERIES)


def test_queries_without_sql_are_those_tested_below_or_as_jobs():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        "approx_accounts_needing_action",
        "approx_discrepancy_quantiles",
        "convert_workbooks",
        "config_drift",
        "daily_pending_run",
        "list_unreadable_workbooks",
        "load_config_workbooks",
        "snapshot_database_tables",
    }


def test_account_estimates_are_within_tolerance(spark, warehouse):
    groups = defaultdict(list)
    for response in (
        connect(warehouse.root)
        .sql(load_sql("actionable_responses"))
        .to_arrow_table()
        .to_pylist()
    ):
        if None not in (
            response["cust_id"],
            response["pat_acct"],
            response["created_at"],
        ):
            for period in ("all", f"{response['created_at']:%Y-%m}"):
                groups[response["code"], period].append(
                    (response["cust_id"], response["pat_acct"])
                )

    rows = QUERIES["approx_accounts_needing_action"](spark, warehouse.root).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(accounts)) for key, accounts in groups.items()],
    )
    for row in rows:
        assert row.accounts == pytest.approx(
            len(set(groups[row.code, row.period])), rel=0.05, abs=2
        )


def test_discrepancy_quantiles_are_within_rank_error_bound(spark, warehouse):
    statement = f"""SELECT cust_id, list(discrepancy ORDER BY discrepancy)
                    FROM ({load_sql("check_charge_totals")}) JOIN pre_billing USING (pm_sk)
                    WHERE verdict IN ('repairable', 'too_far') GROUP BY cust_id"""
    groups = dict(connect(warehouse.root).sql(statement).fetchall())

    rows = QUERIES["approx_discrepancy_quantiles"](spark, warehouse.root).collect()
    expected = [
        (customer, percent, len(values))
        for customer, values in groups.items()
        for percent in (50, 90, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for customer, percent, size, value in rows:
        ranks = range(
            bisect.bisect_left(groups[customer], value) + 1,
            bisect.bisect_right(groups[customer], value) + 1,
        )
        assert any(abs(rank - size * percent / 100) <= size / 100 + 1 for rank in ranks)


def _read_workbook_rows_with_regex(root):
    """Read workbook rows using regular expressions instead of an XML parser."""
    for name, content in zip(*read_table(root, "workbooks").to_pydict().values()):
        if not re.fullmatch(r"config_.*\.xlsx", name) or not zipfile.is_zipfile(
            io.BytesIO(content)
        ):
            continue
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts = defaultdict(
                str,
                {
                    part.rpartition("/")[2]: archive.read(part).decode()
                    for part in archive.namelist()
                },
            )
        relationship_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
        sheet_file = re.search(
            rf'Id="{relationship_id}"[^>]*/(\w+\.xml)"', parts["workbook.xml.rels"]
        )[1]
        shared_strings = re.findall(r"<t[^>]*>(.*?)</t>", parts["sharedStrings.xml"])
        for row_number, row_xml in re.findall(
            r'<row r="(\d+)">(.*?)</row>', parts[sheet_file]
        ):
            cells = dict.fromkeys("ABCDEFGHI", "")
            for column, attributes, cell_xml in re.findall(
                r'<c r="([A-I])\d+"([^>]*)>(.*?)</c>', row_xml
            ):
                text = re.sub("<.*?>", "", cell_xml)
                cells[column] = html.unescape(
                    shared_strings[int(text)] if 't="s"' in attributes else text
                )
            if int(row_number) > 1 and any(cells.values()):
                yield (name, int(row_number), *cells.values())


def test_converted_workbooks_match_reference_reader(spark, warehouse):
    result_df = QUERIES["convert_workbooks"](spark, warehouse.root)
    assert result_df.dtypes == [
        ("file_name", "string"),
        ("row_no", "int"),
        *[(name, "string") for name in RETURN_RULE_COLUMNS],
    ]
    assert_same_rows(
        result_df.collect(), _read_workbook_rows_with_regex(warehouse.root)
    )


def test_config_drift_is_the_symmetric_difference(spark, warehouse):
    workbook_rules = {row[2:] for row in _read_workbook_rows_with_regex(warehouse.root)}
    table_rules = {
        tuple(
            "" if value is None else str(value)
            for value in (customer["cust_id"], *rule.values())
        )
        for customer in read_table(warehouse.root, "customers").to_pylist()
        for rule in customer["return_config"] or []
    }
    assert workbook_rules & table_rules
    expected = [
        ("workbook" if rule in workbook_rules else "table", *rule)
        for rule in workbook_rules ^ table_rules
    ]
    assert_same_rows(QUERIES["config_drift"](spark, warehouse.root).collect(), expected)


def test_empty_and_non_zip_workbooks_are_reported_as_unreadable(spark, warehouse):
    files = zip(*read_table(warehouse.root, "workbooks").to_pydict().values())
    expected = [
        (name, "bad_archive" if content else "empty", len(content))
        for name, content in files
        if re.fullmatch(r"config_.*\.xlsx", name)
        and not zipfile.is_zipfile(io.BytesIO(content))
    ]
    assert_same_rows(
        QUERIES["list_unreadable_workbooks"](spark, warehouse.root).collect(), expected
    )


def test_loads_valid_rules_from_latest_workbook_per_customer(spark, odd_tables):
    latest_workbooks = {}
    for name, content in zip(*read_table(odd_tables, "workbooks").to_pydict().values()):
        if (
            name_match := re.fullmatch(r"config_(\d+)_v(\d{1,9})\.xlsx", name)
        ) and zipfile.is_zipfile(io.BytesIO(content)):
            latest_workbooks[name_match[1]] = max(
                latest_workbooks.get(name_match[1], ()), (int(name_match[2]), name)
            )
    workbook_rows, expected = list(_read_workbook_rows_with_regex(odd_tables)), set()
    for customer in read_table(odd_tables, "customers").to_pylist():
        cust_id = customer["cust_id"]
        _, source_file = latest_workbooks.get(str(cust_id), (None, None))
        expected |= {
            (cust_id, *rule.values(), None)
            for rule in customer["return_config"] or []
            if not source_file
        }
        for name, _, row_cust_id, *cells in workbook_rows:
            if (name, row_cust_id) == (source_file, str(cust_id)) and all(
                re.fullmatch("[0-9]{0,9}", cell) for cell in cells[4:7]
            ):
                typed_values = [
                    *cells[:4],
                    *(cell and int(cell) for cell in cells[4:7]),
                    cells[7],
                ]
                expected.add(
                    (
                        cust_id,
                        *(None if value == "" else value for value in typed_values),
                        source_file,
                    )
                )
    assert len({row[-1] is None for row in expected}) == 2
    assert_same_rows(
        QUERIES["load_config_workbooks"](spark, odd_tables).collect(), expected
    )


def test_snapshot_manifest_describes_every_column(spark, warehouse):
    expected = [
        (name, position, column, dtype, table.num_rows, table[column].null_count)
        for name, table in (
            (name, read_table(warehouse.root, name)) for name in BILLING_TABLES
        )
        for position, (column, dtype) in enumerate(warehouse.table(name).dtypes, 1)
    ]
    assert_same_rows(
        QUERIES["snapshot_database_tables"](spark, warehouse.root).collect(), expected
    )
