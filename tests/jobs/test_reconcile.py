"""Tests for the remittance reconciliation job."""

from __future__ import annotations

from collections import Counter

from claimyard import commands
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.jobs.reading import read_output_rows


def test_single_customer_reconciliation_is_sorted_newest_first(warehouse, tmp_path):
    output = commands.reconcile_remittances(warehouse, tmp_path, customer=1001)
    for dataset_name, query_name in (
        ("report", "reconcile_remittances"),
        ("action_list", "response_action_list"),
    ):
        assert_same_rows(
            output.read(dataset_name).collect(),
            [
                row
                for row in fetch_sql_rows(query_name, warehouse.root)
                if row[0] == 1001
            ],
        )
    response_dates = [
        row["latest_response"] for row in read_output_rows(output.path("report"))
    ]
    assert response_dates and response_dates == sorted(response_dates, reverse=True)


def test_by_insurer_option_changes_only_trans_carrier_column(warehouse, tmp_path):
    report = (
        commands.reconcile_remittances(warehouse, tmp_path, by_insurer=True)
        .read("report")
        .collect()
    )
    expected = fetch_sql_rows("reconcile_remittances", warehouse.root)
    assert_same_rows([row[:-1] for row in report], [row[:-1] for row in expected])
    insurer_counts = Counter(
        fetch_sql_rows(
            "summarize_insurer_payments", warehouse.root, ["cust_id", "pat_acct"]
        )
    )
    assert all(
        row.trans_carrier.count(" -- ") == insurer_counts[row[:2]]
        for row in report
        if row.trans_carrier
    )
