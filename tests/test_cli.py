"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from claimyard.cli import build_parser, main
from claimyard.sources.store import Store
from tests.builders import (
    read_archived_files,
    write_landing_files,
    read_output_documents,
    read_output_lines,
)
from tests.comparison import fetch_sql_rows


def test_job_reads_source_dir_and_writes_output_dir(spark, tmp_path, capsys):
    # Synthetic claims.
    valid_claim, pre_loss_claim = (
        f'{{"vx_date_of_loss": "20240102", "LX01_service_date": "2024010{day}"}}'
        for day in (2, 1)
    )
    source = write_landing_files(
        tmp_path / "in", {"claims.json": ["banner", valid_claim, pre_loss_claim]}
    )
    main(["screen-loss-dates", "--source", source, "--output", str(tmp_path / "out")])
    assert read_output_lines(
        Store(spark, tmp_path / "out").current().path("claims")
    ) == [valid_claim]
    assert "|1   |1         |2     |" in capsys.readouterr().out


def test_run_date_filters_staged_bills(spark, small, tmp_path):
    for run_date in ("2024-06-30", "2030-01-01"):
        main(
            [
                "stage-bills",
                "--warehouse",
                small.root,
                "--run-date",
                run_date,
                "--output",
                str(tmp_path),
            ]
        )
    earlier_df, later_df = (
        Store(spark, tmp_path).version(version).read("staging") for version in (0, 1)
    )
    assert (
        "content" in earlier_df.columns
        and not earlier_df.isEmpty()
        and later_df.isEmpty()
    )


def test_stream_can_process_one_file_per_batch(spark, tmp_path, capsys):
    # Synthetic forms.
    source = write_landing_files(
        tmp_path / "in", {"a.txt": ["PO BOX 1"], "b.txt": ["PO BOX 2"]}
    )
    main(
        [
            "stream-forms",
            "--source",
            source,
            "--output",
            str(tmp_path / "out"),
            "--batch-files",
            "1",
        ]
    )
    assert capsys.readouterr().out.startswith("2 batches")
    assert Store(spark, tmp_path / "out").current().read(
        "running_counts"
    ).collect() == [("unverified", 2, 0)]


def test_remit_to_address_and_feed_customer_are_configurable(spark, small, tmp_path):
    # Synthetic address.
    forms_dir = write_landing_files(
        tmp_path / "forms", {"a": ["PO BOX 7", "ELMTOWN, ZZ 99901-0007"]}
    )
    main(
        [
            "verify-forms",
            "--source",
            forms_dir,
            "--output",
            str(tmp_path / "a"),
            "--remit-to",
            "7,ELMTOWN,ZZ,99901,0007",
        ]
    )
    assert Store(spark, tmp_path / "a").current().has("forms/verified_addr/a.txt")

    feeds_dir = write_landing_files(
        tmp_path / "feeds", read_archived_files(small.root, "feed"), "latin-1"
    )
    path_args = [
        "--warehouse",
        small.root,
        "--source",
        feeds_dir,
        "--output",
        str(tmp_path / "b"),
    ]
    main(["ingest-feeds", *path_args, "--feed-customer", "77"])
    documents = read_output_documents(
        Store(spark, tmp_path / "b").current().path("documents")
    )
    assert {document["cust_id"] for document in documents} == {77}


def test_backfill_can_be_filtered_by_key_and_customer(spark, small, tmp_path):
    pending_rows = sorted(
        fetch_sql_rows("records_awaiting_description", small.root, ["pm_sk", "cust_id"])
    )
    after_key = pending_rows[2][0]
    skipped_customer = pending_rows[-1][1]
    scope_args = [
        "--after-key",
        str(after_key),
        "--skip-customers",
        str(skipped_customer),
        "-1",
    ]
    main(
        [
            "backfill-descriptions",
            "--warehouse",
            small.root,
            "--output",
            str(tmp_path),
            *scope_args,
        ]
    )
    processed_keys = sorted(
        row.pm_sk for row in Store(spark, tmp_path).current().read("outcomes").collect()
    )
    assert processed_keys == [
        key for key, customer in pending_rows[3:] if customer != skipped_customer
    ]


def test_error_lists_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["repair-bills", "--output", "out"])
    assert "--warehouse, --run-date" in capsys.readouterr().err
