"""Tests for the county study job."""

from __future__ import annotations

import csv

from claimyard import commands
from tests.builders import read_table, create_warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.jobs.reading import read_output_records


def test_county_study_from_csv_reuses_cached_geocodes_and_adds_new_counties(
    spark, warehouse, tmp_path
):
    for name in ("county_votes", "county_mandates"):
        table = read_table(warehouse.root, name)
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [table.column_names, *[row.values() for row in table.to_pylist()]]
            )
    paths = (
        tmp_path / "county_votes.csv",
        tmp_path / "county_mandates.csv",
        tmp_path / "study",
    )
    full_mandates_csv = paths[1].read_bytes()
    for mandates_csv in (
        b"".join(full_mandates_csv.splitlines(keepends=True)[:100]),
        full_mandates_csv,
    ):
        paths[1].write_bytes(mandates_csv)
        commands.study_counties(warehouse, *paths)
    output = commands.study_counties(
        create_warehouse(spark, tmp_path / "without a gazetteer"), *paths
    )

    assert_matches_sql(output.read("lines"), "county_mask_trend", warehouse.root)
    plot_queries = {
        "scatter": "county_party_margins",
        "mask_days_layer": "mask_days_heat_layer",
        "margin_layers": "margin_heat_layers",
    }
    for name, query_name in plot_queries.items():
        assert_same_rows(
            [
                (row["fips"] or None,)
                for row in read_output_records(output.path(name), ",")
            ],
            fetch_sql_rows(query_name, warehouse.root, ["fips"]),
        )
    unresolved = read_output_records(
        tmp_path / "study/geocoded/version=000002/unresolved", ","
    )
    assert len(unresolved) == fetch_sql_rows(
        "geocode_counties", warehouse.root, ["lat"]
    ).count((None,))
