"""Tests for the tax form verification and routing job."""

from __future__ import annotations

from pathlib import Path

from claimyard import commands
from tests.comparison import assert_matches_sql


def test_forms_are_routed_by_status(spark, warehouse, landed, tmp_path):
    output = commands.verify_forms(spark, landed["form"], tmp_path)
    assert_matches_sql(output.read("verdicts"), "verify_tax_forms", warehouse.root)
    results = output.read("verdicts").collect()
    for status in ("verified", "verified_addr"):
        file_names = {form.file_name for form in results if form.status == status}
        written_files = {
            file.name: file.read_bytes()
            for file in Path(output.path("forms"), status).iterdir()
        }
        assert written_files == {
            f"{name}.txt": Path(landed["form"], name).read_bytes()
            for name in file_names
        }
    expected_counts = (
        sum(form.address_ok for form in results),
        sum(bool(form.tax_id) for form in results),
        len(results),
    )
    assert output.read("counts").collect() == [expected_counts]
    assert len(list(Path(landed["form"]).iterdir())) == len(results)
