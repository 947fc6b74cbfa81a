"""Landing directory fixture for the job tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import read_archived_files, write_landing_files, read_table


@pytest.fixture(scope="session")
def landed(warehouse, tmp_path_factory):
    """Write the archived files and workbooks to landing directories and return the paths by folder name."""
    root = tmp_path_factory.mktemp("landed")
    encodings = {"feed": "latin-1", "dump": "utf-8", "log": "utf-8", "form": "utf-8"}
    landing_dirs = {
        name: write_landing_files(
            root / name, read_archived_files(warehouse.root, name), encoding
        )
        for name, encoding in encodings.items()
    }
    landing_dirs["workbook"] = write_landing_files(root / "workbook", {})
    for workbook in read_table(warehouse.root, "workbooks").to_pylist():
        Path(landing_dirs["workbook"], workbook["file_name"]).write_bytes(
            workbook["content"]
        )
    return landing_dirs
