"""Helpers for reading job inputs and outputs without Spark."""

from __future__ import annotations

import csv
import io
import json
from pathlib import Path

from tests.builders import read_archived_files, read_table


def read_archived_lines_at(warehouse, folder, line_keys):
    """Return the archived lines for the given (file_name, line_no) keys, sorted."""
    lines_by_file = read_archived_files(warehouse.root, folder)
    return sorted(
        lines_by_file[file_name][line_no - 1] for file_name, line_no, *_ in line_keys
    )


def read_output_records(path, delimiter):
    """Read delimited part files, each with a header row, into a list of dicts."""
    part_texts = [
        part_file.read_bytes().decode()
        for part_file in sorted(Path(path).rglob("part-*"))
    ]
    return [
        row
        for text in part_texts
        for row in csv.DictReader(io.StringIO(text, newline=""), delimiter=delimiter)
    ]


def read_rows_by_key(warehouse, table_name):
    """Return a table's rows as a dict keyed by the first column."""
    return {
        next(iter(row.values())): row
        for row in read_table(warehouse.root, table_name).to_pylist()
    }


def get_typed_fields_except(content, excluded_keys):
    """Parse a JSON document and return all fields except ``excluded_keys``, preserving their JSON types."""
    return {
        key: value
        for key, value in json.loads(content).items()
        if key not in excluded_keys
    }


def read_output_rows(path):
    """Read the rows of Parquet part files in the order they are stored."""
    part_files = sorted(Path(path).glob("part-*"))
    return [
        row
        for part_file in part_files
        for row in read_table(path, part_file.name.removesuffix(".parquet")).to_pylist()
    ]
