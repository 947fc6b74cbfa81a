"""Test helpers for building small inputs and for reading outputs without Spark."""

from __future__ import annotations

import contextlib
import hashlib
import io
import itertools
import json
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimyard.operators.feeds import FeedSpec
from claimyard.sources.files import FileSystem
from claimyard.sources.warehouse import SCHEMAS, Warehouse


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with a warehouse table's schema. Columns missing from a row are null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    return create_df(
        spark,
        SCHEMAS[table_name],
        [[row.get(column) for column in columns] for row in rows],
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    results_df = create_df(
        spark, f"place int, value {data_type}", enumerate(values)
    ).select("place", function(F.col("value")))
    return [
        result for _, result in sorted(results_df.collect(), key=lambda row: row.place)
    ]


def create_file_lines_df(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Create a (file_name, line_no, line) DataFrame from a mapping of file names to lines."""
    rows = [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_df(spark, "file_name string, line_no bigint, line string", rows)


def read_table(root: Path | str, table_name: str) -> pa.Table:
    return pq.read_table(Path(root, f"{table_name}.parquet"))


def write_warehouse(
    target_dir: Path, base_dir: Path, extra_rows: Mapping[str, list[dict]]
) -> str:
    """Copy the tables in ``base_dir`` to ``target_dir``, appending ``extra_rows``."""
    for table_name in SCHEMAS:
        base_table = read_table(base_dir, table_name)
        extended_table = pa.concat_tables(
            [
                base_table,
                pa.Table.from_pylist(extra_rows.get(table_name, []), base_table.schema),
            ]
        )
        pq.write_table(extended_table, target_dir / f"{table_name}.parquet")
    return str(target_dir)


def create_warehouse(
    spark: SparkSession, target_dir: Path, **tables: list[dict] | pa.Table
) -> Warehouse:
    """Create a warehouse from the given tables, leaving all other tables empty."""
    target_dir.mkdir(exist_ok=True)
    for table_name, schema in SCHEMAS.items():
        rows = tables.get(table_name, [])
        if isinstance(rows, list):
            rows = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(schema))
            )
        pq.write_table(rows, target_dir / f"{table_name}.parquet")
    return Warehouse(spark, str(target_dir))


def create_partial_warehouse(
    warehouse: Warehouse, target_dir: Path, table_name: str
) -> Warehouse:
    """Copy the warehouse, keeping only every other row of one table to simulate a partial load."""
    tables = {name: read_table(warehouse.root, name) for name in SCHEMAS}
    return create_warehouse(
        warehouse.spark, target_dir, **{**tables, table_name: tables[table_name][::2]}
    )


def build_file_lines_rows(
    folder: str, files: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Build ``file_lines`` rows from a mapping of file names to lines."""
    return [
        {"file_name": file_name, "line_no": line_no, "folder": folder, "line": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def build_lookup_list_rows(
    **lists: Mapping[str, str] | Sequence[tuple[str, str]],
) -> list[dict]:
    """Build ``lookup_lists`` rows from named lists of (term, value) pairs."""
    entries = [
        {"list_name": list_name, "term": term, "value": value}
        for list_name, pairs in lists.items()
        for term, value in (pairs.items() if isinstance(pairs, Mapping) else pairs)
    ]
    return [{"entry_id": entry_id, **entry} for entry_id, entry in enumerate(entries)]


def read_archived_files(root: Path | str, folder: str) -> dict[str, list[str]]:
    """Return the ordered lines of each archived text file in a folder, keyed by file name."""
    files: dict[str, list[str]] = {}
    sorted_lines = read_table(root, "file_lines").sort_by(
        [("file_name", "ascending"), ("line_no", "ascending")]
    )
    for row in sorted_lines.to_pylist():
        if row["folder"] == folder:
            files.setdefault(row["file_name"], []).append(row["line"])
    return files


def write_landing_files(
    landing_dir: Path, files: Mapping[str, Sequence[str]], encoding: str = "utf-8"
) -> str:
    """Write text files to a landing directory and return its path."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for file_name, lines in files.items():
        (landing_dir / file_name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode(encoding)
        )
    return str(landing_dir)


def read_output_bytes(path: Path | str) -> bytes:
    """Return the contents of the part files under ``path``, concatenated in name order."""
    return b"".join(
        part_file.read_bytes() for part_file in sorted(Path(path).rglob("part-*"))
    )


def read_output_lines(path: Path | str) -> list[str]:
    return read_output_bytes(path).decode().split("\n")[:-1]


def read_output_documents(path: Path | str) -> list[dict]:
    return [json.loads(line) for line in read_output_lines(path)]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def build_feed_spec(*headers: str) -> FeedSpec:
    """Build a minimal feed spec that accepts the given headers."""
    claim_fields = {
        "patient_account": "PATIENT_ACCOUNT_NUMBER",
        "extra": "EXTRA",
        "never_sent": "NOWHERE",
    }
    digests = [sha256(header.encode()) for header in headers]
    lengths = [str(len(header)) for header in headers]
    return FeedSpec(
        1,
        "OWN",
        claim_fields,
        {"charge": "EXTRA"},
        digests,
        lengths,
        header_marker="PATIENT",
    )


@contextlib.contextmanager
def stopped_at_publishing(after: int = 0, published: bool = False) -> Iterator[None]:
    """Allow ``after`` commits, then fail the job just before the next one, or just after it if ``published``."""
    original_rename = FileSystem.rename
    call_counter = itertools.count()

    def rename_or_fail(fs: FileSystem, source: str, target: str) -> None:
        should_fail = next(call_counter) >= after
        if published or not should_fail:
            original_rename(fs, source, target)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(FileSystem, "rename", rename_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def build_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an .xlsx file with the given rows in its first tab, which is stored after a dummy sheet."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    relationships = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    sheets_xml = '<sheet r:id="b"/><sheet r:id="a"/>'
    dummy_row_xml = '<row r="2"><c><v>0</v></c></row>'
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rel_namespace}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData>{dummy_row_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    if shared_strings_xml:
        relationships["c"] = ("sharedStrings", "sharedStrings.xml")
        parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{shared_strings_xml}</sst>"
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{rel_namespace}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(part_name, part_xml)
    return buffer.getvalue()
