"""Bulk loading of .xlsx workbooks: read the cell values of each workbook's first sheet as rows of strings."""

from __future__ import annotations

import contextlib
import functools
import io
import posixpath
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame

from claimyard.partitioning import repartition_if_needed

_ERROR_TYPE = pa.struct({"reason": pa.string(), "byte_count": pa.int64()})
_SHEET_ROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "problem": _ERROR_TYPE,
    }
)
# Exceptions raised by the zip and XML readers on truncated, encrypted or otherwise corrupt files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class _UnreadableWorkbookError(Exception):
    """Raised when a workbook cannot be read. The message is the reason code."""


@contextlib.contextmanager
def _reraise_as_unreadable(reason: str) -> Iterator[None]:
    try:
        yield
    except _CORRUPT_FILE_ERRORS as error:
        raise _UnreadableWorkbookError(reason) from error


def read_first_sheets(workbooks_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (file_name, row_no, *columns, problem) with the leftmost cells of each non-empty row after the header.

    Empty cells are ''. An unreadable file produces no partial data, only a single row whose ``problem`` holds the
    file's byte_count and the reason: 'empty', 'bad_archive', 'no_workbook' or 'bad_sheet'.
    """
    num_columns = len(columns)

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                try:
                    rows = [
                        {"row_no": row_no, "cells": cells}
                        for row_no, cells in _read_first_sheet(
                            content.as_py(), num_columns
                        )
                    ]
                except _UnreadableWorkbookError as error:
                    rows = [
                        {
                            "problem": {
                                "reason": str(error),
                                "byte_count": len(content.as_py() or b""),
                            }
                        }
                    ]
                yield pa.RecordBatch.from_pylist(
                    [{"file_name": file_name.as_py(), **row} for row in rows],
                    _SHEET_ROW_SCHEMA,
                )

    parsed_df = repartition_if_needed(
        workbooks_df.select("file_name", "content")
    ).mapInArrow(
        parse_workbooks,
        "file_name string, row_no int, cells array<string>, problem struct<reason: string, byte_count: bigint>",
    )
    filtered_df = parsed_df.filter(
        "problem IS NOT NULL OR (row_no > 1 AND array_join(cells, '') != '')"
    )
    cell_exprs = [f"cells[{index}] AS `{name}`" for index, name in enumerate(columns)]
    return filtered_df.selectExpr("file_name", "row_no", *cell_exprs, "problem")


def _read_first_sheet(
    content: bytes, num_columns: int
) -> Iterator[tuple[int, list[str]]]:
    """Yield (row number, leftmost cells) for the first sheet in tab order, which may differ from storage order."""
    with _reraise_as_unreadable("bad_archive" if content else "empty"):
        archive = zipfile.ZipFile(io.BytesIO(content))

    def read_xml_part(target: str) -> Element:
        return ElementTree.fromstring(
            archive.read(posixpath.normpath(posixpath.join("/xl", target))[1:])
        )

    with _reraise_as_unreadable("no_workbook"):
        first_sheet = read_xml_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]

    with _reraise_as_unreadable("bad_sheet"):
        relationships = {
            rel.get("Id"): rel.attrib
            for rel in read_xml_part("_rels/workbook.xml.rels")
        }
        sheet_rel_id = [
            value for name, value in first_sheet.items() if name.endswith("}id")
        ][0]

        @functools.cache
        def get_shared_strings() -> list[str]:
            tables = [
                read_xml_part(rel["Target"])
                for rel in relationships.values()
                if rel["Type"].endswith("/sharedStrings")
            ]
            return [_extract_text(item) for table in tables for item in table]

        yield from _iter_rows(
            read_xml_part(relationships[sheet_rel_id]["Target"]),
            num_columns,
            get_shared_strings,
        )


def _iter_rows(
    sheet: Element, num_columns: int, get_shared_strings: Callable[[], Sequence[str]]
) -> Iterator[tuple[int, list[str]]]:
    row_no = 0
    for row in sheet.findall("{*}sheetData/{*}row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        cells = [""] * num_columns
        for cell in row:
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if column_no <= num_columns:
                cells[column_no - 1] = _parse_cell_value(cell, get_shared_strings)
        yield row_no, cells


def _parse_column_number(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no


def _parse_cell_value(
    cell: Element, get_shared_strings: Callable[[], Sequence[str]]
) -> str:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in cell.findall("{*}is"))
    raw_value = cell.findtext("{*}v", "")
    if raw_value and cell_type == "s":
        return get_shared_strings()[int(raw_value)]
    if (
        raw_value
        and cell_type == "n"
        and (number := Decimal(raw_value)) == number.to_integral_value()
    ):
        return str(int(number))
    return raw_value


def _extract_text(item: Element) -> str:
    """Return the text of a string item stored as plain text or rich text runs, ignoring phonetic hints."""
    return "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
