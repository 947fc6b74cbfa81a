"""Customer file exchange: configuration workbooks and text files with Windows line endings."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimyard.operators.joins import symmetric_difference
from claimyard.sources.textfiles import CRLF
from claimyard.sources.workbooks import read_first_sheets

# The fields of a rule for returning accounts to a customer, in workbook column order (A to I).
RETURN_RULE_COLUMNS = (
    "cust_id",
    "state",
    "cust_payer_id",
    "cust_payer_name",
    "cust_financial_class",
    "return_days_edos",
    "return_days_placement",
    "priority_order",
    "return_all_accounts_ind",
)

_LINES_PER_BLOCK = 1_000
_FILES_PER_BATCH = 10_000


def extract_workbook_rules(workbooks: DataFrame) -> DataFrame:
    """The rows of all ``config_*.xlsx`` files; lock files and old copies have other names."""
    file_name = F.col("file_name")
    return read_first_sheets(
        workbooks.filter(file_name.startswith("config_") & file_name.endswith(".xlsx")),
        RETURN_RULE_COLUMNS,
    )


def filter_readable_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows of the workbooks that were read successfully."""
    return sheets.filter("problem IS NULL").drop("problem")


def get_unreadable_files(sheets: DataFrame) -> DataFrame:
    """Return (file_name, reason, byte_count) for the workbooks that could not be read."""
    return sheets.filter("problem IS NOT NULL").select("file_name", "problem.*")


def get_stored_rules(customers: DataFrame) -> DataFrame:
    """Return the customers' stored rules cast to strings, with nulls replaced by ''."""
    return _cast_rules_to_string(customers.select("cust_id", F.inline("return_config")))


def detect_rule_drift(workbook_rules: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the distinct rules that appear only in a 'workbook' or only in the 'table'."""
    return symmetric_difference(
        _cast_rules_to_string(workbook_rules),
        get_stored_rules(customers),
        ("workbook", "table"),
    )


def _cast_rules_to_string(rules: DataFrame) -> DataFrame:
    return rules.selectExpr(
        *[f"ifnull(string({name}), '') AS {name}" for name in RETURN_RULE_COLUMNS]
    )


def build_file_manifest(
    lines: DataFrame, names: Sequence[str], ending: str = CRLF
) -> DataFrame:
    """Compute each file's line count, byte count and SHA-256 when written as UTF-8 with the given line ending.

    Partial SHA-256 digests cannot be merged, so a single task must hash a file's bytes in order. Lines are first encoded
    into blocks in parallel; the task then streams the sorted blocks through the hash, holding one batch at a time.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    block_bytes = F.concat(F.array_join(sorted_lines, ending), F.lit(ending)).cast(
        "binary"
    )
    block_number = F.floor(F.col("line_no") / _LINES_PER_BLOCK).alias("block")
    blocks_df = lines.groupBy(*names, block_number).agg(
        F.count("*").alias("lines"), block_bytes.alias("data")
    )

    def summarize_file(file_key: tuple[str, ...], file_blocks: Iterator[dict]) -> dict:
        digest = hashlib.sha256()
        line_count = 0
        byte_count = 0
        for block in file_blocks:
            digest.update(block["data"])
            line_count += block["lines"]
            byte_count += len(block["data"])
        return dict(
            zip(names, file_key),
            line_count=line_count,
            byte_count=byte_count,
            sha256=digest.hexdigest(),
        )

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = itertools.starmap(
            summarize_file,
            itertools.groupby(rows, lambda row: tuple(row[name] for name in names)),
        )
        while summary_batch := list(itertools.islice(summaries, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(summary_batch)

    schema = ", ".join(
        [
            *[f"{name} string" for name in names],
            "line_count bigint, byte_count bigint, sha256 string",
        ]
    )
    return (
        blocks_df.repartition(*names)
        .sortWithinPartitions(*names, "block")
        .mapInArrow(hash_files, schema)
    )
