"""Read and write text files as DataFrames of (file_name, line_no, line)."""

from __future__ import annotations

import datetime
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.operators.joins import lacking
from claimyard.operators.ranking import add_row_numbers_from_runs
from claimyard.partitioning import range_partition_and_sort, pinned
from claimyard.sources.files import percent_decode

LATIN_1 = "ISO-8859-1"
LF = "\n"
CRLF = "\r\n"

# Longer files are written by multiple tasks, as part files whose names sort in line order.
LINES_PER_PART = 25_000


def read_lines(
    spark: SparkSession, folder: str, pattern: str = "*", encoding: str | None = None
) -> DataFrame:
    """Read the files in ``folder`` that match ``pattern``, with 1-based line numbers. The default encoding is UTF-8.

    Output from ``write_files`` is read back under its original file names. Part files in any other partition
    directory, such as ``cust_id=7``, are read as a single file named after that directory.
    """
    return with_line_numbers(
        _with_source_metadata(
            spark.read.text(str(folder), pathGlobFilter=pattern), encoding
        )
    )


def read_new_lines(
    spark: SparkSession, folder: str, known: DataFrame, encoding: str | None = None
) -> DataFrame:
    """Like ``read_lines``, but skip files whose ``file_name`` is in ``known`` without opening them.

    Only the paths of files added after the initial load are collected to the driver and passed to the scan.
    """
    if known.isEmpty():
        return read_lines(spark, folder, encoding=encoding)
    listing_df = spark.read.format("binaryFile").load(str(folder))
    new_files_df = lacking(
        listing_df.withColumn("file_name", F.substring_index("path", "/", -1)),
        known,
        ["file_name"],
    )
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path)
        for row in new_files_df.select("path").collect()
    ]
    return with_line_numbers(
        _with_source_metadata(spark.read.text(escaped_paths), encoding)
    )


def read_exact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_lines``, but for copying: preserve raw bytes in any encoding and do not split on a lone CR."""
    lines = _with_source_metadata(spark.read.text(str(folder), lineSep=LF), None)
    raw_bytes = F.col("line").cast("binary")
    without_cr = F.substring(
        raw_bytes, 1, F.length(raw_bytes) - F.col("line").endswith("\r").cast("int")
    )
    return with_line_numbers(lines.withColumn("line", without_cr.cast("string")))


def read_logs(
    spark: SparkSession, folder: str, day: datetime.date | None = None
) -> DataFrame:
    """Read all work logs, or only those for ``day``. Log file names are prefixed with their date."""
    if day is None:
        return read_lines(spark, folder)
    date_prefix = f"{day:%Y%m%d}"
    return read_lines(spark, folder, f"{{{date_prefix},part-}}*").filter(
        F.col("file_name").startswith(date_prefix)
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    encoding: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from ``folder``, each within a single micro-batch. Number a batch with ``with_line_numbers``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files last modified more than a week before the newest one.
    return _with_source_metadata(
        reader.option("maxFileAge", "36500d").text(str(folder)), encoding
    )


def _with_source_metadata(text: DataFrame, encoding: str | None) -> DataFrame:
    line = (
        F.decode(F.col("value").cast("binary"), encoding)
        if encoding
        else F.col("value")
    )
    path = F.col("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    return text.select(
        path.alias("path"), split_start.alias("split"), line.alias("line")
    )


def _extract_file_name(path: Column) -> Column:
    """Extract the logical file name. Partition values are encoded twice: in the directory name, then in the URI."""
    partition_dirs = F.regexp_extract(path, r"((?:/[^/=]+=[^/]*)+)/part-[^/]*\z", 1)
    partition_name = percent_decode(
        percent_decode(F.regexp_replace(partition_dirs, r"\A(?:.*/file_name=|/)", ""))
    )
    return F.when(partition_dirs != "", partition_name).otherwise(
        percent_decode(F.substring_index(path, "/", -1))
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` column to lines read directly from a file scan, unless it already exists.

    Large files are read in parallel splits. Only one offset per split is stored, never the text, so the files must not
    change while a job reads them.
    """
    if "line_no" in lines.columns:
        return lines
    file_key = {"file_name": _extract_file_name(F.col("path"))}
    return add_row_numbers_from_runs(
        lines, ["path", "split"], file_key, "line_no", pinned
    ).select("file_name", "line_no", "line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text, in no particular order."""
    lines.select("line").write.text(path)


def write_json_lines(rows: DataFrame, path: str, folder_by: Sequence[str] = ()) -> None:
    """Write the ``content`` column as JSON Lines, optionally partitioned by the ``folder_by`` columns."""
    rows.select(*folder_by, "content").write.partitionBy(*folder_by).text(path)


def write_files(
    lines: DataFrame,
    path: str,
    names: Sequence[str] = ("file_name",),
    section: Column | None = None,
    ending: str = LF,
) -> None:
    """Write each file to its own partition directory, e.g. ``file_name=a.txt``, sorted by section and line number."""
    part_index = F.floor(F.col("line_no") / LINES_PER_PART)
    sorted_df = range_partition_and_sort(
        lines,
        [*names, part_index] if section is None else [*names, section, part_index],
        then=["line_no"],
    )
    sorted_df.select(*names, "line").write.partitionBy(*names).text(
        path, lineSep=ending
    )


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all text files under ``path`` into a ``line`` column, in no particular order."""
    return spark.read.schema("line string").text(path, recursiveFileLookup=True)
