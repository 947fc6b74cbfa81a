"""Read and write individual plain-text files with human-readable names."""

from __future__ import annotations

import itertools
import operator
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimyard.sources.files import FileSystem, percent_decode

_SUFFIX = ".txt"


def write_named_files(lines: DataFrame, path: str) -> None:
    """Write rows of (folder, file_name, line_no, line) to UTF-8 files at ``<path>/<folder>/<file_name>.txt``.

    Spark's writers generate their own file names, so tasks stream the sorted lines through PyArrow file systems.
    Each file is written to a temporary path and renamed once complete, which makes task retries idempotent.
    """
    hadoop_fs = FileSystem(lines.sparkSession, path)
    hadoop_fs.make_folder(path)
    uri = re.sub("^s3a:", "s3:", hadoop_fs.uri(path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (folder, file_name), file_rows in itertools.groupby(
            rows, operator.itemgetter(0, 1)
        ):
            arrow_fs.create_dir(f"{root}/{folder}")
            temp_path = f"{root}/{folder}/_draft-{uuid.uuid4().hex}"
            with arrow_fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as file:
                file.writelines(f"{line}\n".encode() for _, _, line in file_rows)
            arrow_fs.move(
                temp_path, f"{root}/{folder}/{_escape_file_name(file_name)}{_SUFFIX}"
            )
        return iter(())

    sorted_df = lines.repartition("folder", "file_name").sortWithinPartitions(
        "folder", "file_name", "line_no"
    )
    sorted_df.select("folder", "file_name", "line").mapInArrow(
        write_partition, "nothing int"
    ).collect()


def read_named_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_named_files`` as (file_name, folder, text)."""
    files_df = spark.read.format("binaryFile").load(
        path, recursiveFileLookup=True, pathGlobFilter=f"*{_SUFFIX}"
    )
    path_pattern = f"([^/]*)/([^/]*){re.escape(_SUFFIX)}$"
    return files_df.select(
        percent_decode(F.regexp_extract("path", path_pattern, 2)).alias("file_name"),
        F.regexp_extract("path", path_pattern, 1).alias("folder"),
        F.col("content").cast("string").alias("text"),
    )


def _escape_file_name(name: str) -> str:
    """Percent-encode characters that some file systems reject, and a leading '.' or '_' that would hide the file."""
    return re.sub("^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=" "))
