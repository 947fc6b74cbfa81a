"""File and directory utilities for any storage that Spark can read and write."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read files as (file_name, content). Spark's scan skips empty files, so they are added from the file listing."""
    files_df = spark.read.format("binaryFile").load(str(directory))
    file_name = F.substring_index("path", "/", -1)
    scanned_df = files_df.select(file_name.alias("file_name"), "content")
    listing_df = spark.createDataFrame(
        pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
    )
    empty_files_df = listing_df.select(
        percent_decode(file_name).alias("file_name")
    ).join(scanned_df, "file_name", "left_anti")
    return scanned_df.unionByName(empty_files_df.withColumn("content", F.lit(b"")))


def percent_decode(component: Column) -> Column:
    """Decode a percent-encoded URI component, preserving plus signs."""
    return F.url_decode(F.replace(component, F.lit("+"), F.lit("%2B")))


class FileSystem:
    """A minimal wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._hadoop.exists(self._path(path))

    def children(self, path: str, pattern: str = "*") -> list[str]:
        """List the names in a directory that match a glob pattern. A missing directory yields an empty list."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = (
            self._hadoop.listStatus(self._path(path), glob_filter)
            if self.exists(path)
            else []
        )
        return [status.getPath().getName() for status in statuses]

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including the scheme."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._hadoop.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a directory, failing if the target already exists.

        If a concurrent run creates the target first, Hadoop moves the source inside it, so that is checked afterwards.
        """
        renamed = not self.exists(target) and self._hadoop.rename(
            self._path(source), self._path(target)
        )
        if not renamed or self.exists(f"{target}/{source.rpartition('/')[2]}"):
            raise FileExistsError(
                f"could not publish {target}; another run may have published it first"
            )

    @contextlib.contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete it on exit."""
        temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._hadoop.delete(self._path(temp_dir), True)

    def row_groups(self, uri: str) -> int:
        """Return the number of row groups in a Parquet file."""
        path = self._path(getattr(self._jvm, "java.net.URI")(uri))
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return len(reader.readFooter(self._settings, path).getBlocks())
