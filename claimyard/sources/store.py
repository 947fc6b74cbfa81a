"""Atomic, versioned storage for job outputs.

A run writes its datasets to a hidden staging directory and publishes them with a single rename, so readers never see
partial output. Nothing is overwritten or deleted: each run publishes a new version, which replaces, appends to or
updates earlier ones depending on how it is read. Like streaming checkpoints, this requires a file system with atomic
rename.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimyard.sources.files import FileSystem

Sink = Callable[[DataFrame, str], None]


def write_parquet(frame: DataFrame, path: str) -> None:
    """Write ``frame`` as Parquet. This is the default sink."""
    frame.write.parquet(path)


class AtomicOutput:
    """A directory of named datasets that is published atomically when its ``with`` block exits without an error."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: dict[str, StructType] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._location = self.folder
        self._files = FileSystem(spark, self.folder)
        self._schemas = {} if schemas is None else schemas

    @property
    def published(self) -> bool:
        """Whether this output has been published."""
        return self._files.exists(self.folder)

    def path(self, name: str) -> str:
        """Return the path of a dataset."""
        return f"{self._location}/{name}"

    def names(self) -> list[str]:
        """Return the sorted names of the written datasets."""
        return sorted(self._files.children(self._location))

    def has(self, name: str) -> bool:
        """Return whether a dataset has been written."""
        return self._files.exists(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet dataset from this output."""
        return _read_parquet(self.spark, [self.path(name)], self._schemas.get(name))

    def save(self, name: str, frame: DataFrame) -> DataFrame:
        """Write a dataset synchronously and read it back, so that later steps do not recompute it."""
        self.write(name, frame, write_parquet)
        return self.read(name)

    def add(self, name: str, frame: DataFrame, sink: Sink = write_parquet) -> None:
        """Write a dataset asynchronously. The ``with`` block waits for the write on exit."""
        write_fn = inheritable_thread_target(self.spark)(self.write)
        self._writes.append(self._writers.submit(write_fn, name, frame, sink))

    def write(self, name: str, frame: DataFrame, sink: Sink) -> None:
        """Write a dataset synchronously."""
        if self._location == self.folder:
            raise RuntimeError(
                f"datasets can be added to {self.folder} only within its 'with' block"
            )
        sink(frame, self.path(name))
        self._schemas[name] = frame.schema

    def __enter__(self) -> AtomicOutput:
        parent, separator, _ = self.folder.rpartition("/")
        self._location = f"{parent}{separator}_unpublished-{uuid.uuid4().hex}"
        self._files.make_folder(self._location)
        self._writers = ThreadPoolExecutor()
        self._writes: list[Future[None]] = []
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._writers.shutdown()
        staging_dir, self._location = self._location, self.folder
        if exc_type is None:
            for future in self._writes:
                future.result()
            self._files.rename(staging_dir, self.folder)


class Store:
    """The numbered outputs of one job's runs, as ``<root>/version=000000`` and so on.

    Published outputs never change, so what has been seen of them is remembered, and a stream's cost per batch does
    not grow with the batches behind it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._checkpoint = f"{self.root}/_checkpoint"
        self._files = FileSystem(spark, self.root)
        self._schemas: dict[str, StructType] = {}
        self._versions: list[int] = []
        self._was_written = functools.cache(self._files.exists)

    def versions(self) -> list[int]:
        """Return the published version numbers, oldest first."""
        if not self._versions:
            dir_names = [
                name
                for name in self._files.children(self.root)
                if name.startswith("version=")
            ]
            self._versions = sorted(
                int(name.removeprefix("version=")) for name in dir_names
            )
        while self._versions and self._files.exists(
            self._folder(self._versions[-1] + 1)
        ):
            self._versions.append(self._versions[-1] + 1)
        return list(self._versions)

    def version(self, version: int) -> AtomicOutput:
        """Return the output for a version, whether or not it has been published."""
        return AtomicOutput(self.spark, self._folder(version), self._schemas)

    def next(self) -> AtomicOutput:
        """Return the output for the next run of a batch job.

        Uses optimistic concurrency: this run fails if another publishes first, so it never commits stale reads made
        within its ``with`` block.
        """
        if self._files.exists(self._checkpoint):
            raise FileExistsError(
                f"{self.root} belongs to a stream, which would take this run for its next batch"
            )
        return self.version(max(self.versions(), default=-1) + 1)

    def stream_checkpoint(self) -> str:
        """Return the checkpoint location of the single stream whose micro-batches are this store's versions."""
        if self.versions() and not self._files.exists(self._checkpoint):
            raise FileExistsError(
                f"{self.root} holds other runs, which a new stream would take for its own batches"
            )
        return self._checkpoint

    def current(self) -> AtomicOutput:
        """Return the latest output, for jobs in which each run replaces the previous one."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self.version(versions[-1])

    def paths(self, name: str) -> list[str]:
        """Return the path of every published version of a dataset, oldest first."""
        candidates = (f"{self._folder(version)}/{name}" for version in self.versions())
        return [path for path in candidates if self._was_written(path)]

    def appended(self, name: str) -> DataFrame:
        """Read all versions of an append-only Parquet dataset."""
        paths = self.paths(name)
        if not paths:
            raise FileNotFoundError(f"no {name} has been published in {self.root}")
        return self.read(name, paths)

    def read(
        self, name: str, paths: list[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given published paths of a Parquet dataset into one DataFrame."""
        return _read_parquet(self.spark, paths, schema or self._schemas.get(name))

    def _folder(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"


def _read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType | None
) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(*paths)
