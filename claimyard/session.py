"""Spark session setup and the shared scratch directory for intermediate tables."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimyard.sources.files import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over a sort-merge join when every build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs add no classes to their session, and a per-session class loader slows down all codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs generate more classes than the default codegen cache holds, and reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``spark-submit`` supplies the master if none is given."""
    builder = SparkSession.builder.appName("claimyard").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextlib.contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory configured by ``spark.checkpoint.dir``."""
    return (
        f"{_scratch_scope.get() or _get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the scratch directory as Parquet and read it back.

    The result is computed once, survives executor loss, supports column pruning, and has accurate size statistics
    that Spark uses to decide whether to broadcast it.
    """
    path = new_scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory that is deleted on exit."""
    scratch_root = _get_scratch_root(spark)
    with FileSystem(spark, scratch_root).temporary_folder(scratch_root) as temp_dir:
        token = _scratch_scope.set(temp_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which exists until the process exits."""
    return tempfile.TemporaryDirectory(prefix="claimyard-", ignore_cleanup_errors=True)
