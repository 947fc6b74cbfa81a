"""Merge-on-read tables with upserts by key, and deduplication of notifications against the outbox."""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimyard.operators.joins import having, lacking
from claimyard.operators.ranking import get_latest_per_group
from claimyard.session import materialize
from claimyard.sources.files import FileSystem
from claimyard.sources.store import AtomicOutput, Store

OUTBOX = "outbox"

# Bucket directories are named like 'bucket_of_16=3', so the bucket count can be inferred from a stored table.
_BUCKET_COLUMN_PREFIX = "bucket_of_"


class KeyedTable:
    """A merge-on-read table in a versioned store, upserted by key with null-safe key matching.

    Parquet cannot be updated in place, and rewriting a large table for a few rows is wasteful. Each run therefore
    publishes only a change set, which readers merge with the latest snapshot. Once ``max_change_sets`` have
    accumulated, the next run compacts them into a new snapshot.

    A new table is hash-partitioned by key into ``buckets``, and the count is then fixed. Each bucket has its own
    snapshots and change sets, so a run that affects few keys reads and rewrites only their buckets.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        max_change_sets: int = 16,
        buckets: int = 1,
    ) -> None:
        self.store = store
        self.name = name
        self.keys = keys
        self._changes = f"{name}_changes"
        self._max_change_sets = max_change_sets
        self._buckets_if_new = buckets
        self._files = FileSystem(store.spark, store.root)
        self._folders = functools.cache(self._list_folders)

    def exists(self) -> bool:
        """Return whether any run has written the table."""
        return self._newest_folder() is not None

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        if not self.exists():
            raise FileNotFoundError(
                f"no {self.name} has been published in {self.store.root}"
            )
        return self._read(range(self._bucket_count()))

    def arrivals(self, source_df: DataFrame) -> DataFrame:
        """Return the rows of ``source_df`` whose key is not yet in the table."""
        return (
            lacking(source_df, self._keys_of(self.read()), self.keys, nulls_match=True)
            if self.exists()
            else source_df
        )

    def including(self, source_df: DataFrame) -> DataFrame:
        """Return the union of the current rows and the rows of ``source_df`` with new keys."""
        return (
            self.read().unionByName(self.arrivals(source_df))
            if self.exists()
            else source_df
        )

    def take_in(
        self, output: AtomicOutput, source_df: DataFrame, updates_df: DataFrame
    ) -> None:
        """As part of ``output``, upsert the source rows with new keys and ``updates_df``, which takes precedence."""
        inserts_df = lacking(
            self.arrivals(source_df),
            self._keys_of(updates_df),
            self.keys,
            nulls_match=True,
        )
        self.upsert(output, inserts_df.unionByName(updates_df))

    def with_stored(
        self, df: DataFrame, lookup_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Union ``df`` with the stored rows for its keys, or for ``lookup_keys_df``, to compute their next state."""
        if not self.exists():
            return df
        keys_df = self._keys_of(df if lookup_keys_df is None else lookup_keys_df)
        stored_df = self._read(self._touched(keys_df))
        return df.unionByName(having(stored_df, keys_df, self.keys, nulls_match=True))

    def after(self, df: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Return the table as it would be after ``upsert``, without writing anything."""
        if not self.exists():
            return df
        changed_keys_df = self._keys_of(_build_change_set(df, cleared))
        return lacking(
            self.read(), changed_keys_df, self.keys, nulls_match=True
        ).unionByName(df)

    def upsert(
        self, output: AtomicOutput, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """As part of ``output``, delete all stored rows whose key is in ``df`` or ``cleared`` and insert ``df``."""
        num_buckets = self._bucket_count()
        if not self.exists():
            self._add(output, self.name, df, range(num_buckets))
            return
        changes_df = (
            _build_change_set(df, cleared)
            if num_buckets == 1
            else materialize(_build_change_set(df, cleared), "changes")
        )
        affected_buckets = self._touched(changes_df)
        buckets_to_compact = {
            bucket
            for bucket, paths in self._histories(affected_buckets).items()
            if len(paths) > self._max_change_sets
        }
        needs_compaction = (
            self._bucket().isin(list(buckets_to_compact))
            if num_buckets > 1
            else F.lit(bool(buckets_to_compact))
        )
        if buckets_to_compact:
            snapshot_df = self._overlay(
                self._read(buckets_to_compact), changes_df.filter(needs_compaction)
            )
            self._add(output, self.name, snapshot_df, buckets_to_compact)
        if affected_buckets - buckets_to_compact:
            self._add(
                output,
                self._changes,
                changes_df.filter(~needs_compaction),
                affected_buckets - buckets_to_compact,
            )

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys).distinct()

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self._bucket_count()))

    def _touched(self, df: DataFrame) -> set[int]:
        if self._bucket_count() == 1:
            return {0}
        return {bucket for (bucket,) in df.select(self._bucket()).distinct().collect()}

    def _bucket_count(self) -> int:
        path = self._newest_folder()
        if path is None:
            return self._buckets_if_new
        dir_name = path.rpartition("/")[2]
        return (
            int(dir_name.removeprefix(_BUCKET_COLUMN_PREFIX).partition("=")[0])
            if dir_name.startswith(_BUCKET_COLUMN_PREFIX)
            else 1
        )

    def _newest_folder(self) -> str | None:
        for version in reversed(self.store.versions()):
            for dataset in (self.name, self._changes):
                if bucket_paths := self._folders(version, dataset):
                    return next(iter(bucket_paths.values()))
        return None

    def _list_folders(self, version: int, dataset: str) -> dict[int, str]:
        """Map each bucket of a published dataset to its directory."""
        path = self.store.version(version).path(dataset)
        if not self._files.exists(path):
            return {}
        dir_names = self._files.children(path, f"{_BUCKET_COLUMN_PREFIX}*")
        return {
            int(dir_name.partition("=")[2]): f"{path}/{dir_name}"
            for dir_name in dir_names
        } or {0: path}

    def _histories(self, buckets: Collection[int]) -> dict[int, list[str]]:
        """Map each bucket to the path of its latest snapshot, followed by the paths of its later change sets."""
        histories, change_paths, pending = {}, defaultdict(list), set(buckets)
        for version in reversed(self.store.versions()):
            snapshots, change_sets = self._folders(version, self.name), self._folders(
                version, self._changes
            )
            for bucket in pending & change_sets.keys():
                change_paths[bucket].append(change_sets[bucket])
            histories.update(
                {
                    bucket: [snapshots[bucket], *change_paths[bucket]]
                    for bucket in pending & snapshots.keys()
                }
            )
            if not (pending := pending - snapshots.keys()):
                return histories
        raise FileNotFoundError(
            f"{self.store.root} holds changes to {self.name}, but its last full copy is gone"
        )

    @functools.cached_property
    def _schema(self) -> StructType:
        """The schema of the latest snapshot. Individual buckets may be empty, but at least one contains a file."""
        snapshots = (
            self._folders(version, self.name)
            for version in reversed(self.store.versions())
        )
        return self.store.read(
            self.name, list(next(filter(None, snapshots)).values())
        ).schema

    def _read(self, buckets: Collection[int]) -> DataFrame:
        histories = self._histories(buckets).values()
        snapshot_df = self.store.read(
            self.name, [paths[0] for paths in histories], self._schema
        )
        num_change_sets = max((len(paths) - 1 for paths in histories), default=0)
        if not num_change_sets:
            return snapshot_df
        changes_df = self.store.read(
            self._changes, [path for paths in histories for path in paths[1:]]
        )
        if num_change_sets > 1:
            version = F.substring_index(
                F.substring_index("_metadata.file_path", "/version=", -1), "/", 1
            )
            versioned_df = changes_df.withColumn("_version", version.cast("bigint"))
            changes_df = get_latest_per_group(versioned_df, self.keys, "_version").drop(
                "_version"
            )
        return self._overlay(snapshot_df, changes_df)

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = lacking(
            base_df, self._keys_of(changes_df), self.keys, nulls_match=True
        )
        return unchanged_df.unionByName(
            changes_df.filter("NOT _cleared").drop("_cleared")
        )

    def _add(
        self,
        output: AtomicOutput,
        dataset: str,
        df: DataFrame,
        buckets: Collection[int],
    ) -> None:
        if self._bucket_count() == 1:
            output.add(dataset, df)
            return
        bucket_column = f"{_BUCKET_COLUMN_PREFIX}{self._bucket_count()}"
        bucket_expr = self._bucket()

        def write_buckets(dataset_df: DataFrame, path: str) -> None:
            """Write a directory per bucket, even if empty. An empty dataset gets one file to preserve its schema."""
            dataset_df.withColumn(bucket_column, bucket_expr).hint(
                "rebalance", bucket_column
            ).write.partitionBy(bucket_column).parquet(path)
            missing_dirs = {
                f"{bucket_column}={bucket}" for bucket in buckets
            }.difference(self._files.children(path))
            if len(missing_dirs) == len(buckets):
                dataset_df.limit(0).write.parquet(f"{path}/{missing_dirs.pop()}")
            for dir_name in missing_dirs:
                self._files.make_folder(f"{path}/{dir_name}")

        output.add(dataset, df, write_buckets)


def _build_change_set(df: DataFrame, cleared: DataFrame | None) -> DataFrame:
    changes_df = df.withColumn("_cleared", F.lit(False))
    if cleared is None:
        return changes_df
    return changes_df.unionByName(
        cleared.withColumn("_cleared", F.lit(True)), allowMissingColumns=True
    )


def filter_new_notifications(store: Store, notifications_df: DataFrame) -> DataFrame:
    """Deduplicate notifications and drop those already in the store's outbox."""
    distinct_df = notifications_df.distinct()
    if not store.paths(OUTBOX):
        return distinct_df
    return lacking(
        distinct_df, store.appended(OUTBOX), notifications_df.columns, nulls_match=True
    )
