"""Tests for versioned output publishing, keyed table upserts and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from claimyard.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from claimyard.sources.keyed import OUTBOX, KeyedTable, filter_new_notifications
from claimyard.sources.store import Store
from tests.builders import create_df
from tests.comparison import assert_same_rows


def _raise_disk_full(_frame, _path):
    raise OSError("no space left")


def test_publish_is_atomic(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.next() as output:
        output.save("numbers", spark.range(2))
        assert store.versions() == []
    with pytest.raises(OSError, match="no space"), store.next() as output:
        output.add("numbers", spark.range(5))
        output.add("more", spark.range(5), _raise_disk_full)
    assert store.versions() == [0]
    with store.next() as output:
        output.add("numbers", spark.range(3))

    reopened_store = Store(spark, tmp_path)
    assert (
        reopened_store.current().read("numbers").count(),
        reopened_store.appended("numbers").count(),
    ) == (3, 5)


def test_concurrent_runs_cannot_publish_same_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(
        FileExistsError
    ), store.next() as slow_output, store.next() as fast_output:
        slow_output.add("slow", spark.range(1))
        fast_output.add("fast", spark.range(1))
    assert store.current().names() == ["fast"]


def test_reading_empty_store_raises_file_not_found(spark, tmp_path):
    store = Store(spark, tmp_path / "nothing")
    for read in (
        store.current,
        lambda: store.appended("rows"),
        KeyedTable(store, "rows", ["key"]).read,
    ):
        with pytest.raises(FileNotFoundError):
            read()


@pytest.mark.parametrize("buckets", [1, 3])
def test_upserts_and_deletes_match_dict_model_across_compactions(
    spark, tmp_path, buckets
):
    batches = [
        ({"a": [1], "b": [2, 3], None: [4]}, []),
        ({"b": [5], "c": [6]}, ["a"]),
        ({"a": [7, 7], "c": [8]}, ["c", None]),
        ({None: [9]}, ["b"]),
        ({}, ["a", "unknown"]),
    ]
    table, expected = (
        KeyedTable(
            Store(spark, tmp_path), "rows", ["key"], max_change_sets=2, buckets=buckets
        ),
        {},
    )
    for updates, deleted_keys in batches:
        updates_df = create_df(
            spark,
            "key string, value int",
            [(key, value) for key, values in updates.items() for value in values],
        )
        with table.store.next() as output:
            table.upsert(
                output,
                updates_df,
                create_df(spark, "key string", [(key,) for key in deleted_keys]),
            )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | updates
        assert_same_rows(
            table.read().collect(),
            [(key, value) for key, values in expected.items() for value in values],
        )
    snapshot_versions = [Path(path).parent.name for path in table.store.paths("rows")]
    assert (
        snapshot_versions == ["version=000000", "version=000003"]
        if buckets == 1
        else len(snapshot_versions) > 1
    )


def test_small_batch_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    initial_table = KeyedTable(Store(spark, tmp_path), "rows", ["id"], buckets=8)
    with initial_table.store.next() as output:
        initial_table.upsert(output, spark.range(200).selectExpr("id", "0L AS visits"))

    table = KeyedTable(Store(spark, tmp_path), "rows", ["id"], max_change_sets=1)
    for _ in range(3):
        combined_df = table.with_stored(
            create_df(spark, "id bigint, visits bigint", [(7, 1)])
        )
        assert len({Path(file).parent.name for file in combined_df.inputFiles()}) == 1
        with table.store.next() as output:
            table.upsert(
                output, combined_df.groupBy("id").sum("visits").toDF("id", "visits")
            )
        assert len(list(Path(output.folder).glob("*/bucket_of_8=*"))) == 1
    assert len(table.store.paths("rows")) == 2
    assert_same_rows(
        table.read().collect(), [(key, 3 * (key == 7)) for key in range(200)]
    )


def test_empty_bucketed_table_accepts_empty_upserts(spark, tmp_path):
    for _ in range(2):
        table = KeyedTable(Store(spark, tmp_path), "rows", ["id"], buckets=4)
        with table.store.next() as output:
            table.upsert(output, table.with_stored(spark.range(0)))
    assert KeyedTable(Store(spark, tmp_path), "rows", ["id"]).read().collect() == []


def test_change_sets_without_base_snapshot_raise_instead_of_reading_as_empty(
    spark, tmp_path
):
    table = KeyedTable(Store(spark, tmp_path), "rows", ["id"])
    with table.store.next() as output:
        output.add("rows_changes", spark.range(1))
    with pytest.raises(FileNotFoundError, match="full copy"):
        table.including(spark.range(1))


def test_outbox_deduplicates_notifications(spark, tmp_path):
    store = Store(spark, tmp_path)
    for messages in ("aab", "bc", "a"):
        with store.next() as output:
            output.add(
                OUTBOX,
                filter_new_notifications(
                    store, create_df(spark, "message string", messages)
                ),
            )
    assert_same_rows(store.appended(OUTBOX).collect(), "abc")


def test_scratch_scope_deletes_only_tables_materialized_inside_it(spark):
    outside_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        inside_path = Path(
            urlparse(materialize(spark.range(3), "inside").inputFiles()[0]).path
        )
        assert inside_path.exists()
    assert not inside_path.exists() and outside_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock(conf={})
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(mock_spark, "keys")
    mock_spark.conf[CHECKPOINT_DIR_KEY] = "hdfs:///shared/"
    assert new_scratch_path(mock_spark, "keys").startswith("hdfs:///shared/keys-")
