"""Tests for scratch directories and incrementally written batch tables."""

import os
from types import SimpleNamespace

import pytest

from postpulse.errors import ConfigurationError
from postpulse.storage.batches import BatchStore, MergeTable, last_write_wins
from postpulse.storage.clustering import build_key_range_filter
from postpulse.storage.location import TemporaryFolder
from postpulse.storage.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import Stopped, stop_before_publishing

SCHEMA = "key bigint, value string"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    entries_before = set(os.listdir(get_shared_folder(spark).path))
    with scratch_scope():
        assert materialize(spark.range(5)).count() == 5
    assert set(os.listdir(get_shared_folder(spark).path)) == entries_before
    assert outer_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))


def test_append_is_atomic_and_idempotent_across_tables(folder, table):
    store = BatchStore(folder, {"a": SCHEMA, "b": SCHEMA})
    discarded_df, committed_df = (
        table(SCHEMA, [(1, value)]) for value in ("lost", "kept")
    )
    with pytest.raises(Stopped), stop_before_publishing("/0"):
        store.append(0, {"a": discarded_df, "b": discarded_df})
    assert store.read("a").isEmpty()

    store.append(0, {"a": committed_df, "b": committed_df})
    store.append(0, {"a": discarded_df, "b": discarded_df})
    assert_rows_equal(store.read("a").union(store.read("b")), [(1, "kept")] * 2)


def test_append_rejects_gap_in_batch_ids(folder, table):
    store = BatchStore(folder, {"a": SCHEMA})
    store.append(0, {"a": table(SCHEMA, [])})
    with pytest.raises(ValueError, match="lacks batch 1"):
        store.append(2, {"a": table(SCHEMA, [])})


def get_input_folders(df):
    return {file.split("/")[-2] for file in df.inputFiles()}


def test_bundling_reduces_folders_read_and_preserves_results(folder, table):
    store = BatchStore(folder, {"a": SCHEMA}, bundled=["a"], bundle_size=2)
    for batch_id in range(7):
        store.append(
            batch_id, {"a": table(SCHEMA, [(batch_id, "x")] * (batch_id // 2))}
        )
        assert_rows_equal(
            store.read("a"),
            [(n, "x") for n in range(batch_id + 1) for _ in range(n // 2)],
        )
    expected = {"batches=000000-000003", "batches=000004-000005", "batch=000006"}
    assert get_input_folders(store.read("a")) == expected
    assert_rows_equal(store.read("a", [2]), [(2, "x")])


def test_read_skips_uncommitted_bundle(folder, table):
    store = BatchStore(folder, {"a": SCHEMA}, bundled=["a"], bundle_size=2)
    batches = [{"a": table(SCHEMA, [(n, "x")])} for n in range(4)]
    store.append(0, batches[0])
    with pytest.raises(Stopped), stop_before_publishing("/_done"):
        store.append(1, batches[1])
    assert get_input_folders(store.read("a")) == {"batch=000000", "batch=000001"}

    for batch_id in (1, 2, 3):
        store.append(batch_id, batches[batch_id])
    assert get_input_folders(store.read("a")) == {"batches=000000-000003"}
    assert_rows_equal(store.read("a"), [(n, "x") for n in range(4)])


def test_compaction_reduces_folders_read_and_preserves_results(folder, table):
    merge_table = MergeTable(folder, SCHEMA, last_write_wins("key"), compact_after=3)
    for batch_id in range(4):
        merge_table.merge(
            batch_id, table(SCHEMA, [(-1, f"v{batch_id}"), (batch_id, "once")])
        )
    assert_rows_equal(
        merge_table.read(), [(-1, "v3"), *[(key, "once") for key in range(4)]]
    )
    assert_rows_equal(merge_table.read(before=1), [(-1, "v0"), (0, "once")])
    assert_rows_equal(
        merge_table.read(keys=table("key bigint", [(2,), (9,)])), [(2, "once")]
    )
    input_folders = {
        tuple(file.split("/")[-3:-1]) for file in merge_table.read().inputFiles()
    }
    assert input_folders == {("snapshots", "batch=000000"), ("changes", "batch=000003")}


@pytest.mark.parametrize("n_keys", [0, 1, 100, 10_000])
def test_key_range_filter_matches_all_input_keys(spark, n_keys):
    keys_df = spark.range(n_keys).selectExpr("xxhash64(id) AS key")
    assert keys_df.filter(build_key_range_filter(keys_df, "key")).count() == n_keys


def test_key_range_filter_excludes_gaps_between_key_clusters(spark):
    keys_df = spark.range(100_000).filter("id % 20000 < 2000").toDF("key")
    assert (
        spark.range(100_000)
        .toDF("key")
        .filter(build_key_range_filter(keys_df, "key"))
        .count()
        == 10_000
    )
