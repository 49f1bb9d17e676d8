"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tallyframe.storage import scratch
from tallyframe.storage.folders import Folder
from tallyframe.storage.versioned import SNAPSHOT_INTERVAL, KeyedTable, VersionedTable
from tests.compare import assert_rows_equal


def test_failed_write_is_not_visible_to_readers(spark, table, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        target.read()
    target.write(table("x bigint", [1]))
    failing_col = (
        when(col("id") < 3, col("id")).otherwise(raise_error("stop")).alias("x")
    )
    with pytest.raises(PySparkException):
        target.write(spark.range(4).select(failing_col))
    assert_rows_equal(target.read(), [(1,)])
    target.write(table("x bigint", [2]))
    assert_rows_equal(target.read(), [(2,)])
    assert_rows_equal(target.read_all(), [(1,), (2,)])


def test_rewrite_replaces_version_without_deleting_files(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    target = VersionedTable(spark, str(tmp_path))
    target.write(table("x int", [1]), version=0)
    target.write(table("x int", [2]), version=1)
    files_before = set(tmp_path.rglob("*"))
    target.write(table("x int", [3]), version=1)
    assert_rows_equal(target.read_all(), [(1,), (3,)])
    assert_rows_equal(target.read(through=0), [(1,)])
    assert files_before < set(tmp_path.rglob("*"))


def test_upserts_replace_rows_by_key_across_snapshot_boundary(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["k"])
    batches = [
        [("a", 1), (None, 1), ("old", 1)],
        [(None, 2)],
        [("a", 3), ("b", 3)],
        [("b", 4)],
    ]
    expected = {}
    for version, changes in enumerate(batches, start=SNAPSHOT_INTERVAL - 2):
        target.upsert(table("k string, x int", [("abandoned", 0)]), version)
        target.upsert(table("k string, x int", changes), version)
        expected.update(changes)
        assert_rows_equal(target.read(), expected.items())
    assert len({Path(path).parent for path in target.read().inputFiles()}) == 2


def test_finds_latest_version_without_listing_old_versions(
    spark, table, tmp_path, monkeypatch
):
    target = KeyedTable(spark, str(tmp_path), ["k"])
    versions = [3, 250, 9_999, 10_000, 20_112]
    for version in versions:
        target.upsert(table("k int", [version]), version)
    assert [commit.version for commit in target.versions.history(10_050)] == versions[
        -2::-1
    ]

    listed_paths, list_names = set(), Folder.names
    monkeypatch.setattr(
        Folder, "names", lambda f: listed_paths.add(f.path) or list_names(f)
    )
    target.upsert(table("k int", [0]), 20_113)
    assert_rows_equal(target.read(), [(k,) for k in [0, *versions]])
    assert {Path(path).name for path in listed_paths} == {
        tmp_path.name,
        "from-20000",
        "from-20100",
    }


def test_upsert_rejects_older_version(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["k"])
    target.upsert(table("k int", [1]), 5)
    with pytest.raises(ValueError, match="older than the stored version 5"):
        target.upsert(table("k int", [1]), 0)


def test_scratch_folders_are_created_under_configured_root(spark):
    first = scratch.create_scratch_folder(spark, "x")
    second = scratch.create_scratch_folder(spark, "x")
    assert first != second and first.startswith(scratch.get_scratch_root(spark))
    assert (
        scratch.get_scratch_root(make_fake_cluster_session("hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_materialize_with_cleanup_deletes_only_its_own_intermediates(spark):
    existing_df = scratch.materialize(spark.range(3), "earlier")
    intermediates = []

    def build():
        intermediates.append(scratch.materialize(existing_df.filter("id > 0"), "step"))
        return intermediates[0].filter("id < 2")

    assert_rows_equal(scratch.materialize_with_cleanup(spark, build, "result"), [(1,)])
    assert existing_df.count() == 3
    assert not any(
        Path(urlparse(path).path).exists() for path in intermediates[0].inputFiles()
    )


def test_create_temporary_rejects_existing_folder(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary("precious")


def test_cluster_session_requires_configured_scratch_root():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_fake_cluster_session(None))


def test_unconfigured_local_session_falls_back_to_temp_folder():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    root = scratch.get_scratch_root(session)
    assert Path(root).is_dir() and scratch.get_scratch_root(session) == root


def make_fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.SCRATCH_DIR_CONFIG_KEY: checkpoint_dir}
    )
