"""Tests for scratch folders, append and upsert tables, and partitioned output."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tickloom import settings
from tickloom.plans.reuse import run_concurrently
from tickloom.sinks.batch_tables import AppendTable, UpsertTable
from tickloom.sinks.files import overwrite_partitions, write_lines
from tickloom.storage import get_checkpoint_root, create_scratch_folder, scratch_scope


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def mock_cluster_session(**conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_cluster_session())


def test_checkpoint_root_is_read_from_session_config():
    session = mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_root(session).path == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    outer_folder = create_scratch_folder(spark, "outside")
    with scratch_scope():
        (inner_folder,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "inside")
        )
        assert inner_folder.exists()
    assert outer_folder.exists() and not inner_folder.exists()


def test_append_is_idempotent_per_batch_id(spark, folder):
    AppendTable(folder).append(0, pairs(spark, a=1))
    assert AppendTable(folder).append(0, pairs(spark, a=2)).collect() == [("a", 1)]


def test_failed_batch_is_not_visible_to_readers(spark, folder):
    table = AppendTable(folder)
    table.append(0, pairs(spark, a=1))

    def write_and_fail(staging_folder):
        pairs(spark, b=2).write.parquet(staging_folder.path)
        raise OSError("crashed on purpose")

    with pytest.raises(OSError):
        table.publish(1, write_and_fail)
    assert table.read().collect() == [("a", 1)]


def test_compaction_preserves_upserts_and_deletes(spark, folder, configure):
    configure(settings.COMPACT_EVERY, 2)
    UpsertTable(folder, ["key"]).upsert(0, pairs(spark, kept=0, gone=0, moving=0))
    table = UpsertTable(folder, ["key"])
    table.upsert(1, pairs(spark, moving=1), deleted=pairs(spark, gone=0))
    for batch_id in range(2, 8):
        table.upsert(batch_id, pairs(spark, moving=batch_id))
        assert dict(table.read(before=batch_id).collect()) == {
            "kept": 0,
            "moving": batch_id - 1,
        }
    assert dict(table.read().collect()) == {"kept": 0, "moving": 7}
    assert table.read(before=0) is None
    # Compacted batches are deleted, except the one written by an earlier run.
    assert table.changes.batch_ids() == [0, 4, 5, 6, 7]


def test_overwrite_replaces_only_matching_partitions(spark, folder):
    edge_cases = {"../up": 1, "a/b": 2, "a%2Fb": 3, "x" * 500: 4, "": 5}
    overwrite_partitions(
        pairs(spark, plain=0, **edge_cases), folder, ["key"], ["value"]
    )
    result_df = overwrite_partitions(pairs(spark, plain=9), folder, ["key"], ["value"])
    assert sorted(result_df.collect()) == sorted({"plain": 9, **edge_cases}.items())
    assert sum(name.startswith("key_folder=") for name in folder.names()) == 6


def test_write_lines_limits_records_per_file(spark, folder):
    write_lines(
        spark.range(25, numPartitions=1).selectExpr("string(id)"), folder / "text", 10
    )
    assert sum(name.endswith(".txt") for name in (folder / "text").names()) == 3
