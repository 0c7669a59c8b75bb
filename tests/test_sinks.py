from datetime import date
from types import SimpleNamespace

import pytest

from roadtally import workspace
from roadtally.sinks.folders import Folder
from roadtally.sinks.parquet import AppendOnceTable, write_table
from roadtally.sinks.versioned import VersionedTable, replace_table
from tests.support import failing_call, collect_sorted_rows, table

SCHEMA = "day DATE, key STRING, value BIGINT"
MONDAY = date(2024, 1, 8)
TUESDAY = date(2024, 1, 9)
ROWS = [(MONDAY, "a", 1), (MONDAY, "b", 2), (TUESDAY, "c", 3)]


@pytest.fixture
def stored(spark, folder):
    versioned_table = VersionedTable(spark, folder, SCHEMA, "day")
    versioned_table.replace(table(SCHEMA, ROWS))
    return versioned_table


def add_rows(stored, new):
    return stored.union(new)


def test_missing_table_reads_as_empty_with_declared_schema(spark, folder):
    for table_cls in (VersionedTable, AppendOnceTable):
        df = table_cls(spark, f"{folder}/missing", SCHEMA, "day").read()
        assert df.isEmpty() and df.dtypes == table(SCHEMA).dtypes
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, folder)


def test_upsert_rewrites_only_affected_partitions(spark, folder, stored):
    partition_dirs_before = stored.latest().folders
    assert (
        stored.upsert(table(SCHEMA, [(MONDAY, "b", 20), (MONDAY, "d", 4)]), ["key"])
        == 2
    )

    reopened_table = VersionedTable.open(spark, folder)
    assert collect_sorted_rows(reopened_table.read(), "key", "value") == [
        ("a", 1),
        ("b", 20),
        ("c", 3),
        ("d", 4),
    ]
    assert (
        reopened_table.latest().folders[str(TUESDAY)]
        == partition_dirs_before[str(TUESDAY)]
    )
    assert (
        reopened_table.latest().folders[str(MONDAY)]
        != partition_dirs_before[str(MONDAY)]
    )


def test_reads_have_snapshot_isolation(stored):
    snapshot_df = stored.read()
    assert stored.superseded_folders() == []
    stored.replace(table(SCHEMA, [(MONDAY, "x", 0), (TUESDAY, "y", 0)]))

    assert collect_sorted_rows(snapshot_df) == ROWS
    assert len(stored.superseded_folders()) == 1


def test_failed_commit_leaves_table_unchanged(stored):
    with failing_call(Folder, "publish"), pytest.raises(OSError):
        stored.replace(table(SCHEMA, [(MONDAY, "x", 0)]))
    assert collect_sorted_rows(stored.read()) == ROWS


def test_empty_upsert_creates_no_new_version(stored):
    assert stored.upsert(table(SCHEMA), ["key"]) == 0
    assert stored.latest().version == 1


def test_batch_merge_is_idempotent_per_batch_id(stored):
    batch_df = table(SCHEMA, [(TUESDAY, "d", 4)])
    assert [stored.fold(batch_df, add_rows, batch_id) for batch_id in (0, 0, 1, 0)] == [
        1,
        0,
        1,
        0,
    ]
    assert stored.read().count() == len(ROWS) + 2


def test_commit_fails_on_concurrent_write_conflict(stored):
    def merge_with_concurrent_write(old, new):
        stored.replace(table(SCHEMA, [(MONDAY, "winner", 0)]))
        return add_rows(old, new)

    with pytest.raises(FileExistsError):
        stored.fold(table(SCHEMA, [(MONDAY, "loser", 0)]), merge_with_concurrent_write)
    assert collect_sorted_rows(stored.read(), "key") == [("c",), ("winner",)]


def test_unpartitioned_table_can_be_replaced_with_empty_dataframe(folder):
    assert collect_sorted_rows(replace_table(table(SCHEMA, ROWS), folder)) == ROWS
    assert collect_sorted_rows(replace_table(table(SCHEMA), folder)) == []


def test_partition_is_appended_once_and_readable_as_plain_parquet(spark, folder):
    append_once_table = AppendOnceTable(spark, folder, SCHEMA, "day")
    assert append_once_table.append(table(SCHEMA, ROWS[:1])) == 1
    assert append_once_table.append(table(SCHEMA, ROWS)) == 1
    append_once_table.append_as(table("key STRING, value BIGINT", [("z", 9)]), TUESDAY)

    assert collect_sorted_rows(spark.read.parquet(folder), "day", "key", "value") == [
        ROWS[0],
        ROWS[2],
    ]
    assert Folder(spark, folder).names() == [f"day={MONDAY}", f"day={TUESDAY}"]


def test_write_table_does_not_overwrite_existing_table(folder):
    original_df = write_table(table(SCHEMA, ROWS), f"{folder}/once")
    with pytest.raises(Exception, match="already exists"):
        write_table(table(SCHEMA), f"{folder}/once")
    assert collect_sorted_rows(original_df) == ROWS


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(table(SCHEMA, ROWS)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_temporary_table_cleans_up_only_its_own_files(spark):
    materialized_df = workspace.materialize(table(SCHEMA, ROWS))
    scratch_dir = Folder(spark, workspace.get_shared_root(spark))
    names_before = scratch_dir.names()
    with workspace.temporary_table(materialized_df) as temp_df:
        assert collect_sorted_rows(temp_df) == ROWS
    assert (
        scratch_dir.names() == names_before
        and collect_sorted_rows(materialized_df) == ROWS
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
