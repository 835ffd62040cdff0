import re
from types import SimpleNamespace

import pytest

from tallygate.sources import keyed_table
from tallygate.sources.keyed_table import KeyedTable
from tallygate.sources.stored_table import VersionedTable
from tallygate.storage import (
    CHECKPOINT_SETTING,
    SharedPath,
    Workspace,
    checkpoint,
    create_scratch_folder,
)
from tests.support import to_multiset, get_executed_plan, make_dataframe

SCHEMA = "month string, name string, amount int"
INITIAL_ROWS = [("01", "a", 1), ("01", "a", 2), ("01", None, 3), ("02", "b", 4)]


def content(table: KeyedTable | VersionedTable) -> list[tuple]:
    return sorted(to_multiset(table.read()).elements(), key=str)


@pytest.fixture
def table(folder) -> KeyedTable:
    return KeyedTable(folder, ["month", "name"], period="month").replace(
        make_dataframe(SCHEMA, INITIAL_ROWS)
    )


def test_upsert_replaces_all_matching_rows_including_null_keys(table):
    table.upsert(make_dataframe(SCHEMA, [("01", "a", 10), ("03", "c", 5)]))
    table.upsert(make_dataframe(SCHEMA, [("01", None, 30), ("03", "c", None)]))
    assert content(table) == [
        ("01", "a", 10),
        ("01", None, 30),
        ("02", "b", 4),
        ("03", "c", None),
    ]


def test_read_after_upsert_needs_no_join_or_shuffle(table, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for amount in range(2):
        table.upsert(
            make_dataframe(SCHEMA, [("01", "a", amount)]), note={"last": amount}
        )
    assert content(table) == [("01", "a", 1), ("01", None, 3), ("02", "b", 4)]
    assert table.note() == {"last": 1}
    assert not re.search("Join|Exchange", get_executed_plan(table.read()))


def test_version_is_superseded_once_all_its_partitions_are_unreferenced(table):
    assert table.upsert(make_dataframe(SCHEMA, [("01", "a", 0)])).superseded() == []
    superseded = table.upsert(make_dataframe(SCHEMA, [("02", "b", 0)])).superseded()
    assert [version.name for version in superseded] == ["v000001"]


def test_large_period_is_bucketed_and_upsert_rewrites_one_bucket(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "PART_BYTES", 12_000)
    rows = [("01", str(i), i) for i in range(5_000)]
    table.replace(make_dataframe(SCHEMA, rows))
    updates_df = make_dataframe(SCHEMA, [("01", "0", -1)])
    assert 0 < table.near(updates_df).count() < len(rows) / 4
    assert to_multiset(table.upsert(updates_df).read()) == dict.fromkeys(
        [("01", "0", -1), *rows[1:]], 1
    )
    assert len(list(max(tmp_path.iterdir()).glob("_part=*"))) == 1


def test_replace_creates_new_table_version(folder):
    table = VersionedTable(folder, partition_by=["month"]).replace(
        make_dataframe(SCHEMA, INITIAL_ROWS)
    )
    snapshot_df = table.read()
    assert (
        content(table.replace(make_dataframe(SCHEMA, []))) == []
        and snapshot_df.count() == 4
    )
    assert [version.name for version in table.superseded()] == ["v000001"]


def test_workspace_is_deleted_on_context_exit(spark):
    with Workspace(spark, "test") as workspace:
        stored_df = workspace.store(make_dataframe(SCHEMA, INITIAL_ROWS))
        data_file = SharedPath(spark, stored_df.inputFiles()[0])
        assert stored_df.count() == 4 and data_file.exists()
    assert not data_file.exists()


def test_reader_keeps_snapshot_when_table_is_replaced(table):
    snapshot_df = table.read()
    table.replace(make_dataframe(SCHEMA, []))
    assert (snapshot_df.count(), content(table)) == (4, [])
    assert table.read().dtypes == snapshot_df.dtypes


def test_uncommitted_version_is_neither_read_nor_reused(table, tmp_path):
    original_rows = content(table)
    make_dataframe(SCHEMA, [("09", "half", 0)]).write.parquet(str(tmp_path / "v000002"))
    assert content(table) == original_rows
    assert content(table.upsert(make_dataframe(SCHEMA, [("03", "c", 5)]))) == [
        *original_rows,
        ("03", "c", 5),
    ]


def test_key_lookup_prunes_unrelated_partitions(table, tmp_path):
    for unrelated_file in (tmp_path / "v000001" / "_part=01_0").glob("*.parquet"):
        unrelated_file.write_bytes(b"made unreadable for the test")
    assert table.near(make_dataframe(SCHEMA, [("02", "b", 0)])).collect() == [
        ("02", "b", 4)
    ]


def test_reading_missing_table_raises_file_not_found(folder):
    for table in (VersionedTable(folder), KeyedTable(folder, ["name"])):
        with pytest.raises(FileNotFoundError):
            table.read()


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    assert checkpoint(spark.range(3)).count() == 3
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_dir = create_scratch_folder(spark, "test")
    second_dir = create_scratch_folder(spark, "test")
    assert (
        first_dir.path.startswith(checkpoint_dir)
        and first_dir.exists()
        and first_dir != second_dir
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session, "test")
