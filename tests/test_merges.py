"""Merge results must be unaffected by batching, ordering, replays and interruptions."""

import pytest

from tallygate.operators.staging import stage
from tallygate.plans import updates, updates_sql
from tallygate.plans.support import cast_output_types
from tallygate.refresh.incremental import KpiStore
from tallygate.refresh.merges import AccessStore, SalesStore, TargetStore
from tallygate.sources.keyed_table import KeyedTable
from tallygate.sources.stored_table import VersionedTable
from tallygate.sources.tables import Tables
from tests.support import to_multiset, make_dataframe, record, run_sql
from tests.worked_example import sources


def split_into_out_of_order_batches(changes, time_column: str) -> list:
    is_newer = f"{time_column} > '2025-01-04'"
    return [changes.filter(is_newer), changes.filter(f"NOT {is_newer}")]


def assert_table_matches_sql(
    table: KeyedTable | VersionedTable, statement: str, data_dir: str
) -> None:
    expected = run_sql(statement, data_dir)
    assert to_multiset(
        cast_output_types(table.read().select(expected.column_names))
    ) == to_multiset(expected)


def fail_first_write(monkeypatch, method: str, folder_name: str) -> None:
    table_cls = KeyedTable if method == "upsert" else VersionedTable
    original = getattr(table_cls, method)

    def fail_once(table, df):
        if table.folder.name == folder_name and table.exists():
            monkeypatch.undo()
            raise OSError("the machine went down")
        return original(table, df)

    monkeypatch.setattr(table_cls, method, fail_once)


def test_sales_merge_handles_out_of_order_and_replayed_batches(spark, odd_data, folder):
    tables = Tables(spark, odd_data)
    store = SalesStore(folder)
    store.load(stage(tables.sales))
    for batch in [
        *split_into_out_of_order_batches(tables.deliveries, "received_at"),
        tables.deliveries,
    ]:
        store.merge(batch)
    assert_table_matches_sql(store.table, updates_sql.MERGE_SALES_DELIVERIES, odd_data)


def test_new_row_keeps_inserted_status_after_correction(folder):
    store = SalesStore(folder)
    store.load(stage(sources().sales))
    for record_id in (1, 2):
        store.merge(
            make_dataframe(
                "sales_deliveries", [record(record_id, "2026-04-02", day="2026-04-01")]
            )
        )
    inserted = store.table.read().filter("month = '2026-04'")
    assert inserted.select("status", "record_id").collect() == [("inserted", 2)]


def test_invalid_records_are_quarantined_without_overwriting_rows(folder):
    invalid_fields = [
        {"revenue": None},
        {"region": None},
        {"profit": 101},
        {"orders": -1},
    ]
    records = [
        record(record_id, "2026-02-01", **fields)
        for record_id, fields in enumerate(invalid_fields)
    ]
    store = SalesStore(folder)
    store.load(stage(sources().sales))
    store.merge(make_dataframe("sales_deliveries", records * 2))
    assert to_multiset(store.table.read().select("status")) == {("kept",): 4}
    assert sorted(store.unusable.read().select("record_id", "reason").collect()) == [
        (0, "missing Revenue"),
        (1, "missing Region"),
        (2, "Profit exceeds Revenue"),
        (3, "negative Orders"),
    ]


def test_target_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_data, folder
):
    tables = Tables(spark, odd_data)
    store = TargetStore(folder)
    store.load(tables.targets)
    for batch in split_into_out_of_order_batches(tables.revisions, "revised_at") * 2:
        store.merge(batch)
    assert_table_matches_sql(store.table, updates_sql.MERGE_TARGET_REVISIONS, odd_data)


def test_access_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_data, folder
):
    tables = Tables(spark, odd_data)
    store = AccessStore(folder)
    store.load(tables.access)
    for batch in (
        split_into_out_of_order_batches(tables.access_changes, "changed_at") * 2
    ):
        store.merge(batch)
    assert_table_matches_sql(store.table, updates_sql.MERGE_ACCESS_CHANGES, odd_data)


def test_incremental_refresh_handles_out_of_order_batches(
    spark, publishable_odd_data, folder
):
    tables = Tables(spark, publishable_odd_data)
    store = KpiStore(folder, tables.targets)
    store.load(stage(tables.sales))
    for batch in split_into_out_of_order_batches(tables.deliveries, "received_at"):
        store.apply(batch)
    assert_table_matches_sql(
        store.table, updates_sql.REFRESH_INCREMENTAL, publishable_odd_data
    )
    assert store.reconcile().passed


def test_incremental_refresh_updates_only_affected_cells_and_partitions(
    folder, tmp_path
):
    raw, targets, _ = sources()
    KpiStore(folder, targets).load(stage(raw))
    store = KpiStore(folder, targets.limit(0))
    store.apply(
        make_dataframe("sales_deliveries", [record(1, "2026-02-01", revenue=300)])
    )
    cells = cast_output_types(
        store.table.read().select("month", "region", "revenue", "revenue_target")
    )
    assert sorted(cells.collect()) == [
        ("2026-01", "East", 0, 0),
        ("2026-01", "West", 400.01, None),
        ("2026-02", "West", 50, None),
    ]
    assert {partition.name for partition in tmp_path.glob("*/v000002/_part=*")} == {
        "_part=2026-01_0"
    }


@pytest.mark.parametrize(
    ("job", "statement", "method", "table"),
    [
        (
            updates.refresh_incremental,
            "REFRESH_INCREMENTAL",
            "upsert",
            "fact_kpi_monthly",
        ),
        (updates.merge_access_changes, "MERGE_ACCESS_CHANGES", "replace", "grants"),
    ],
)
def test_rerun_recovers_from_failure_between_writes(
    spark, odd_data, folder, monkeypatch, job, statement, method, table
):
    fail_first_write(monkeypatch, method, table)
    with pytest.raises(OSError):
        job(spark, odd_data, folder.path)
    expected = run_sql(getattr(updates_sql, statement), odd_data)
    assert to_multiset(job(spark, odd_data, folder.path)) == to_multiset(expected)
