import os
import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygate.operators.staging import quarantine
from tallygate.plans import streams, streams_sql
from tallygate.plans.support import cast_output_types
from tallygate.refresh.full import refresh
from tallygate.refresh.publication import Publication
from tallygate.refresh.scheduled import attempt_refresh
from tallygate.sources.tables import SCHEMAS, Tables
from tallygate.streaming import monitors
from tallygate.streaming.gated_refresh import GatedRefresh
from tallygate.streaming.live_table import LiveTable, read_inbox, replay
from tallygate.streaming.sales import LiveKpis, LiveStaging
from tests.support import (
    to_multiset,
    make_dataframe,
    record,
    run_sql,
    make_sale,
    target,
)
from tests.worked_example import MANAGER, SALES, TARGETS, sources

LIVE_TABLES = {
    "STREAM_STAGE_SALES": lambda folder, _: LiveStaging(folder),
    "STREAM_KPI_MONTHLY": lambda folder, tables: LiveKpis(folder, tables.targets),
    "STREAM_QUALITY_MONITOR": lambda folder, _: monitors.QualityMonitor(folder),
    "STREAM_GRAIN_CONFLICTS": lambda folder, _: monitors.GrainConflicts(folder),
    "STREAM_SILENT_REGIONS": lambda folder, _: monitors.SilentRegions(folder),
    "STREAM_DENIED_REQUESTS": lambda folder, tables: monitors.DeniedRequests(
        folder, tables.access
    ),
}


def ingest_batch(live_table: LiveTable, batch_df) -> None:
    inbox = live_table.folder / "inbox"
    batch_df.write.mode("append").parquet(inbox.path)
    live_table.catch_up(read_inbox(inbox, batch_df.schema))


def delete_first_checkpoint_commit(folder: Path) -> None:
    """Simulate a crash after the first batch writes its output but before it is committed."""
    for file_name in ("0", ".0.crc"):
        for commit_file in folder.glob(f"checkpoints/*/commits/{file_name}"):
            commit_file.unlink()


@pytest.mark.parametrize("statement", LIVE_TABLES)
def test_results_are_unaffected_by_arrival_order_and_crash_recovery(
    spark, odd_data, folder, tmp_path, statement
):
    tables = Tables(spark, odd_data)
    source_df = tables.requests if "REQUESTS" in statement else tables.deliveries
    batched_df = source_df.withColumn("batch", F.monotonically_increasing_id() % 2)

    ingest_batch(
        LIVE_TABLES[statement](folder, tables),
        batched_df.filter("batch = 0").drop("batch"),
    )
    delete_first_checkpoint_commit(tmp_path)
    restarted_table = LIVE_TABLES[statement](folder, tables)
    ingest_batch(restarted_table, batched_df.filter("batch = 1").drop("batch"))

    expected = run_sql(getattr(streams_sql, statement), odd_data)
    assert expected.num_rows > 0
    assert to_multiset(cast_output_types(restarted_table.read())) == to_multiset(
        expected
    )
    if isinstance(restarted_table, LiveStaging):
        assert to_multiset(restarted_table.quarantined()) == to_multiset(
            quarantine(source_df).distinct()
        )


def test_rerun_completes_interrupted_backfill(spark, odd_data, folder):
    deliveries_df = Tables(spark, odd_data).deliveries
    live_table = monitors.QualityMonitor(folder)
    ingest_batch(live_table, deliveries_df.filter("received_at < '2025-01-05'"))
    counts_df = replay(live_table, deliveries_df, "received_at", batches=2)
    assert to_multiset(counts_df) == to_multiset(
        run_sql(streams_sql.STREAM_QUALITY_MONITOR, odd_data)
    )


def test_late_record_splits_inactivity_gap(folder):
    live_table = monitors.SilentRegions(folder)

    def ingest_and_get_gaps(*days: int) -> list[tuple]:
        ingest_batch(
            live_table,
            make_dataframe(
                "sales_deliveries", [record(day, f"2026-01-{day}") for day in days]
            ),
        )
        gaps_df = live_table.read().select(F.day("silent_from"), F.day("resumed_at"))
        return sorted(gaps_df.collect())

    assert ingest_and_get_gaps(10, 30) == [(10, 30)]
    assert ingest_and_get_gaps(13, 20) == [(13, 20), (20, 30)]


def test_running_stream_restates_cell_after_each_correction(spark, folder):
    live_table = LiveKpis(folder, sources().targets)
    inbox = folder / "inbox"
    original_conf = spark.conf.getAll

    def append_records(*records: tuple) -> None:
        make_dataframe("sales_deliveries", records).write.mode("append").parquet(
            inbox.path
        )

    def wait_for_kpis() -> list[tuple]:
        query.processAllAvailable()
        return live_table.read().select("revenue", "profit").collect()

    append_records(record(1, "2026-01-06"))
    [query] = live_table.start(
        read_inbox(inbox, SCHEMAS["sales_deliveries"]), every="200 milliseconds"
    )
    try:
        assert spark.conf.getAll == original_conf
        assert wait_for_kpis() == [(100, 20)]
        append_records(
            record(2, "2026-01-09", revenue=60, profit=None),
            record(3, "2026-01-08", revenue=1),
        )
        assert wait_for_kpis() == [(60, None)]
    finally:
        query.stop()


def test_last_valid_publication_stays_current_until_invalid_deliveries_are_withdrawn(
    folder,
):
    duplicate_targets = [target("2026-03")]
    live_table = GatedRefresh(folder / "live", *sources(targets=duplicate_targets))
    valid_record = record(
        1, "2026-02-03", delivery_id=1, day="2026-02-02", region="West "
    )
    fanout_record = record(2, "2026-03-02", delivery_id=2, day="2026-03-01")
    conflicting_record = record(3, "2026-03-03", delivery_id=3, revenue=70)
    for batch in (
        [valid_record, valid_record],
        [fanout_record],
        [conflicting_record, valid_record],
    ):
        ingest_batch(live_table, make_dataframe("sales_deliveries", batch))

    attempts_df = live_table.read().select(
        "batch_id", "outcome", "current_publication", "raw_rows"
    )
    assert sorted(attempts_df.collect()) == [
        (0, "published", "v000002", 12),
        (1, "reconciliation_failed", "v000002", 13),
        (2, "quality_failed", "v000002", 14),
    ]

    status = live_table.withdraw(make_dataframe("delivery_id bigint", [(2,), (3,)]))
    full_refresh_findings = refresh(
        sources([make_sale("2026-02-02", "West ")], duplicate_targets), folder / "full"
    )
    assert status.published and status.findings == full_refresh_findings
    assert live_table.publication().folder.name == "v000003"
    assert to_multiset(live_table.publication().extract()) == to_multiset(
        Publication.current(folder / "full").extract()
    )
    assert live_table.publication().kpis_for_user(MANAGER).count() == 2


def test_batch_does_not_read_source_feed_or_unaffected_partitions(
    spark, folder, write_tables
):
    tables = Tables(spark, write_tables({"sales_ops": SALES, "kpi_targets": TARGETS}))
    live_table = GatedRefresh(folder, tables.sales, tables.targets)
    ingest_batch(
        live_table,
        make_dataframe(
            "sales_deliveries", [record(1, "2026-02-03", day="2026-02-02", orders=-1)]
        ),
    )

    feed_path = Path(tables.data_dir, "sales_ops.parquet")
    for file in [feed_path, *Path(folder.path).glob("base/*/_part=2026-01*/*.parquet")]:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    ingest_batch(
        live_table,
        make_dataframe("sales_deliveries", [record(2, "2026-02-04", day="2026-02-03")]),
    )

    log_record = live_table.publication().log_record()
    assert (
        log_record["raw_rows"],
        log_record["staged_rows"],
        log_record["rejected_rows"],
    ) == (13, 5, 4)
    assert live_table.publication().table("quarantine").count() == 4


def test_changed_feed_is_reloaded_on_stream_start(spark, folder, write_tables):
    for record_id, sales in enumerate([SALES, [make_sale(revenue=30)]], start=1):
        tables = Tables(spark, write_tables({"sales_ops": sales}))
        live_table = GatedRefresh(folder, tables.sales, tables.targets)
        new_record = record(record_id, "2026-03-09", day=f"2026-03-0{record_id}")
        ingest_batch(live_table, make_dataframe("sales_deliveries", [new_record]))
    monthly_revenue_df = live_table.publication().extract().select("month", "revenue")
    assert sorted(monthly_revenue_df.collect()) == [("2026-01", 30), ("2026-03", 200)]


def test_last_batch_outcome_matches_full_refresh(spark, small_sample, folder):
    tables = Tables(spark, small_sample)
    feed_df = tables.sales.unionByName(
        tables.deliveries.distinct().select(tables.sales.columns)
    )
    full_refresh_status = attempt_refresh(
        lambda: refresh(tables.sources._replace(sales=feed_df), folder)
    )

    for table_name in ("sales_ops", "sales_deliveries", "kpi_targets"):
        shutil.copy(Path(small_sample, f"{table_name}.parquet"), folder.path)
    *_, last_attempt = attempts = sorted(
        streams.stream_gated_refresh(spark, folder.path).collect()
    )
    batch_sizes = np.diff(
        [tables.sales.count(), *(attempt.raw_rows for attempt in attempts)]
    )
    assert len(batch_sizes) == 3 and batch_sizes.max() < 1.2 * batch_sizes.min()
    assert last_attempt.current_publication is not None
    assert (last_attempt.outcome, last_attempt.cause) == (
        full_refresh_status.outcome,
        full_refresh_status.cause,
    )
    assert (last_attempt.raw_rows, last_attempt.staged_rows) == (
        feed_df.count(),
        full_refresh_status.findings.staged_rows,
    )
