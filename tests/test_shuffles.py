"""Test that large tables are shuffled at most once and that unaffected rows are never shuffled."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallygate import session
from tallygate.operators import deliveries, diagnostics, joins, quality, targets, trends
from tallygate.operators.kpis import STAGED_VIEW, monthly_kpis
from tallygate.operators.measures import evaluate_every_grain
from tallygate.operators.staging import stage
from tallygate.plans import refreshes
from tallygate.plans.access import rls_entitlement_table
from tallygate.refresh import audit, incremental, merges, recovery
from tallygate.refresh.certified import CertifiedData
from tallygate.refresh.full import refresh
from tallygate.refresh.publication import Publication
from tallygate.schema import CELL
from tallygate.session import TASK_BYTES, limit_task_input_size
from tallygate.sources import keyed_table
from tallygate.sources.csv_files import read_source_folder
from tallygate.sources.feeds import Sources
from tallygate.sources.secured_table import SecuredTable
from tallygate.sources.tables import Tables
from tallygate.streaming import gated_refresh
from tallygate.streaming.live_table import replay
from tests.support import (
    to_multiset,
    column,
    get_executed_plan,
    make_dataframe,
    record,
    make_sale,
    target,
)

REGIONS = [f"Region {i}" for i in range(40)]
SALES = [
    make_sale(date(2026, 1, day), region) for day in range(1, 11) for region in REGIONS
]
TARGETS = [target(region=region) for region in REGIONS]


@pytest.fixture(autouse=True)
def too_large_to_broadcast(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def large_parts(monkeypatch):
    monkeypatch.setattr(keyed_table, "SMALL_BYTES", 1)
    monkeypatch.setattr(keyed_table, "SMALL_FILE_BYTES", 1)


def count_shuffles(df) -> int:
    return len(re.findall(r"- Exchange ", get_executed_plan(df)))


def spy_on_input_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a function to record the row count of its first argument on each call."""
    original_func = getattr(module, func_name)
    row_counts = []

    def spy(df, *args):
        row_counts.append(df.count())
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def test_deduplication_colocates_cell_rows_in_one_partition(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    distinct_df = quality.distinct_rows(make_dataframe("sales_ops", SALES * 2))
    assert len(
        to_multiset(distinct_df.select("region", F.spark_partition_id(), "_copies"))
    ) == len(REGIONS)


def test_skewed_cell_is_split_across_partitions_and_staged_correctly(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = SALES + [make_sale(region=None, revenue=amount) for amount in range(15_000)]
    staged_df = stage(make_dataframe("sales_ops", rows * 2)).drop("month")
    arrow_table = staged_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert to_multiset(arrow_table.drop("task")) == dict.fromkeys(rows, 1)
    assert max(to_multiset(arrow_table.select(["task"])).values()) < len(rows) / 3


@pytest.mark.parametrize(
    ("words", "most_rows"), [(1, 1_000), (joins.FILTER_WORDS, 110)]
)
def test_key_filter_has_no_false_negatives_even_when_saturated(
    monkeypatch, words, most_rows
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [(None,), *((i,) for i in range(999))]
    candidates = joins.filter_possible_matches(
        make_dataframe("key bigint", keys),
        make_dataframe("key int", keys[:100]),
        ["key"],
    )
    candidates = to_multiset(candidates)
    assert (
        all(candidates[key] == 1 for key in keys[:100])
        and candidates.total() <= most_rows
    )


def test_limit_task_input_size_only_lowers_settings_and_restores_them(spark, settings):
    original_conf = {
        "spark.sql.files.maxPartitionBytes": "1GB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    settings(original_conf)
    with limit_task_input_size(spark):
        assert [spark.conf.get(key) for key in original_conf] == [str(TASK_BYTES), "8k"]
    assert {key: spark.conf.get(key) for key in original_conf} == original_conf


def test_upsert_joins_only_candidate_rows(folder, large_parts, monkeypatch):
    schema = "name string, amount int"
    rows = [(str(i), i) for i in range(500)]
    table = keyed_table.KeyedTable(folder, ["name"]).replace(
        make_dataframe(schema, rows + [(None, 1)] * 2)
    )
    joined_row_counts = spy_on_input_row_counts(monkeypatch, keyed_table, "lookup")
    changes = [("0", -1), (None, -2), ("new", -3)]
    assert to_multiset(
        table.upsert(make_dataframe(schema, changes)).read()
    ) == dict.fromkeys(rows[1:] + changes, 1)
    assert joined_row_counts == [3]


def test_batch_profiles_only_affected_cells(folder, large_parts, monkeypatch):
    profiled_row_counts = spy_on_input_row_counts(
        monkeypatch, gated_refresh, "distinct_rows"
    )
    live_table = gated_refresh.GatedRefresh(
        folder,
        make_dataframe("sales_ops", SALES),
        make_dataframe("kpi_targets", TARGETS),
    )
    late_df = make_dataframe(
        "sales_deliveries",
        [record(1, "2026-02-01", day="2026-01-20", region=REGIONS[0])],
    )
    assert column(
        replay(live_table, late_df, "received_at", batches=1), "published_revenue"
    ) == [40_100]
    assert profiled_row_counts == [400, 11]


def test_missing_target_check_stages_only_rows_without_targets():
    targets_df = make_dataframe("kpi_targets", [*TARGETS[1:], target(region=None)])
    raw_df = make_dataframe(
        "sales_ops",
        [*SALES, make_sale(region=None), make_sale(region=f" {REGIONS[0]}")],
    )
    candidates_df = targets.prefilter_rows_without_targets(raw_df, targets_df)
    assert candidates_df.count() == 12
    cells_df = targets.find_cells_without_targets(
        stage(candidates_df), targets_df
    ).select("region", "staged_rows")
    assert to_multiset(cells_df) == {(REGIONS[0], 10): 1, (None, 1): 1}


def test_refresh_stages_from_copy_clustered_by_unit(folder, monkeypatch):
    original_distinct_rows = quality.distinct_rows
    regions = []

    def spy(df):
        regions.extend(column(df, "region"))
        return original_distinct_rows(df)

    monkeypatch.setattr(quality, "distinct_rows", spy)
    sales_df = make_dataframe("sales_ops", SALES).coalesce(1)
    refresh(
        Sources(
            sales_df,
            make_dataframe("kpi_targets", TARGETS),
            make_dataframe("user_region", []),
        ),
        folder,
    )
    assert regions == [region for region in dict.fromkeys(regions) for _ in range(10)]
    assert Publication.current(folder).log_record()["staged_rows"] == len(SALES)


def test_certified_sales_use_broadcast_join_for_user_grants(folder):
    # These users are fictional test data.
    access_df = make_dataframe(
        "user_region", [("lead", REGIONS[0]), ("other", REGIONS[1])]
    )
    refresh(
        Sources(
            make_dataframe("sales_ops", SALES),
            make_dataframe("kpi_targets", TARGETS),
            access_df,
        ),
        folder,
    )
    visible_df = CertifiedData.current(folder, "lead").datasets[STAGED_VIEW]
    assert "BroadcastHashJoin" in get_executed_plan(visible_df)
    assert column(visible_df, "region") == [REGIONS[0]] * 10


def test_incremental_refresh_reaggregates_only_affected_cells(
    folder, large_parts, monkeypatch
):
    store = incremental.KpiStore(folder, make_dataframe("kpi_targets", TARGETS))
    store.load(stage(make_dataframe("sales_ops", SALES)))
    aggregated_row_counts = spy_on_input_row_counts(
        monkeypatch, incremental, "cell_totals"
    )
    store.apply(
        make_dataframe(
            "sales_deliveries", [record(1, "2026-02-01", region=REGIONS[0], revenue=50)]
        )
    )
    assert to_multiset(store.table.read().select("revenue")) == {
        (950,): 1,
        (1_000,): 39,
    }
    assert aggregated_row_counts == [10]


def test_merge_compares_only_stored_rows_for_delivered_days(
    folder, large_parts, monkeypatch
):
    store = merges.SalesStore(folder)
    store.load(
        stage(
            make_dataframe(
                "sales_ops", [*SALES, make_sale(region=REGIONS[0], revenue=70)]
            )
        )
    )
    compared_row_counts = spy_on_input_row_counts(monkeypatch, merges, "latest")
    correction = record(1, "2026-02-01", region=REGIONS[0])
    store.merge(
        make_dataframe(
            "sales_deliveries", [correction, record(2, "2026-03-02", day="2026-03-01")]
        )
    )
    status_counts = to_multiset(store.table.read().select("status"))
    assert status_counts == {("kept",): 399, ("updated",): 1, ("inserted",): 1}
    assert compared_row_counts == [2]


def test_recovery_evaluates_only_delivered_days_and_conflicting_records(monkeypatch):
    grouped_row_counts = spy_on_input_row_counts(monkeypatch, recovery, "_versions")
    conflict_row_counts = spy_on_input_row_counts(monkeypatch, recovery, "_overruled")
    records = [
        record(1, "2026-02-01", 1, region=REGIONS[0], revenue=70),
        record(2, "2026-02-01", 1, day="2026-01-21"),
        record(3, "2026-02-02", 2, day="2026-01-22"),
        record(4, "2026-02-02", 2, day="2026-01-23"),
        record(5, "2026-02-03", 3, day="2026-01-23", revenue=70),
    ]
    deliveries_df = make_dataframe("sales_deliveries", records)
    validation_df = recovery.validate_deliveries_in_order(
        make_dataframe("sales_ops", SALES), deliveries_df
    )
    actual = sorted(validation_df.drop("failed_check").collect())
    assert actual == [(1, True, 0, 0), (2, False, 2, 200), (3, True, 0, 0)]
    assert (grouped_row_counts, conflict_row_counts) == ([1, 5], [2])


def test_exported_sources_are_compressed_and_round_trip(spark, odd_data):
    export_dir = refreshes._export_csv_sources(spark, odd_data)
    file_names = (export_dir / "sales_ops.csv").child_names()
    assert {Path(name).suffix for name in file_names if name.startswith("part-")} == {
        ".gz"
    }
    for actual_df, expected_df in zip(
        read_source_folder(export_dir), Tables(spark, odd_data).sources
    ):
        assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("build", [monthly_kpis, trends.daily_pacing])
def test_sales_and_targets_are_shuffled_once_each(build):
    assert (
        count_shuffles(
            build(
                stage(make_dataframe("sales_ops", SALES)),
                make_dataframe("kpi_targets", TARGETS),
            )
        )
        == 2
    )


def test_restatements_keep_daily_rows_only_for_affected_cells(monkeypatch):
    staged_df = stage(make_dataframe("sales_ops", SALES))
    daily_row_counts = []
    original_union = type(staged_df).unionByName

    def spy(old_df, new_df, **kwargs):
        daily_row_counts.append(old_df.dropna(subset="order_date").count())
        return original_union(old_df, new_df, **kwargs)

    monkeypatch.setattr(type(staged_df), "unionByName", spy)
    late_df = make_dataframe(
        "sales_deliveries", [record(1, "2026-02-01", region=REGIONS[0], revenue=50)]
    )
    restatements_df = deliveries.find_restatements(staged_df, late_df).select(
        *CELL, "old_revenue", "new_revenue"
    )
    assert restatements_df.collect() == [("2026-01", REGIONS[0], "Retail", 1_000, 950)]
    assert daily_row_counts == [10]


def test_diagnostics_join_only_candidate_rows_to_conflicts(monkeypatch):
    joined_row_counts = spy_on_input_row_counts(monkeypatch, diagnostics, "lookup")
    invalid_rows = [
        make_sale(region=REGIONS[0], revenue=70),
        make_sale(region=None),
        make_sale(profit=500),
    ]
    issues_df = diagnostics.find_blocking_rows(
        stage(make_dataframe("sales_ops", SALES + invalid_rows))
    )
    assert sorted(column(issues_df, "rows_at_key")) == [1, 1, 2, 2]
    assert joined_row_counts == [4]


@pytest.fixture
def large_feed(spark, monkeypatch):
    """Return 60,000 rows across 6,000 cells and set the target task size to 5,000 rows."""
    monkeypatch.setattr(session, "TASK_ROWS", 5_000)
    daily_sales_df = make_dataframe("sales_ops", SALES[:: len(REGIONS)]).drop("region")
    return (
        spark.range(6_000)
        .selectExpr("string(id) AS region")
        .crossJoin(F.broadcast(daily_sales_df))
    )


def count_rows_per_task(df) -> list[int]:
    arrow_table = df.withColumn("task", F.spark_partition_id()).toArrow()
    return list(to_multiset(arrow_table.select(["task"])).values())


def test_deduplication_bounds_partition_size_for_large_feed(large_feed):
    partition_sizes = count_rows_per_task(
        quality.distinct_rows(large_feed).drop("_padding")
    )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 7_500


@pytest.fixture
def feed_tables(write_tables) -> str:
    # This user is fictional test data.
    access_rows = [("lead", REGIONS[0])]
    return write_tables(
        {"sales_ops": SALES, "kpi_targets": TARGETS, "user_region": access_rows}
    )


def spy_on_shuffle_partitions(monkeypatch, spark, module, func_name: str) -> set[int]:
    """Patch a function to record the shuffle partition count in effect on each call."""
    original_func = getattr(module, func_name)
    partition_counts = set()

    def spy(*args):
        partition_counts.add(session.get_shuffle_partitions(spark))
        return original_func(*args)

    monkeypatch.setattr(module, func_name, spy)
    return partition_counts


@pytest.mark.parametrize(
    "job",
    [
        refreshes.refresh_blocked_by_quality,
        refreshes.refresh_entry_point,
        refreshes.refresh_log,
        refreshes.report_provenance,
        refreshes.refresh_end_to_end,
        refreshes.refresh_blocked_by_reconciliation,
    ],
)
def test_refresh_scales_shuffle_partitions_with_feed_size(
    spark, feed_tables, monkeypatch, job
):
    monkeypatch.setattr(session, "TASK_ROWS", 40)
    original_partitions = session.get_shuffle_partitions(spark)
    partition_counts = spy_on_shuffle_partitions(
        monkeypatch, spark, quality, "check_against_plan"
    )
    job(spark, feed_tables)
    assert (
        partition_counts == {10}
        and session.get_shuffle_partitions(spark) == original_partitions
    )


def test_audit_scales_shuffle_partitions_with_extract_size(
    spark, feed_tables, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 8)
    partition_counts = spy_on_shuffle_partitions(
        monkeypatch, spark, audit, "_audit_dataset"
    )
    assert set(column(refreshes.audit_publication(spark, feed_tables), "passed")) == {
        True
    }
    assert partition_counts == {5}


def test_entitlement_write_limits_task_input_size(spark, feed_tables, monkeypatch):
    original_replace = SecuredTable.replace
    max_partition_sizes = []

    def spy(table, df):
        max_partition_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        original_replace(table, df)

    monkeypatch.setattr(SecuredTable, "replace", spy)
    entitlements_df = rls_entitlement_table(spark, feed_tables).select(
        "user_email", "region", "revenue"
    )
    assert entitlements_df.collect() == [("lead", REGIONS[0], 1_000)]
    assert max_partition_sizes == [str(TASK_BYTES)]


def test_subtotals_reuse_single_cell_aggregation():
    staged_df = stage(make_dataframe("sales_ops", SALES))
    targets_df = make_dataframe("kpi_targets", TARGETS)
    subtotals_df = evaluate_every_grain(staged_df, targets_df)
    assert count_shuffles(subtotals_df) == 2
    assert to_multiset(subtotals_df.groupBy("grain").sum("revenue").drop("grain")) == {
        (40_000,): 8
    }


def test_daily_pacing_bounds_partition_size_for_large_feed(large_feed):
    targets_df = make_dataframe("kpi_targets", [target(region="7")])
    partition_sizes = count_rows_per_task(
        trends.daily_pacing(stage(large_feed), targets_df)
    )
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 7_500


def test_daily_pacing_excludes_month_column_from_sales_shuffle():
    pacing_df = trends.daily_pacing(
        stage(make_dataframe("sales_ops", SALES)),
        make_dataframe("kpi_targets", TARGETS),
    )
    [shuffle_input] = re.findall(
        r"- Exchange .*REPARTITION_BY_COL.*\n(.*)", get_executed_plan(pacing_df)
    )
    assert "order_date" in shuffle_input and "month" not in shuffle_input
    assert to_multiset(pacing_df.select("mtd_revenue")) == {
        (100 * day,): 40 for day in range(1, 11)
    }


def test_refresh_stores_distinct_rows_clustered_by_unit(folder, monkeypatch):
    original_profile = quality.profile_distinct_rows
    regions = []

    def spy(df, *args):
        regions.extend(column(df, "region"))
        return original_profile(df, *args)

    monkeypatch.setattr(quality, "profile_distinct_rows", spy)
    sales_df = make_dataframe("sales_ops", SALES).repartition(4, "order_date")
    refresh(
        Sources(
            sales_df,
            make_dataframe("kpi_targets", TARGETS),
            make_dataframe("user_region", []),
        ),
        folder,
    )
    assert regions == [region for region in dict.fromkeys(regions) for _ in range(10)]
    assert len(regions) == len(SALES)


@pytest.mark.parametrize(
    "job",
    [
        refreshes.refresh_entry_point,
        refreshes.report_provenance,
        refreshes.refresh_log,
        refreshes.refresh_end_to_end,
    ],
)
def test_published_sales_use_zstd_compression(spark, feed_tables, tmp_path, job):
    job(spark, feed_tables, str(tmp_path))
    footers = [
        pq.read_metadata(path) for path in tmp_path.glob(f"**/{STAGED_VIEW}/*.parquet")
    ]
    assert sum(footer.num_rows for footer in footers) == len(SALES)
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def get_sort_input_operators(plan: str) -> list[str]:
    return re.findall(r"Sort \[.*\n[\s:+*()\d-]*(\w+)", plan)


@pytest.mark.parametrize(
    ("job", "csv_reads"),
    [
        (refreshes.report_provenance, 1),
        (refreshes.refresh_log, 1),
        (refreshes.refresh_end_to_end, 2),
    ],
    ids=["report_provenance", "refresh_log", "refresh_end_to_end"],
)
def test_refresh_finds_csv_headers_without_sorting_lines(
    spark, feed_tables, monkeypatch, job, csv_reads
):
    dataframe_cls = type(spark.range(0))
    header_dfs = []
    original_collect = dataframe_cls.collect

    def spy(df):
        header_dfs.extend([df] if "header" in df.columns else [])
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy)
    assert not job(spark, feed_tables).isEmpty()
    monkeypatch.undo()
    sort_inputs = [
        get_sort_input_operators(get_executed_plan(header_df))
        for header_df in header_dfs
    ]
    assert sort_inputs == [["AQEShuffleRead", "HashAggregate"]] * csv_reads
