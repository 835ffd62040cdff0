"""Jobs that run the gated refresh and return its published output or failure details."""

from contextlib import suppress
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.concurrency import run_concurrently
from tallygate.functions.amounts import metric_totals
from tallygate.operators.joins import lookup
from tallygate.operators.schedule import replay_schedule
from tallygate.plans.support import (
    cast_output_types,
    publications,
    updated_access,
    updated_sales,
    updated_targets,
)
from tallygate.refresh.audit import AUDIT_SCHEMA, verify_publication
from tallygate.refresh.full import draft_publication, refresh, refresh_from_drop
from tallygate.refresh.gates import GateError
from tallygate.refresh.merges import SalesStore
from tallygate.refresh.publication import EXTRACT, LOG_SCHEMA, Publication
from tallygate.refresh.recovery import validate_deliveries_in_order
from tallygate.refresh.scheduled import RefreshStatus, attempt_refresh, run_refresh
from tallygate.schema import SALES_COLUMNS, TARGET_COLUMNS
from tallygate.session import limit_task_input_size
from tallygate.sources.csv_files import read_source_folder, write_source_folder
from tallygate.sources.feeds import Sources
from tallygate.sources.records import from_records
from tallygate.sources.stored_table import VersionedTable
from tallygate.sources.tables import Tables
from tallygate.storage import SharedPath, resolve_output_folder, create_scratch_folder

FIRST_RUN_AFTER_THE_FEED = datetime(2025, 7, 1, 11, tzinfo=UTC)
OFFICIAL_REPORTS = (
    "kpi_extract",
    "headline",
    "monthly_vs_target",
    "region_scorecard",
    "quality_panel",
)


def refresh_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh from CSV sources and return the published extract, or no rows if a gate fails."""
    output = publications(spark, output_dir)
    status = run_refresh(spark, _export_csv_sources(spark, data_dir).path, output.path)
    return cast_output_types(_read_extract(status, output))


def refresh_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh from CSV sources and return the audit log, one row per quality check."""
    output = publications(spark, output_dir)
    status = run_refresh(spark, _export_csv_sources(spark, data_dir).path, output.path)
    checks_df = _read_refresh_log(status, output).select(
        F.inline("quality_checks"),
        "raw_rows",
        "staged_rows",
        "rejected_rows",
        "kpi_rows",
        "reconciliation.staged_revenue",
        "reconciliation.published_revenue",
        F.col("reconciliation.passed").alias("reconciled"),
    )
    return cast_output_types(checks_df)


def refresh_entry_point(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh through the scheduler's entry point and return the final run status."""
    output = publications(spark, output_dir)
    status = run_refresh(spark, _export_csv_sources(spark, data_dir).path, output.path)
    findings = status.findings
    summary = {
        **asdict(findings),
        "outcome": status.outcome,
        "exit_code": status.exit_code,
        "duplicates_removed": findings.duplicate_rows + findings.unclassified_rows,
        "kpi_rows": findings.kpi_rows if status.published else 0,
    }
    schema = (
        "outcome string, exit_code int, raw_rows bigint, staged_rows bigint, "
        "rejected_rows bigint, duplicates_removed bigint, kpi_rows bigint"
    )
    return from_records(spark, [summary], schema)


def refresh_blocked_by_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attempt a refresh with all deliveries appended and return the failed blocking checks."""
    tables = Tables(spark, data_dir)
    sources = tables.sources._replace(sales=tables.sales_with_deliveries)
    status = attempt_refresh(lambda: refresh(sources, publications(spark, output_dir)))
    failures = [asdict(check) for check in status.findings.blocking_failures]
    return from_records(
        spark, failures, "check_name string, severity string, failed_rows bigint"
    )


def refresh_blocked_by_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attempt a refresh with target revisions appended and return the reconciliation totals."""
    tables = Tables(spark, data_dir)
    sources = tables.sources._replace(targets=tables.targets_with_revisions)
    status = attempt_refresh(lambda: refresh(sources, publications(spark, output_dir)))
    totals = status.findings.reconciliation
    summary = {"outcome": status.outcome, **(asdict(totals) if totals else {})}
    schema = (
        "outcome string, staged_revenue decimal(28,2), published_revenue decimal(28,2), "
        "passed boolean"
    )
    return cast_output_types(from_records(spark, [summary], schema))


def refresh_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure just before the refresh log is written, rerun, and return monthly totals.

    The result includes the KPI row count recorded in the log, so callers can verify that the
    extract and the log come from the same completed run.
    """
    output = publications(spark, output_dir)
    source_dir = _export_csv_sources(spark, data_dir)
    with suppress(GateError):
        draft_publication(read_source_folder(source_dir), output)
    status = run_refresh(spark, source_dir.path, output.path)
    logged_kpi_rows = (
        _read_refresh_log(status, output).agg(F.max("kpi_rows")).first()[0]
    )
    monthly_totals_df = (
        _read_extract(status, output)
        .groupBy("month")
        .agg(F.count("*").alias("kpi_rows"), *metric_totals())
        .withColumn("logged_kpi_rows", F.lit(logged_kpi_rows).cast("bigint"))
    )
    return cast_output_types(monthly_totals_df)


def csv_drop_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh from the well-formed files in a CSV drop and return the published extract."""
    output = publications(spark, output_dir)
    status = attempt_refresh(
        lambda: refresh_from_drop(Tables(spark, data_dir).csv_lines, output)
    )
    return cast_output_types(_read_extract(status, output))


def refresh_with_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge deliveries, revisions and access changes, then refresh and return the extract.

    Deliveries and revisions must be merged to be published: appended deliveries fail the quality
    gate, and appended revisions fail reconciliation. Like any full refresh, each run rebuilds
    from the sources, so previously stored state cannot affect the publication.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    merge_dir = create_scratch_folder(spark, "merges")
    merge_fns = (updated_sales, updated_targets, updated_access)
    merge_tasks = [partial(merge_fn, tables, merge_dir) for merge_fn in merge_fns]
    with limit_task_input_size(spark):
        sales_df, targets_df, access_df = run_concurrently(spark, merge_tasks)
    VersionedTable(folder / "records_left_out").replace(
        SalesStore(merge_dir).unusable.read()
    )
    sources = Sources(
        sales_df.select(SALES_COLUMNS), targets_df.select(TARGET_COLUMNS), access_df
    )
    output = publications(spark, folder.path)
    return cast_output_types(
        _read_extract(attempt_refresh(lambda: refresh(sources, output)), output)
    )


def refresh_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine blocking deliveries, publish the rest, and return each validation result."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    validation_df = validate_deliveries_in_order(tables.sales, tables.deliveries)
    failed_df = validation_df.select("delivery_id", "failed_check").dropna()
    quarantined_df, valid_df = (
        lookup(tables.deliveries, failed_df, ["delivery_id"], how)
        for how in ("inner", "left_anti")
    )
    VersionedTable(folder / "withdrawn_records").replace(quarantined_df.distinct())
    sources = tables.sources._replace(
        sales=tables.sales.unionByName(valid_df.select(SALES_COLUMNS))
    )
    attempt_refresh(lambda: refresh(sources, publications(spark, folder.path)))
    return cast_output_types(validation_df)


def report_provenance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refreshed_at: datetime | None = FIRST_RUN_AFTER_THE_FEED,
) -> DataFrame:
    """Refresh from CSV sources and return the provenance metadata of each official report.

    Pass ``refreshed_at=None`` to publish with the current timestamp.
    """
    output = publications(spark, output_dir)
    status = run_refresh(
        spark, _export_csv_sources(spark, data_dir).path, output.path, refreshed_at
    )
    reports = OFFICIAL_REPORTS if status.published else ()
    provenance_records = [
        Publication.current(output).provenance(report) for report in reports
    ]
    schema = """report string, dataset string, owner string, report_rows bigint, first_month string,
        last_month string, refreshed_at string, staged_rows bigint, rejected_rows bigint,
        reconciled boolean"""
    return from_records(spark, provenance_records, schema)


def audit_publication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify every dataset of the current publication against its log and the catalog.

    An existing publication is audited as is. A refresh runs first only if none exists.
    """
    output = publications(spark, output_dir)
    if not Publication.current(output):
        attempt_refresh(lambda: refresh(Tables(spark, data_dir).sources, output))
    current = Publication.current(output)
    return cast_output_types(
        verify_publication(current)
        if current
        else from_records(spark, [], AUDIT_SCHEMA)
    )


def refresh_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each weekday run and return its load statistics and quality gate result."""
    tables = Tables(spark, data_dir)
    return cast_output_types(replay_schedule(tables.sales, tables.deliveries))


def _export_csv_sources(spark: SparkSession, data_dir: str) -> SharedPath:
    """Export the three source tables to a CSV folder for a scheduled refresh to read."""
    sources = Tables(spark, data_dir).sources
    return write_source_folder(
        sources, create_scratch_folder(spark, "sources"), compressed=True
    )


def _read_extract(status: RefreshStatus, output: SharedPath) -> DataFrame:
    if status.published:
        return Publication.current(output).extract()
    return from_records(output.spark, [], EXTRACT.schema)


def _read_refresh_log(status: RefreshStatus, output: SharedPath) -> DataFrame:
    if status.published:
        return Publication.current(output).log()
    return from_records(output.spark, [], LOG_SCHEMA)
