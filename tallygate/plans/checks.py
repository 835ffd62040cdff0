"""Data quality and reconciliation jobs for the sales feed and revenue targets."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators import diagnostics, quality
from tallygate.operators.kpis import attach_targets, cell_totals, compute_cell_kpis
from tallygate.operators.reconciliation import reconcile, find_unreconciled_cells
from tallygate.operators.staging import stage, filter_valid_rows, with_month
from tallygate.operators.targets import (
    audit_targets,
    prefilter_rows_without_targets,
    find_cells_without_targets,
)
from tallygate.plans.support import cast_output_types
from tallygate.sources.stored_table import VersionedTable
from tallygate.sources.tables import Tables
from tallygate.storage import checkpoint, resolve_output_folder


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight data quality checks and return the failure count for each."""
    tables = Tables(spark, data_dir)
    return quality.run_checks(tables.sales, tables.targets)


def quality_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check failures by region for the sales feed, including deliveries."""
    tables = Tables(spark, data_dir)
    return quality.failures_by_region(tables.sales_with_deliveries, tables.targets)


def quality_gate_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery independently, so one failing source need not block the others."""
    return quality.validate_deliveries(Tables(spark, data_dir).deliveries)


def quality_blocking_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an issue log of the sales and delivery rows that fail blocking checks."""
    issues = diagnostics.find_blocking_rows(
        stage(Tables(spark, data_dir).sales_with_deliveries)
    )
    table = VersionedTable(resolve_output_folder(spark, output_dir) / "issue_log")
    return cast_output_types(table.replace(issues).read())


def quality_trend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw data defects by month and source system to track quality over time."""
    return cast_output_types(
        diagnostics.count_defects_by_source(Tables(spark, data_dir).sales)
    )


def check_missing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells with sales but no target, whose revenue inflates aggregate attainment."""
    tables = Tables(spark, data_dir)
    staged = stage(prefilter_rows_without_targets(tables.sales, tables.targets))
    return cast_output_types(find_cells_without_targets(staged, tables.targets))


def check_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets that are duplicated, malformed or have no sales, as a pre-refresh check."""
    tables = Tables(spark, data_dir)
    return audit_targets(tables.targets, with_month(filter_valid_rows(tables.sales)))


def check_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of 7+ days in a department's valid sales, which may indicate missing uploads."""
    return diagnostics.missing_days(filter_valid_rows(Tables(spark, data_dir).sales))


def check_region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown sales regions to target regions within an edit distance of two."""
    tables = Tables(spark, data_dir)
    return cast_output_types(
        diagnostics.find_misspelled_regions(tables.sales, tables.targets)
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery lag in days per source system, to determine when a month can be closed."""
    return diagnostics.lateness_by_source(Tables(spark, data_dir).deliveries)


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw row count with the staged, rejected, duplicate and unclassified counts."""
    return quality.reconcile_row_counts(Tables(spark, data_dir).sales)


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged revenue with KPI table revenue, as a dry run of the reconciliation gate."""
    tables = Tables(spark, data_dir)
    return cast_output_types(
        reconcile(*_build_cells_and_kpis(tables.sales, tables.targets))
    )


def reconcile_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overstated revenue per cell when revisions are appended to the targets."""
    tables = Tables(spark, data_dir)
    targets = tables.targets_with_revisions
    return cast_output_types(
        find_unreconciled_cells(*_build_cells_and_kpis(tables.sales, targets), targets)
    )


def _build_cells_and_kpis(
    raw_sales: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    cells = checkpoint(cell_totals(stage(raw_sales)))
    return cells, compute_cell_kpis(attach_targets(cells, targets))
