"""Jobs that produce the dashboard tables and management reports."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators import quality, reports, variance
from tallygate.operators.staging import stage
from tallygate.plans.support import build_ungated_kpis, cast_output_types
from tallygate.schema import CELL
from tallygate.sources.stored_table import VersionedTable
from tallygate.sources.tables import Tables
from tallygate.storage import resolve_output_folder


def dashboard_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three formatted dashboard sections as one consistent table version."""
    table = VersionedTable(
        resolve_output_folder(spark, output_dir) / "dashboard", partition_by=["section"]
    )
    return table.replace(
        reports.dashboard(build_ungated_kpis(Tables(spark, data_dir)))
    ).read()


def report_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide revenue, profit, margin and attainment in one row."""
    return cast_output_types(
        reports.headline(build_ungated_kpis(Tables(spark, data_dir)))
    )


def report_monthly_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the monthly revenue vs. target chart."""
    return cast_output_types(
        reports.monthly_vs_target(build_ungated_kpis(Tables(spark, data_dir)))
    )


def report_region_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the regions by revenue, with their margin and attainment."""
    return cast_output_types(
        reports.region_scorecard(build_ungated_kpis(Tables(spark, data_dir)))
    )


def report_quality_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's data quality panel for the feed with all deliveries appended."""
    tables = Tables(spark, data_dir)
    totals_df = quality.summarize_profile(
        quality.profile_cells(tables.sales_with_deliveries, tables.targets)
    )
    return reports.quality_panel(
        quality.build_check_results(totals_df, keep=["rejected_rows"])
    )


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each KPI row's amounts and ratios once, so all front ends display the same labels."""
    return build_ungated_kpis(Tables(spark, data_dir)).select(*CELL, *reports.labels())


def report_top_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten largest revenue shortfalls and their share of its total shortfall."""
    return cast_output_types(
        variance.find_top_shortfalls(build_ungated_kpis(Tables(spark, data_dir)))
    )


def report_miss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three or more consecutive months below target, which suggest a systematic problem."""
    return cast_output_types(
        variance.find_miss_streaks(build_ungated_kpis(Tables(spark, data_dir)))
    )


def report_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly revenue change per region to openings, closings, volume and order value."""
    return cast_output_types(
        variance.compute_revenue_bridge(stage(Tables(spark, data_dir).sales))
    )


def report_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each department's margin against the same department in other regions."""
    return cast_output_types(
        variance.compute_peer_benchmark(stage(Tables(spark, data_dir).sales))
    )
