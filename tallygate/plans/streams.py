"""Jobs that backfill a live table by replaying historical data as a stream."""

from pyspark.sql import DataFrame, SparkSession

from tallygate.plans.support import cast_output_types
from tallygate.sources.feeds import ACCESS
from tallygate.sources.tables import Tables
from tallygate.storage import resolve_output_folder
from tallygate.streaming import monitors
from tallygate.streaming.gated_refresh import GatedRefresh
from tallygate.streaming.live_table import LiveTable, replay
from tallygate.streaming.sales import LiveKpis, LiveStaging


def stream_stage_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage deliveries on arrival, deduplicating valid rows and quarantining invalid ones."""
    live_table = LiveStaging(resolve_output_folder(spark, output_dir) / "live_staging")
    return _replay_deliveries(live_table, Tables(spark, data_dir))


def stream_kpi_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly KPIs between refreshes, upserting corrections at the daily grain."""
    tables = Tables(spark, data_dir)
    live_table = LiveKpis(
        resolve_output_folder(spark, output_dir) / "live_kpis", tables.targets
    )
    return _replay_deliveries(live_table, tables)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count daily quality issues per data source and flag any that would block the next refresh."""
    live_table = monitors.QualityMonitor(
        resolve_output_folder(spark, output_dir) / "quality_monitor"
    )
    return _replay_deliveries(live_table, Tables(spark, data_dir))


def stream_grain_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag a (date, region, department) key as soon as a second distinct row arrives for it."""
    live_table = monitors.GrainConflicts(
        resolve_output_folder(spark, output_dir) / "grain_conflicts"
    )
    return _replay_deliveries(live_table, Tables(spark, data_dir))


def stream_silent_regions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report regions with no data for over 72 hours, to tell stale KPIs from poor performance."""
    live_table = monitors.SilentRegions(
        resolve_output_folder(spark, output_dir) / "silent_regions"
    )
    return _replay_deliveries(live_table, Tables(spark, data_dir))


def stream_denied_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count denied requests per user and day, which may indicate probing or a missing grant."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "denied_requests"
    return replay(
        monitors.DeniedRequests(folder, tables.access), tables.requests, "requested_at"
    )


def stream_gated_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attempt a gated refresh after each micro-batch and report which publication is current."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "gated_refresh"
    access_df = tables.access if tables.has(ACCESS.table) else None
    return _replay_deliveries(
        GatedRefresh(folder, tables.sales, tables.targets, access_df), tables
    )


def _replay_deliveries(live_table: LiveTable, tables: Tables) -> DataFrame:
    return cast_output_types(replay(live_table, tables.deliveries, "received_at"))
