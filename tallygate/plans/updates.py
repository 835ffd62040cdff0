"""Jobs that merge deliveries, target revisions and access changes into stored tables.

Each job runs an initial load only if its table is missing from the output folder, so rerunning
it on the same folder merges into the existing table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.deliveries import find_restatements
from tallygate.operators.staging import stage
from tallygate.plans.support import (
    load_staged,
    cast_output_types,
    updated_access,
    updated_sales,
    updated_targets,
)
from tallygate.refresh.incremental import KpiStore
from tallygate.schema import SALES_COLUMNS, TARGET_COLUMNS
from tallygate.sources.tables import Tables
from tallygate.storage import resolve_output_folder


def merge_sales_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late and corrected daily records into the sales table, tagging each row's origin."""
    sales_df = updated_sales(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return cast_output_types(sales_df.select(*SALES_COLUMNS, "status", "record_id"))


def merge_target_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revisions into the targets table; appending them would fail reconciliation."""
    targets_df = updated_targets(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return cast_output_types(targets_df.select(*TARGET_COLUMNS, "revision_id"))


def merge_access_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest grant or revocation per user and region to the stored access mapping."""
    return updated_access(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def refresh_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update only the stored KPI rows affected by deliveries, then reconcile the table."""
    tables = Tables(spark, data_dir)
    store = KpiStore(
        resolve_output_folder(spark, output_dir) / "incremental", tables.targets
    )
    if not store.table.exists():
        load_staged(tables, store.load)
    store.apply(tables.deliveries)
    store.reconcile()
    return cast_output_types(store.table.read())


def kpi_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously reported monthly metrics changed by deliveries, for Finance to restate."""
    tables = Tables(spark, data_dir)
    return cast_output_types(find_restatements(stage(tables.sales), tables.deliveries))
