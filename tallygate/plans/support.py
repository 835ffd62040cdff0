"""Helpers shared by the jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallygate.operators.grouping import sort_partitions_by_unit
from tallygate.operators.kpis import monthly_kpis
from tallygate.operators.staging import stage
from tallygate.refresh.merges import AccessStore, SalesStore, TargetStore
from tallygate.session import limit_task_input_size
from tallygate.sources.tables import Tables
from tallygate.storage import SharedPath, Workspace, resolve_output_folder


def build_ungated_kpis(tables: Tables) -> DataFrame:
    """Compute monthly KPIs from the raw tables, skipping the quality and reconciliation gates."""
    return monthly_kpis(stage(tables.sales), tables.targets)


def load_staged(tables: Tables, load_fn: Callable[[DataFrame], None]) -> None:
    """Stage and load the sales feed, first sorting partitions by unit to reduce shuffle size."""
    with limit_task_input_size(tables.spark), Workspace(
        tables.spark, "load"
    ) as workspace:
        load_fn(stage(workspace.store(sort_partitions_by_unit(tables.sales))))


def updated_sales(tables: Tables, folder: SharedPath) -> DataFrame:
    """Merge deliveries and return the sales table, initialized from the staged feed if missing."""
    store = SalesStore(folder)
    if not store.table.exists():
        load_staged(tables, store.load)
    store.merge(tables.deliveries)
    return store.table.read()


def updated_targets(tables: Tables, folder: SharedPath) -> DataFrame:
    """Merge revisions and return the targets table, initialized from the source if missing."""
    store = TargetStore(folder)
    if not store.table.exists():
        store.load(tables.targets)
    store.merge(tables.revisions)
    return store.table.read()


def updated_access(tables: Tables, folder: SharedPath) -> DataFrame:
    """Merge access changes and return the grants table, initialized from the source if missing."""
    store = AccessStore(folder)
    if not store.table.exists():
        store.load(tables.access)
    store.merge(tables.access_changes)
    return store.table.read()


def publications(spark: SparkSession, output_dir: str | None) -> SharedPath:
    """Return the publications path shared by jobs that use the same output folder."""
    return resolve_output_folder(spark, output_dir) / "publications"


def cast_output_types(df: DataFrame) -> DataFrame:
    """Cast final results: decimals to ``double``, ``order_count`` to ``bigint`` at any grain."""
    output_types = {
        field.name: "double"
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    if "order_count" in df.columns:
        output_types["order_count"] = "bigint"
    return df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in output_types.items()}
    )
