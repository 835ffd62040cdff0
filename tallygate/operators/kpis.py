"""The monthly KPI table: one row per cell (month, region, department) that has sales."""

from collections.abc import Mapping, Sequence
from threading import RLock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.amounts import metric_totals, total
from tallygate.operators.joins import lookup
from tallygate.operators.measures import ATTAINMENT, KPIS, measure_columns
from tallygate.operators.staging import quarantine, stage
from tallygate.schema import CELL, MONEY_TOTAL

# Dataset names exposed to analysts.
STAGED_VIEW = "stg_sales_ops"
REJECTED_VIEW = "stg_rejected"
KPI_DATASET = "fact_kpi_monthly"
TARGETS_VIEW = "kpi_targets"

_VIEW_LOCK = RLock()


def cell_totals(staged: DataFrame) -> DataFrame:
    """Aggregate revenue, profit, orders and the staged row count per cell."""
    return staged.groupBy(CELL).agg(*metric_totals(), F.count("*").alias("staged_rows"))


def aggregate_targets(targets: DataFrame) -> DataFrame:
    """Return the maximum target and the target row count per cell, dropping null keys."""
    return (
        targets.dropna(subset=CELL)
        .groupBy(CELL)
        .agg(
            F.max("revenue_target").alias("revenue_target"),
            F.count("*").alias("target_rows"),
        )
    )


def attach_targets(totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Join ``revenue_target`` and ``target_rows`` (0 if unmatched) to monthly or daily totals.

    Both sides are already aggregated, so this join is not skewed.
    """
    return totals.join(aggregate_targets(targets), CELL, "left").fillna(
        {"target_rows": 0}
    )


def apply_target_fanout(column: str) -> Column:
    """Multiply a cell total by its target row count, or by 1 if it has no target.

    This reproduces the fan-out any tool gets from joining the two tables, without materializing
    the joined rows. A duplicate target therefore inflates revenue in the KPI table, and
    reconciliation blocks the refresh until the targets are fixed.
    """
    return F.expr(f"{column} * greatest(target_rows, 1)")


def compute_cell_kpis(cells: DataFrame) -> DataFrame:
    """Compute KPI rows from cell totals with their targets attached."""
    measure_inputs = {
        "revenue": apply_target_fanout("revenue").cast(MONEY_TOTAL),
        "profit": apply_target_fanout("profit").cast(MONEY_TOTAL),
        "order_count": apply_target_fanout("order_count"),
        "revenue_target": F.col("revenue_target").cast(MONEY_TOTAL),
    }
    return cells.withColumns(measure_inputs).select(*CELL, *measure_columns())


def monthly_kpis(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """Build the KPI table from staged sales and targets."""
    return compute_cell_kpis(attach_targets(cell_totals(staged), targets))


def report_order(keys: Sequence[str] = tuple(CELL)) -> list[Column]:
    """Return the sort order for KPI reports: ascending keys, nulls last."""
    return [F.asc_nulls_last(key) for key in keys]


def register_views(datasets: Mapping[str, DataFrame]) -> None:
    """Register each dataset as a temp view, replacing any existing view of the same name."""
    with _VIEW_LOCK:
        for name, df in datasets.items():
            df.createOrReplaceTempView(name)


def ask(query: str, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Register the views and resolve a SQL query, locking out concurrent view replacement."""
    with _VIEW_LOCK:
        register_views(datasets)
        return next(iter(datasets.values())).sparkSession.sql(query)


def build_ungated_datasets(raw: DataFrame, targets: DataFrame) -> dict[str, DataFrame]:
    """Build the staged, rejected and KPI datasets without ``CertifiedData``'s quality gate."""
    staged = stage(raw)
    kpis = monthly_kpis(staged, targets)
    return {STAGED_VIEW: staged, REJECTED_VIEW: quarantine(raw), KPI_DATASET: kpis}


def unpivot_catalog_kpis(kpis: DataFrame) -> DataFrame:
    """Unpivot to one row per cell and catalog KPI, with the KPI's owner and source dataset."""
    entries = [
        F.struct(
            F.lit(kpi.title).alias("kpi"),
            F.col(kpi.name).cast("double").alias("kpi_value"),
            F.lit(kpi.owner).alias("owner"),
            F.lit(KPI_DATASET).alias("dataset"),
        )
        for kpi in KPIS
    ]
    return kpis.select(*CELL, F.inline(F.array(*entries)))


def compare_attainment(kpis: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare dashboard and self-service attainment per month and region.

    The dashboard sums the targets on KPI rows, which excludes departments with no sales.
    The self-service measure sums the targets table directly.
    """
    keys = ["month", "region"]
    reported = kpis.groupBy(keys).agg(
        total("revenue").alias("revenue"),
        total("revenue_target").alias("report_target"),
    )
    planned = (
        targets.dropna(subset=keys)
        .groupBy(keys)
        .agg(total("revenue_target").alias("plan_target"))
    )
    revenue = F.col("revenue")
    report_target = F.zeroifnull("report_target")
    plan_target = F.zeroifnull("plan_target")
    return lookup(reported, planned, keys).select(
        *keys,
        revenue,
        report_target.alias("report_target"),
        plan_target.alias("plan_target"),
        ATTAINMENT.of(revenue, report_target).alias("report_attainment"),
        ATTAINMENT.of(revenue, plan_target).alias("plan_attainment"),
        ((revenue >= report_target) != (revenue >= plan_target)).alias(
            "verdict_differs"
        ),
    )
