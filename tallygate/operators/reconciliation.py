"""Revenue reconciliation between the KPI table and the staged rows it was built from."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.amounts import total
from tallygate.operators.kpis import attach_targets
from tallygate.schema import CELL

# A refresh is blocked when the two totals differ by at least this amount.
TOLERANCE = Decimal("0.05")


def reconcile(
    staged: DataFrame, kpis: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return one row with both revenue totals and whether they differ by less than ``tolerance``.

    Empty input cannot be verified, so the totals are null and reconciliation fails.
    """
    abs_diff = F.abs(F.col("published_revenue") - F.col("staged_revenue"))
    totals = _staged_and_published_totals(staged, kpis, by=[])
    return totals.withColumn("passed", F.coalesce(abs_diff < tolerance, F.lit(False)))


def find_unreconciled_cells(
    staged: DataFrame, kpis: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return cells with mismatched revenue, including the target row count to diagnose fan-out."""
    gap = (F.col("published_revenue") - F.col("staged_revenue")).alias("gap")
    totals = _staged_and_published_totals(staged, kpis, by=CELL).fillna(0)
    return attach_targets(totals.filter(gap != 0), targets).select(
        *CELL, "target_rows", "staged_revenue", "published_revenue", gap
    )


def _staged_and_published_totals(
    staged: DataFrame, kpis: DataFrame, by: list[str]
) -> DataFrame:
    source = staged.select(*by, F.col("revenue").alias("staged_revenue"))
    published = kpis.select(*by, F.col("revenue").alias("published_revenue"))
    return (
        source.unionByName(published, allowMissingColumns=True)
        .groupBy(by)
        .agg(
            *[
                total(name).alias(name)
                for name in ("staged_revenue", "published_revenue")
            ]
        )
    )
