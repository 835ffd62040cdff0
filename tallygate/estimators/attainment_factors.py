"""Model target attainment as the product of a region factor and a department factor.

Factors are estimated by iterative proportional fitting: each dimension is rescaled in turn so that
its members' target revenue, weighted by the other dimension's factors, equals their actual revenue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import lookup
from tallygate.schema import UNIT_KEY
from tallygate.storage import checkpoint

# Iterations within a query plan reuse the unit shuffles; checkpointing limits the plan size.
_ITERATIONS_PER_PLAN = 5


def fit_attainment_factors(kpis_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit a ``factor`` per region and per department on rows with positive revenue and target."""
    if iterations < 1:
        raise ValueError("fitting takes at least one iteration")
    # The fit does not depend on the month, so pre-aggregate to one row per unit.
    units_df = checkpoint(
        kpis_df.filter("revenue > 0 AND revenue_target > 0")
        .groupBy(UNIT_KEY)
        .agg(
            F.count("*").alias("kpi_rows"),
            F.sum("revenue").cast("double").alias("revenue"),
            F.sum("revenue_target").cast("double").alias("target"),
        )
    )
    weighted_df = units_df.withColumn("factor", F.lit(1.0))
    for iterations_left in reversed(range(iterations)):
        regions_df = _refit_factors(weighted_df, "region")
        if iterations_left % _ITERATIONS_PER_PLAN == 0:
            regions_df = checkpoint(regions_df)
        departments_df = _refit_factors(
            lookup(units_df, regions_df.drop("kpi_rows"), ["region"]), "department"
        )
        weighted_df = lookup(units_df, departments_df.drop("kpi_rows"), ["department"])
    return _to_long_format(regions_df, "region").unionByName(
        _to_long_format(departments_df, "department")
    )


def _refit_factors(weighted_df: DataFrame, dimension: str) -> DataFrame:
    expected_revenue = F.sum(F.col("target") * F.col("factor"))
    return weighted_df.groupBy(dimension).agg(
        F.sum("kpi_rows").alias("kpi_rows"),
        (F.sum("revenue") / expected_revenue).alias("factor"),
    )


def _to_long_format(factors_df: DataFrame, dimension: str) -> DataFrame:
    return factors_df.select(
        F.lit(dimension).alias("dimension"),
        F.col(dimension).alias("member"),
        "kpi_rows",
        "factor",
    )
