"""Detect daily revenue outliers by iterative sigma clipping within each unit.

Units can be arbitrarily large, so their rows are never gathered in a single task. Each pass
aggregates per-unit moments and continues only with units whose minimum or maximum is an outlier.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.observation import run_with_observation
from tallygate.operators.joins import lookup
from tallygate.schema import SALES_COLUMNS, UNIT_KEY
from tallygate.storage import Workspace, materialize


def detect_revenue_outliers(staged_df: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Run sigma clipping to convergence and return the removed rows with ``removed_in_round``.

    Each round removes all rows more than ``num_stddevs`` sample standard deviations from the mean
    of the remaining rows, which exposes outliers masked by larger ones. Comparisons use integer
    arithmetic so that ties are exact, falling back to double precision only when intermediate
    values would exceed 38 digits.
    """
    initial_exprs = ["bigint(revenue * 100) AS cents", "1 AS removed_in_round"]
    with Workspace(staged_df.sparkSession, "outliers") as workspace:
        remaining_df = workspace.store(
            staged_df.selectExpr(*SALES_COLUMNS, *initial_exprs)
        )
        outlier_dfs, has_rows = [], True
        while has_rows:
            flagged_df = _clip_once(remaining_df, num_stddevs)
            flagged_df, metrics = run_with_observation(
                flagged_df, [F.count("*").alias("rows")], workspace.store
            )
            outlier_dfs.append(
                flagged_df.filter("is_far").select(*SALES_COLUMNS, "removed_in_round")
            )
            next_round = "removed_in_round + int(is_judged) AS removed_in_round"
            remaining_df = flagged_df.filter("NOT is_far").selectExpr(
                *SALES_COLUMNS, "cents", next_round
            )
            has_rows = metrics["rows"] > 0
        return materialize(reduce(DataFrame.union, outlier_dfs))


def _clip_once(df: DataFrame, num_stddevs: int) -> DataFrame:
    """Return the rows of unconverged units, with outliers flagged and the unit minimum subtracted.

    A unit whose moments overflow is not evaluated until its minimum has been shifted to zero,
    because large, nearly equal amounts would be indistinguishable in double precision.
    """

    def is_outlier_exact(col_name: str) -> Column:
        # (x - mean)^2 > k^2 * variance, multiplied by n^2 * (n - 1) to avoid fractions.
        distance = F.try_subtract(F.try_multiply("n", col_name), "total")
        return F.try_multiply(
            F.try_multiply(distance, distance), F.col("n") - 1
        ) > F.col("reach")

    def is_outlier(col_name: str) -> Column:
        is_outlier_approx = F.abs(
            F.col(col_name) - F.col("mean")
        ) > num_stddevs * F.col("deviation")
        return F.coalesce(is_outlier_exact(col_name), is_outlier_approx, F.lit(False))

    decimal_cents = F.col("cents").cast("decimal(18,0)")
    scaled_variance = F.try_subtract(
        F.try_multiply("n", "squares"), F.try_multiply("total", "total")
    )
    fits_decimal = (
        is_outlier_exact("low").isNotNull() & is_outlier_exact("high").isNotNull()
    )
    unit_stats_df = (
        df.groupBy(UNIT_KEY)
        .agg(
            F.count("*").cast("decimal(18,0)").alias("n"),
            F.try_sum(decimal_cents).alias("total"),
            F.try_sum(decimal_cents * decimal_cents).alias("squares"),
            F.avg("cents").alias("mean"),
            F.stddev_samp("cents").alias("deviation"),
            F.min("cents").alias("low"),
            F.max("cents").alias("high"),
        )
        .withColumn(
            "reach", F.try_multiply(scaled_variance, F.col("n") * num_stddevs**2)
        )
        .withColumn("is_judged", fits_decimal | (F.col("low") == 0))
    )
    unconverged_df = unit_stats_df.filter(
        ~F.col("is_judged") | is_outlier("low") | is_outlier("high")
    )
    return lookup(df, unconverged_df, UNIT_KEY, "inner").select(
        *SALES_COLUMNS,
        "removed_in_round",
        "is_judged",
        (F.col("is_judged") & is_outlier("cents")).alias("is_far"),
        (F.col("cents") - F.col("low")).alias("cents"),
    )
