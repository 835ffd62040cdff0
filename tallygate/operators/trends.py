"""Time series KPIs.

Rows are aggregated to a daily or monthly grain before windowing, so window partition size is
bounded by the date range rather than by sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.amounts import metric_totals, ratio, total
from tallygate.functions.dates import days_in_month, month_number
from tallygate.operators.kpis import attach_targets, cell_totals
from tallygate.operators.measures import (
    ATTAINMENT,
    MARGIN,
    REVENUE_PER_ORDER,
    measure_columns,
)
from tallygate.schema import CELL, DAY_KEY, BASE_MEASURE_COLUMNS, UNIT_KEY


def compute_period_growth(staged: DataFrame) -> DataFrame:
    """Compute each cell's revenue growth versus exactly one and twelve calendar months earlier."""
    month_window = Window.partitionBy(UNIT_KEY).orderBy("month_number")

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(month_window.rangeBetween(-months, -months))

    def compute_growth(prior_col: str) -> Column:
        return ratio(F.col("revenue") - F.col(prior_col), prior_col, 4)

    return (
        cell_totals(staged)
        .withColumn("month_number", month_number("month"))
        .select(
            *CELL,
            "revenue",
            lag_revenue(1).alias("prior_month_revenue"),
            lag_revenue(12).alias("prior_year_revenue"),
        )
        .withColumn("month_growth", compute_growth("prior_month_revenue"))
        .withColumn("year_growth", compute_growth("prior_year_revenue"))
    )


def compute_year_to_date(kpis: DataFrame) -> DataFrame:
    """Compute calendar year-to-date revenue, profit, target, margin and attainment."""
    ytd_window = Window.partitionBy(*UNIT_KEY, "year").orderBy("month")
    return (
        kpis.withColumn("year", F.substring_index("month", "-", 1))
        .select(
            *CELL,
            F.sum("revenue").over(ytd_window).alias("ytd_revenue"),
            F.sum("profit").over(ytd_window).alias("ytd_profit"),
            F.sum("revenue_target").over(ytd_window).alias("ytd_target"),
        )
        .withColumn("ytd_margin", MARGIN.of("ytd_profit", "ytd_revenue"))
        .withColumn("ytd_attainment", ATTAINMENT.of("ytd_revenue", "ytd_target"))
    )


def compute_rolling_region_kpis(staged: DataFrame, days: int = 28) -> DataFrame:
    """Compute KPIs over the trailing ``days`` calendar days for each region and order date.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums is equally
    exact for decimals, and its cost does not depend on the window length.
    """
    day_window = Window.partitionBy("region").orderBy("day_number")
    cumulative_window = day_window.rangeBetween(Window.unboundedPreceding, 0)
    lagged_window = day_window.rangeBetween(Window.unboundedPreceding, -days)

    def compute_rolling(aggregate: Column) -> Column:
        return aggregate.over(cumulative_window) - F.zeroifnull(
            aggregate.over(lagged_window)
        )

    return (
        staged.groupBy("region", "order_date")
        .agg(*metric_totals())
        .withColumn("day_number", F.unix_date("order_date"))
        .select(
            "region",
            "order_date",
            compute_rolling(F.count("*")).alias("active_days"),
            compute_rolling(F.count("profit")).alias("days_with_profit"),
            *[
                compute_rolling(F.sum(name)).alias(name)
                for name in BASE_MEASURE_COLUMNS
            ],
        )
        .withColumn("profit", F.when(F.col("days_with_profit") > 0, F.col("profit")))
        .drop("days_with_profit")
        .select("*", *measure_columns([MARGIN, REVENUE_PER_ORDER]))
    )


def daily_pacing(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare month-to-date revenue with the prorated target for each day with sales."""
    daily_revenue = staged.groupBy(*CELL, "order_date").agg(
        total("revenue").alias("revenue")
    )
    running_total = F.sum("revenue").over(
        Window.partitionBy(CELL).orderBy("order_date")
    )
    mtd_revenue = F.col("mtd_revenue")
    target = F.col("revenue_target")
    prorated_target = ratio(
        target * F.dayofmonth("order_date"), days_in_month("order_date"), 2
    )
    return (
        attach_targets(daily_revenue.withColumn("mtd_revenue", running_total), targets)
        .select(*DAY_KEY, mtd_revenue, target, prorated_target.alias("due_revenue"))
        .withColumn("on_pace", mtd_revenue >= F.col("due_revenue"))
        .withColumn("target_reached", mtd_revenue >= target)
    )
