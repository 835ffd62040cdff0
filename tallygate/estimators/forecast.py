"""Forecast next month's revenue per unit as a weighted blend of three base forecasts.

The base forecasts use the last month's daily rate, the last quarter's daily rate, and the next
month's target scaled by the unit's typical attainment. Weights are selected by backtesting on all
earlier months, separately for each ``situation``: whether there is a target, and whether the unit
became inactive before month end.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.amounts import total
from tallygate.functions.dates import days_in_month, month_number, month_key
from tallygate.functions.literals import typed_literal
from tallygate.operators.joins import lookup
from tallygate.operators.kpis import attach_targets
from tallygate.schema import CELL, UNIT_KEY
from tallygate.storage import checkpoint

_FORECAST_COLUMNS = ("by_last_month", "by_last_quarter", "by_plan")
# All weight combinations in steps of 0.2 that sum to at most 1. Sums below 1 suit closed units.
_WEIGHT_GRID = [
    [step / 5 for step in steps]
    for steps in product(range(6), repeat=len(_FORECAST_COLUMNS))
    if sum(steps) <= 5
]
# Months outside this range are outliers and are excluded from a unit's typical attainment.
_TYPICAL_ATTAINMENT_RANGE = (0.6, 1.6)
_PRIOR_MONTHS_ON_TARGET = 2
# Thresholds for short-term and long-term inactivity, in trading days missed at month end.
_QUIET_AFTER, _LONG_QUIET_AFTER = 3.5, 14


def forecast_revenue(
    staged_df: DataFrame, targets_df: DataFrame, month: str
) -> DataFrame:
    """Forecast revenue in a ``yyyy-MM`` month for every unit with sales in the previous month.

    Sales from ``month`` onward only affect ``actual_revenue``, which is included for comparison.
    """
    examples_df = checkpoint(
        _build_forecast_examples(staged_df, targets_df).filter(F.col("month") <= month)
    )
    weights_df = _fit_blend_weights(examples_df.filter(F.col("month") < month))
    forecast = F.coalesce(_blend_forecasts(F.col("weights")), F.col("by_last_month"))
    return lookup(
        examples_df.filter(F.col("month") == month), weights_df, ["situation"]
    ).select(
        *UNIT_KEY,
        "baseline_revenue",
        "actual_revenue",
        forecast.alias("forecast_revenue"),
    )


def _build_forecast_examples(staged_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute next month's base forecasts, ``situation`` and actual revenue per unit-month."""
    monthly_df = staged_df.groupBy(CELL).agg(
        total("revenue").alias("revenue"),
        F.count("*").alias("rows"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
    )
    unit_window = Window.partitionBy(UNIT_KEY).orderBy("month_number")
    revenue = F.col("revenue").cast("double")
    row_count = F.col("rows")
    month_end = F.last_day("last_day")
    next_month = F.add_months("last_day", 1)

    is_new_unit = (F.row_number().over(unit_window) == 1) & (row_count >= 3)
    days_open = F.when(is_new_unit, F.datediff(month_end, "first_day") + 1).otherwise(
        days_in_month("last_day")
    )
    attainment = F.try_divide(revenue, F.col("revenue_target"))
    log_attainment = F.when(
        attainment.between(*_TYPICAL_ATTAINMENT_RANGE), F.log(attainment)
    )
    smoothed_count = F.count(log_attainment).over(unit_window) + _PRIOR_MONTHS_ON_TARGET
    quarter_rate = F.avg(F.nullifzero("daily_rate")).over(
        unit_window.rangeBetween(-2, 0)
    )
    days_missed = (
        F.datediff(month_end, "last_day")
        * row_count
        / (F.datediff("last_day", "first_day") + 1)
    )
    inactivity_level = F.when(days_missed > _LONG_QUIET_AFTER, 2).when(
        days_missed > _QUIET_AFTER, 1
    )

    forecasts_df = (
        attach_targets(monthly_df, targets_df)
        .withColumn("month_number", month_number("month"))
        .withColumn("daily_rate", revenue / days_open)
        .select(
            month_key(next_month).alias("month"),
            *UNIT_KEY,
            F.col("revenue").alias("baseline_revenue"),
            F.zeroifnull(F.max("revenue").over(unit_window.rangeBetween(1, 1))).alias(
                "actual_revenue"
            ),
            (F.col("daily_rate") * days_in_month(next_month)).alias("by_last_month"),
            (F.zeroifnull(quarter_rate) * days_in_month(next_month)).alias(
                "by_last_quarter"
            ),
            F.exp(
                F.zeroifnull(F.sum(log_attainment).over(unit_window)) / smoothed_count
            ).alias("usual_attainment"),
            inactivity_level.alias("quiet"),
        )
    )
    adjusted_target = F.greatest("revenue_target", F.lit(0)) * F.col("usual_attainment")
    return (
        attach_targets(forecasts_df, targets_df)
        .withColumn("by_plan", adjusted_target)
        .withColumn("situation", F.concat_ws("/", F.col("by_plan") > 0, "quiet"))
    )


def _fit_blend_weights(train_df: DataFrame) -> DataFrame:
    """Grid-search the ``weights`` that minimize absolute error for each ``situation``."""
    # Round to whole numbers so that sums are order-independent and near ties are deterministic.
    error = F.rint(F.abs(_blend_forecasts(F.col("weights")) - F.col("actual")))
    weight_grid = typed_literal(_WEIGHT_GRID, "array<array<double>>")
    return (
        train_df.withColumn("actual", F.col("actual_revenue").cast("double"))
        .select("*", F.posexplode(weight_grid).alias("blend", "weights"))
        .groupBy("situation", "blend")
        .agg(F.sum(error).alias("error"))
        .groupBy("situation")
        .agg(
            weight_grid[F.min_by("blend", F.struct("error", "blend"))].alias("weights")
        )
    )


def _blend_forecasts(weights: Column) -> Column:
    return sum(
        weights[index] * F.col(name) for index, name in enumerate(_FORECAST_COLUMNS)
    )
