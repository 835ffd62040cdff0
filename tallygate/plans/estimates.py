"""Approximate statistics, forecasting and machine learning jobs on historical sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallygate.estimators import outliers, sketches
from tallygate.estimators.attainment_factors import fit_attainment_factors
from tallygate.estimators.forecast import forecast_revenue
from tallygate.estimators.profit import estimate_profit
from tallygate.estimators.segments import assign_peer_segments
from tallygate.estimators.target_miss import predict_miss_probabilities
from tallygate.operators.staging import stage, filter_valid_rows
from tallygate.plans.support import build_ungated_kpis, cast_output_types
from tallygate.sources.tables import Tables


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sales column with a null count and an approximate distinct count."""
    return sketches.profile_columns(Tables(spark, data_dir).sales)


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of daily revenue per region, for range checks."""
    return sketches.estimate_revenue_quantiles(stage(Tables(spark, data_dir).sales))


def approx_active_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active region and department counts per period; a drop signals missing sources."""
    return sketches.estimate_active_units(
        filter_valid_rows(Tables(spark, data_dir).sales)
    )


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily revenues that pass validation but are outliers for their department."""
    return cast_output_types(
        outliers.detect_revenue_outliers(stage(Tables(spark, data_dir).sales))
    )


def attainment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose attainment into regional performance and department target difficulty."""
    return fit_attainment_factors(build_ungated_kpis(Tables(spark, data_dir)))


def forecast_monthly_revenue(
    spark: SparkSession, data_dir: str, month: str = "2025-06"
) -> DataFrame:
    """Forecast a month's revenue per department from prior months and return it with actuals."""
    tables = Tables(spark, data_dir)
    return cast_output_types(
        forecast_revenue(stage(tables.sales), tables.targets, month)
    )


def predict_target_miss(
    spark: SparkSession, data_dir: str, from_month: str = "2025-04"
) -> DataFrame:
    """Predict each cell's probability of missing its target, as of mid-month."""
    tables = Tables(spark, data_dir)
    return cast_output_types(
        predict_miss_probabilities(stage(tables.sales), tables.targets, from_month)
    )


def impute_missing_profit(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 4, 1)
) -> DataFrame:
    """Impute missing profit values and predict a holdout period to evaluate accuracy."""
    return cast_output_types(
        estimate_profit(stage(Tables(spark, data_dir).sales), learn_before)
    )


def segment_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into four peer groups by margin and order value, for benchmarking."""
    return assign_peer_segments(stage(Tables(spark, data_dir).sales))
