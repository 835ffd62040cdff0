"""Impute missing profit as revenue times a fitted margin.

A unit's margin is the overall margin plus additive region, department and unit effects. Each
effect is shrunk toward zero when there is little training data, so a new unit falls back to its
region and department, or to the overall margin if those are also unseen.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import lookup
from tallygate.schema import SALES_COLUMNS, UNIT_KEY
from tallygate.storage import checkpoint

# Sample size at which an effect is shrunk by half: rows for unit effects, units for the others.
_SHRINKAGE_PRIOR_ROWS = 2
_SHRINKAGE_PRIOR_UNITS = {"region": 0.1, "department": 1.0}


def estimate_profit(staged_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return rows with null profit or dated from ``cutoff_date`` on, adding ``estimated_profit``.

    Only the remaining rows are used for training, so rows from the cutoff on are a holdout set.
    """
    is_training = F.col("profit").isNotNull() & (F.col("order_date") < cutoff_date)
    estimate = F.col("revenue").cast("double") * F.least("margin", F.lit(1.0))
    scoring_df = lookup(
        staged_df.filter(~is_training),
        _estimate_unit_margins(staged_df, is_training),
        UNIT_KEY,
    )
    return scoring_df.select(*SALES_COLUMNS, estimate.alias("estimated_profit"))


def _estimate_unit_margins(staged_df: DataFrame, is_training: Column) -> DataFrame:
    """Estimate a ``margin`` for every unit in ``staged_df``, even those without training rows."""
    is_valid_example = is_training & (F.col("revenue") > 0)
    units_df = checkpoint(
        staged_df.groupBy(UNIT_KEY).agg(
            F.count_if(is_valid_example).alias("rows"),
            F.sum(F.when(is_valid_example, F.col("revenue")))
            .cast("double")
            .alias("revenue"),
            F.sum(F.when(is_valid_example, F.col("profit")))
            .cast("double")
            .alias("profit"),
        )
    )
    overall_margin = units_df.agg(
        F.zeroifnull(F.sum("profit") / F.sum("revenue"))
    ).first()[0]

    weight = F.col("rows") / (F.col("rows") + _SHRINKAGE_PRIOR_ROWS)
    residual = F.zeroifnull(F.col("profit") / F.col("revenue") - F.col("margin"))
    # Clip residuals so that one unit's extreme loss does not bias its region or department.
    weighted_residual_sum = F.sum(weight * F.greatest(residual, F.lit(-1.0)))
    margins_df = units_df.withColumn("margin", F.lit(overall_margin))
    for dimension, prior_weight in _SHRINKAGE_PRIOR_UNITS.items():
        effect = (weighted_residual_sum / (F.sum(weight) + prior_weight)).alias(
            "effect"
        )
        margins_df = (
            lookup(margins_df, margins_df.groupBy(dimension).agg(effect), [dimension])
            .withColumn("margin", F.col("margin") + F.col("effect"))
            .drop("effect")
        )
    return margins_df.select(
        *UNIT_KEY, (F.col("margin") + weight * residual).alias("margin")
    )
