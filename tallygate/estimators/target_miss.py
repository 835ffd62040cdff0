"""Predict at mid-month the probability that a unit will miss its monthly revenue target."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.amounts import total
from tallygate.functions.dates import days_in_month
from tallygate.operators.kpis import attach_targets
from tallygate.schema import CELL
from tallygate.storage import checkpoint

MID_MONTH_DAY = 15
_FEATURES = ["lead", "sure_lead", "not_started"]


def predict_miss_probabilities(
    staged_df: DataFrame, targets_df: DataFrame, from_month: str
) -> DataFrame:
    """Train on unit-months before ``from_month`` and score those from that month onward.

    ``missed`` is the actual outcome and does not leak into the row's own prediction.
    """
    features_df = checkpoint(_build_mid_month_features(staged_df, targets_df))
    probability = _fit_logistic_regression(
        features_df.filter(F.col("month") < from_month)
    )
    return features_df.filter(F.col("month") >= from_month).select(
        *CELL,
        "revenue_target",
        "early_revenue",
        "missed",
        probability.alias("miss_probability"),
    )


def _build_mid_month_features(staged_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Build the label and mid-month features for each unit-month with a positive target.

    ``lead`` is the fraction by which first-half revenue, extrapolated to the full month, exceeds
    the target. ``sure_lead`` weights it by the number of days observed.
    """
    is_first_half = F.dayofmonth("order_date") <= MID_MONTH_DAY
    monthly_df = staged_df.groupBy(CELL).agg(
        total("revenue").alias("revenue"),
        F.zeroifnull(total(F.when(is_first_half, F.col("revenue")))).alias(
            "early_revenue"
        ),
        F.least(F.count_if(is_first_half), F.lit(MID_MONTH_DAY)).alias("early_days"),
        days_in_month(F.min("order_date")).alias("days"),
    )
    target = F.col("revenue_target")
    early_days = F.col("early_days")
    projected_revenue = (
        F.col("early_revenue").cast("double") * F.col("days") / MID_MONTH_DAY
    )
    relative_gap = F.round(F.least(projected_revenue / target - 1, F.lit(1.0)), 2)
    return (
        attach_targets(monthly_df, targets_df)
        .filter(target > 0)
        .select(
            *CELL,
            target,
            "early_revenue",
            (F.col("revenue") < target).alias("missed"),
            relative_gap.alias("lead"),
            F.tanh(relative_gap * F.sqrt(early_days)).alias("sure_lead"),
            (early_days == 0).cast("double").alias("not_started"),
        )
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as a column expression.

    The features have at most a few thousand distinct values. Aggregating identical rows into
    weighted examples makes the optimizer's cost independent of the training set size.
    """
    label = F.col("missed").cast("double").alias("label")
    counts_df = checkpoint(train_df.groupBy(*_FEATURES, label).count())
    label_counts = dict(counts_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))

    examples_df = counts_df.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        examples_df
    )
    terms = [
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, _FEATURES)
    ]
    return 1 / (1 + F.exp(-(model.intercept + sum(terms))))
