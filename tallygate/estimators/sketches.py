"""Low-cost approximate data profiling. Tasks shuffle small sketches instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.schema import UNIT_KEY

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_PERIOD_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
            F.hll_sketch_estimate(_distinct_sketch(name)).alias("distinct_values"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def estimate_revenue_quantiles(
    staged_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the row count and approximate revenue quantiles for each region."""
    fractions = [pct / 100 for pct in percentiles]
    quantiles = F.percentile_approx(
        F.col("revenue").cast("double"), fractions, _QUANTILE_ACCURACY
    )
    return staged_df.groupBy("region").agg(
        F.count("*").alias("staged_rows"),
        *[
            quantiles[index].alias(f"p{pct}_revenue")
            for index, pct in enumerate(percentiles)
        ],
    )


def estimate_active_units(sales_df: DataFrame) -> DataFrame:
    """Estimate the number of regions and units with positive revenue per day, month and year.

    Rows are sketched once at daily grain, then the sketches are merged into months and years.
    """
    daily_sketches_df = (
        sales_df.filter(F.col("revenue") > 0)
        .dropna(subset=UNIT_KEY)
        .groupBy("order_date")
        .agg(
            _distinct_sketch("region").alias("regions"),
            _distinct_sketch(*UNIT_KEY).alias("units"),
        )
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.date_format("order_date", pattern).alias("period"),
        )
        for grain, pattern in _PERIOD_FORMATS.items()
    ]
    sketch_cols = ["regions", "units"]
    return (
        daily_sketches_df.select(F.inline(F.array(*periods)), *sketch_cols)
        .groupBy("grain", "period")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ]
        )
    )


def _distinct_sketch(first_col: str, *other_cols: str) -> Column:
    """Build an HLL sketch of hashed values, since it rejects dates and ignores empty strings."""
    hashed = F.when(F.col(first_col).isNotNull(), F.xxhash64(first_col, *other_cols))
    return F.hll_sketch_agg(hashed, _REGISTER_BITS)
