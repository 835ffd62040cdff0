"""Exact decimal sums and ratios for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallygate.schema import MONEY_TOTAL


def total(amount: Column | str) -> Column:
    """Sum amounts, ignoring nulls. The result type is fixed, so re-aggregation never widens it."""
    return F.sum(amount).cast(MONEY_TOTAL)


def metric_totals() -> list[Column]:
    """Return sums of revenue, profit and order count, aliased to their input column names."""
    return [
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
        F.sum("order_count").alias("order_count"),
    ]


def ratio_type(scale: int) -> DecimalType:
    """Return the result type of ``ratio``, wide enough for any total divided by one cent."""
    return DecimalType(MONEY_TOTAL.precision + scale, scale)


def long_division(
    numerator: Column | str, denominator: Column | str, scale: int
) -> tuple[Column, Column]:
    """Return the quotient truncated toward zero and a flag for whether truncation occurred.

    ``scale`` must be at most 6. Spark rounds decimal quotients to as few as six places, so the
    remainder is subtracted first to make the division exact. A zero denominator yields null.
    """
    multiplier = 10**scale
    scaled_numerator = _as_decimal(numerator) * multiplier
    divisor = F.nullif(_as_decimal(denominator), F.lit(0))
    remainder = scaled_numerator % divisor
    return (scaled_numerator - remainder) / (divisor * multiplier), remainder != 0


def ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """Return the exact quotient rounded once (HALF_UP), or null for a zero denominator."""
    quotient, _ = long_division(numerator, denominator, scale + 1)
    return quotient.cast(ratio_type(scale))


def _as_decimal(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast(DecimalType(33, 2))
