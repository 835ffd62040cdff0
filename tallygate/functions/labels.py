"""Compact display labels for monetary amounts and ratios.

Values use HALF_EVEN rounding. Negative values keep their sign even when they round to zero, so
that a small loss is never displayed as break-even.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygate.functions.amounts import long_division
from tallygate.schema import MONEY_TOTAL

THOUSAND = 1_000
MILLION = 1_000_000


def format_money(amount: Column) -> Column:
    """Format an amount as ``$1.23M`` from one million up, otherwise in thousands (``$456K``)."""
    # Cast first, since Spark would round the division results for a wider decimal type.
    amount = amount.cast(MONEY_TOTAL)
    millions = F.concat(F.bround(amount / MILLION, 2).cast("string"), F.lit("M"))
    thousands = F.concat(
        F.bround(F.abs(amount) / THOUSAND, 0).cast("string"), F.lit("K")
    )
    magnitude = F.when(amount >= MILLION, millions).otherwise(thousands)
    return F.concat(F.lit("$"), _sign_prefix(amount < 0), magnitude)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as ``12.3%`` without double rounding. Return null for a zero denominator."""
    quotient, is_truncated = long_division(F.abs(numerator), F.abs(denominator), 4)
    # Add an epsilon after truncation so that a value just above a tie still rounds up.
    adjusted = quotient + F.when(is_truncated, Decimal("0.00001")).otherwise(0)
    is_negative = F.signum(numerator) * F.signum(denominator) < 0
    return F.concat(
        _sign_prefix(is_negative),
        F.bround(adjusted * 100, 1).cast("string"),
        F.lit("%"),
    )


def format_count(count: Column) -> Column:
    """Format an integer with thousands separators, such as ``12,345``."""
    return F.format_number(count, 0)


def _sign_prefix(is_negative: Column) -> Column:
    return F.when(is_negative, "-").otherwise("")
