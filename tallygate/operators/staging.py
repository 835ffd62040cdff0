"""Staging: validate, standardize and deduplicate raw sales rows.

A rule evaluates to true, false, or null if it compares a null. A row is valid when all rules
pass and rejected when any rule fails. Other rows are *unclassified*: they are excluded from both
the staged table and the quarantine, and are reported by ``dropped_rows``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import month_key
from tallygate.functions.text import trim_spaces
from tallygate.operators.grouping import aggregate_within_cells
from tallygate.schema import SALES_COLUMNS, UNIT_KEY


class ValidationRule(NamedTuple):
    """A SQL condition that rows must satisfy, and the rejection reason for rows that fail it."""

    reason: str
    condition: str


# Validation rules for the sales feed, ordered by rejection reason precedence.
VALIDATION_RULES = (
    ValidationRule("missing OrderDate", "order_date IS NOT NULL"),
    ValidationRule("negative Revenue", "revenue >= 0"),
    ValidationRule("negative Orders", "order_count >= 0"),
)


def is_valid(rules: Sequence[ValidationRule] = VALIDATION_RULES) -> Column:
    """Return a predicate that is true for valid, false for rejected and null for other rows."""
    return F.expr(" AND ".join(f"({rule.condition})" for rule in rules))


def rejection_reason(rules: Sequence[ValidationRule] = VALIDATION_RULES) -> Column:
    """Return the reason for the first failed rule, or null if no rule fails."""
    return F.coalesce(*[F.when(~F.expr(rule.condition), rule.reason) for rule in rules])


def standardize(df: DataFrame) -> DataFrame:
    """Trim spaces from region and department. Case, tabs and the data source are unchanged."""
    return df.withColumns({name: trim_spaces(name) for name in UNIT_KEY})


def with_month(df: DataFrame) -> DataFrame:
    """Add the calendar month of the order date."""
    return df.withColumn("month", month_key("order_date"))


def filter_valid_rows(
    raw: DataFrame, rules: Sequence[ValidationRule] = VALIDATION_RULES
) -> DataFrame:
    """Return standardized valid rows, preserving all columns and duplicates."""
    return standardize(raw.filter(is_valid(rules)))


def stage(
    raw: DataFrame, rules: Sequence[ValidationRule] = VALIDATION_RULES
) -> DataFrame:
    """Build the staged table of deduplicated valid rows with a ``month`` column.

    Rows that share a day key but differ in other columns are all retained. These conflicts must
    block the refresh, so they are deliberately left unresolved.
    """
    valid_rows = with_month(filter_valid_rows(raw, rules).select(SALES_COLUMNS))
    return aggregate_within_cells(valid_rows, lambda df: df.distinct())


def quarantine(
    raw: DataFrame, rules: Sequence[ValidationRule] = VALIDATION_RULES
) -> DataFrame:
    """Return rejected rows unmodified, including duplicates, each with one ``reason``."""
    return raw.filter(~is_valid(rules)).withColumn("reason", rejection_reason(rules))


def dropped_rows(
    raw: DataFrame, rules: Sequence[ValidationRule] = VALIDATION_RULES
) -> DataFrame:
    """Return rows that are neither staged nor quarantined, with their ``cause`` and count."""
    valid = is_valid(rules)
    row_counts = (
        standardize(raw.filter(valid.isNull() | valid)).groupBy(SALES_COLUMNS).count()
    )
    return row_counts.select(
        *SALES_COLUMNS,
        F.when(valid, "duplicate").otherwise("unclassified").alias("cause"),
        (F.col("count") - F.when(valid, 1).otherwise(0)).alias("dropped_rows"),
    ).filter(F.col("dropped_rows") > 0)
