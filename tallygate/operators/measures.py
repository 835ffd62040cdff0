"""The KPI catalog and self-service evaluation of its measures.

This module is the single source of truth for the KPI formulas used by every table and report.
A ratio is always a ratio of sums, never an average of ratios.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from enum import StrEnum
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.amounts import ratio, total
from tallygate.functions.dates import first_day
from tallygate.schema import CELL, BASE_MEASURE_COLUMNS
from tallygate.session import limit_task_input_size
from tallygate.storage import checkpoint


class Grain(StrEnum):
    DAY = "day"
    MONTH = "month"


class GrainError(ValueError):
    """Raised when a measure is requested at a finer grain than it supports."""


class ValidationRule(NamedTuple):
    """A rule for validating a published value against the sales and targets.

    Without a ``tolerance``, the value must equal the recomputed value. With one, a ratio may
    differ from the unrounded quotient by up to that amount.
    """

    rule: str
    tolerance: Decimal | None = None


EXACT_MATCH = ValidationRule(
    "Equals the value recomputed from the staged sales, each row counted once"
)
WITHIN_TOLERANCE = ValidationRule(
    "Within 0.0001 of the quotient of the recomputed sums", Decimal("0.0001")
)
WEEKDAY_SCHEDULE = "Every weekday at 11:00 UTC"


@dataclass(frozen=True)
class Measure:
    """The sum of a column in the ``source`` table, or the ``quotient`` of two such sums."""

    name: str
    title: str
    owner: str
    grain: Grain
    quotient: tuple[str, str] | None = None
    places: int = 2
    definition: str = ""
    source: str | None = None
    validation: ValidationRule | None = EXACT_MATCH
    refresh_expectation: str = WEEKDAY_SCHEDULE

    @property
    def inputs(self) -> tuple[str, ...]:
        """The columns that must be summed to compute this measure."""
        return self.quotient or (self.name,)

    def value(self) -> Column:
        """Return the measure's expression over its already aggregated inputs."""
        if self.quotient is None:
            return F.col(self.name)
        return self.of(*self.quotient).alias(self.name)

    def of(self, numerator: Column | str, denominator: Column | str) -> Column:
        """Compute this ratio measure from custom input columns, such as running totals."""
        return ratio(numerator, denominator, self.places)


# The catalog: the owning teams, and each measure with its owner, grain and approved definition.
FINANCE = "Finance"
SALES_OPS = "Sales Ops"
ANALYTICS = "Business Analytics"
DATA_ENGINEERING = "Data Engineering"

REVENUE = Measure(
    "revenue",
    "Revenue",
    FINANCE,
    Grain.DAY,
    definition="Sum of recognized sales revenue",
    source="sales_ops",
)
PROFIT = Measure(
    "profit",
    "Profit",
    FINANCE,
    Grain.DAY,
    definition="Revenue minus recognized cost",
    source="sales_ops",
)
ORDERS = Measure(
    "order_count",
    "Orders",
    SALES_OPS,
    Grain.DAY,
    places=0,
    definition="Sum of valid orders",
    source="sales_ops",
)
MARGIN = Measure(
    "profit_margin",
    "Profit Margin",
    FINANCE,
    Grain.DAY,
    quotient=("profit", "revenue"),
    places=4,
    definition="Profit divided by Revenue",
    validation=WITHIN_TOLERANCE,
)
REVENUE_PER_ORDER = Measure(
    "revenue_per_order",
    "Revenue per Order",
    ANALYTICS,
    Grain.MONTH,
    quotient=("revenue", "order_count"),
    definition="Revenue divided by Orders",
)
TARGET = Measure(
    "revenue_target",
    "Target Revenue",
    ANALYTICS,
    Grain.MONTH,
    definition="Sum of planned revenue",
    source="kpi_targets",
)
ATTAINMENT = Measure(
    "revenue_attainment",
    "Revenue Attainment",
    ANALYTICS,
    Grain.MONTH,
    quotient=("revenue", "revenue_target"),
    places=4,
    definition="Actual revenue / target revenue",
    validation=WITHIN_TOLERANCE,
)

MEASURES = (REVENUE, PROFIT, ORDERS, MARGIN, REVENUE_PER_ORDER, TARGET, ATTAINMENT)
DAILY_MEASURES = tuple(measure for measure in MEASURES if measure.grain is Grain.DAY)
# The target is an input to attainment and not a KPI of its own.
KPIS = tuple(measure for measure in MEASURES if measure is not TARGET)


def measure_aggregates(measures: Sequence[Measure] = MEASURES) -> list[Column]:
    """Return the aggregate expressions for the measures' input columns."""
    names = dict.fromkeys(name for measure in measures for name in measure.inputs)
    return [
        (F.sum if name == ORDERS.name else total)(name).alias(name) for name in names
    ]


def measure_columns(measures: Sequence[Measure] = MEASURES) -> list[Column]:
    """Return the measure expressions for rows aggregated with ``measure_aggregates``."""
    return [measure.value() for measure in measures]


def union_sales_and_targets(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """Union sales and targets so that one aggregation can sum both without a join.

    This avoids join fan-out from duplicate targets and retains targets that have no sales.
    """
    return staged.select(*CELL, *BASE_MEASURE_COLUMNS).unionByName(
        targets, allowMissingColumns=True
    )


def evaluate(
    staged: DataFrame,
    targets: DataFrame | None = None,
    by: Sequence[str] = (),
    measures: Sequence[Measure] = MEASURES,
    filters: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Evaluate approved measures per group of ``by``, or as a grand total.

    ``filters`` maps dimensions to their allowed values and applies to both sales and targets.
    Raises ``GrainError`` if a measure is grouped or filtered at a finer grain than it supports.
    """
    filters = filters or {}
    _validate_grain(measures, {*by, *filters})
    df = _filter_by_months(staged, filters["month"]) if filters.get("month") else staged
    if any(TARGET.name in measure.inputs for measure in measures):
        if targets is None:
            raise ValueError("target measures need the target table")
        df = union_sales_and_targets(df, targets)
    for dimension, allowed in filters.items():
        df = df.filter(F.col(dimension).isin(list(allowed)))
    return (
        df.groupBy(*by)
        .agg(*measure_aggregates(measures))
        .select(*by, *measure_columns(measures))
    )


def evaluate_every_grain(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """Evaluate all measures for each subset of the cell dimensions, labeled in ``grain``."""
    # Grouping sets replicate each row once per grain, so pre-aggregate daily rows to cells.
    with limit_task_input_size(staged.sparkSession):
        cells = checkpoint(
            union_sales_and_targets(staged, targets)
            .groupBy(CELL)
            .agg(*measure_aggregates())
        )
    grouping_sets = [names for size in (1, 2) for names in combinations(CELL, size)]
    grain = F.concat_ws("+", *[F.when(F.grouping(name) == 0, name) for name in CELL])
    subtotals = cells.groupingSets(grouping_sets, *CELL).agg(
        grain.alias("grain"), *measure_aggregates()
    )
    groups = subtotals.unionByName(cells.withColumn("grain", F.lit("+".join(CELL))))
    # Unlike a grouping set, a global aggregate returns a row even for empty input.
    grand_total = cells.agg(F.lit("total").alias("grain"), *measure_aggregates())
    all_grains = groups.unionByName(grand_total, allowMissingColumns=True)
    return all_grains.select("grain", *CELL, *measure_columns())


def _validate_grain(measures: Sequence[Measure], dimensions: set[str]) -> None:
    for measure in measures:
        if measure.grain is Grain.MONTH and "order_date" in dimensions:
            raise GrainError(f"{measure.title} is defined per month, not per day")
        if TARGET.name in measure.inputs and (unsupported := dimensions - set(CELL)):
            raise GrainError(
                f"{measure.title} is not planned per {', '.join(sorted(unsupported))}"
            )


def _filter_by_months(staged: DataFrame, months: Sequence[str]) -> DataFrame:
    """Filter to the date range spanning ``months``, enabling Parquet predicate pushdown."""
    month_starts = F.array(*[first_day(F.lit(month)) for month in months])
    date_range = F.array_min(month_starts), F.last_day(F.array_max(month_starts))
    return staged.filter(F.col("order_date").between(*date_range))
