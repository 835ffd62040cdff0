"""Governed data quality checks.

All checks are computed in a single pass: raw rows are deduplicated, then aggregated to cells.
Each check adds a counter at its own grain. After sampling the keys for skewed cells, the feed
is scanned and shuffled once regardless of the number of checks. The resulting *profile* also
contains the row counts and the sums that the KPI table is built from.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.amounts import metric_totals
from tallygate.functions.text import is_padded
from tallygate.operators.grouping import aggregate_within_cells
from tallygate.operators.kpis import attach_targets
from tallygate.operators.staging import (
    VALIDATION_RULES,
    ValidationRule,
    is_valid,
    quarantine,
    standardize,
    with_month,
)
from tallygate.schema import (
    CELL,
    DAY_KEY,
    BASE_MEASURE_COLUMNS,
    SALES_COLUMNS,
    UNIT_KEY,
)

BLOCKING = "BLOCKING"
WARNING = "WARNING"

# Every raw row is counted in raw_rows and in exactly one of the other counters.
ROW_COUNTS = [
    "raw_rows",
    "staged_rows",
    "rejected_rows",
    "duplicate_rows",
    "unclassified_rows",
]

_BLOCK_COPIES = 10_000
_QUARANTINE_ROWS_PER_TASK = 2_000_000


class CheckScope(Enum):
    """The grain at which a check counts failures."""

    RAW_ROW = auto()
    RAW_REPEAT = auto()
    STAGED_ROW = auto()
    DAY_KEY = auto()
    CELL = auto()


@dataclass(frozen=True)
class Check:
    """A data quality check that counts matches of ``failing`` in the ``counter`` column.

    ``failing`` is a SQL predicate. Row checks may reference the sales columns, and day-key checks
    the ``staged_rows`` count. Cell checks may reference the keys, the measure totals, the row
    counts, ``revenue_target`` and ``target_rows``.
    """

    counter: str
    name: str
    severity: str
    scope: CheckScope
    failing: str


# The eight governed checks, with their display names and in reporting order.
MISSING_DATE = Check(
    "missing_date",
    "raw: missing OrderDate",
    WARNING,
    CheckScope.RAW_ROW,
    "order_date IS NULL",
)
NEGATIVE_REVENUE = Check(
    "negative_revenue",
    "raw: negative Revenue",
    WARNING,
    CheckScope.RAW_ROW,
    "revenue < 0",
)
RAW_REPEATS = Check(
    "raw_repeats", "raw: duplicate rows", WARNING, CheckScope.RAW_REPEAT, "true"
)
NULL_KEYS = Check(
    "null_keys",
    "staging: null keys",
    BLOCKING,
    CheckScope.STAGED_ROW,
    "order_date IS NULL OR region IS NULL OR department IS NULL",
)
STAGED_NEGATIVE_REVENUE = Check(
    "staged_negative_revenue",
    "staging: negative Revenue",
    BLOCKING,
    CheckScope.STAGED_ROW,
    "revenue < 0",
)
DUPLICATE_GRAIN = Check(
    "duplicate_grain",
    "staging: duplicate grain (Date+Region+Department)",
    BLOCKING,
    CheckScope.DAY_KEY,
    "staged_rows > 1",
)
PROFIT_OVER_REVENUE = Check(
    "profit_over_revenue",
    "staging: profit exceeds revenue",
    BLOCKING,
    CheckScope.STAGED_ROW,
    "profit > revenue",
)
MISSING_TARGET = Check(
    "missing_target",
    "targets: region-month without a target",
    WARNING,
    CheckScope.CELL,
    "staged_rows > 0 AND target_rows = 0",
)

CHECKS = (
    MISSING_DATE,
    NEGATIVE_REVENUE,
    RAW_REPEATS,
    NULL_KEYS,
    STAGED_NEGATIVE_REVENUE,
    DUPLICATE_GRAIN,
    PROFIT_OVER_REVENUE,
    MISSING_TARGET,
)
# Blocking checks that source data can fail. STAGED_NEGATIVE_REVENUE only guards the staging logic.
SENDER_CHECKS = (NULL_KEYS, DUPLICATE_GRAIN, PROFIT_OVER_REVENUE)


def distinct_rows(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the feed by trimmed values and ``_padding``, counting raw rows in ``_copies``.

    Raw duplicates are detected before trimming and staged duplicates after it. To share one
    shuffle, a whitespace-padded row is counted under its original keys and also emitted as the
    trimmed row that staging would produce, adding nothing to that row's ``_copies``.
    """
    padding_flags = F.when(is_padded(*UNIT_KEY), F.lit([True, False])).otherwise(
        F.lit([None])
    )
    variants = raw.select(
        *by, *SALES_COLUMNS, F.explode(padding_flags).alias("_as_padded")
    )
    padded_keys = F.when(F.col("_as_padded"), F.struct(*UNIT_KEY))
    standardized = with_month(standardize(variants.withColumn("_padding", padded_keys)))
    keys = [*by, *SALES_COLUMNS, "_padding"]
    raw_count = F.count_if(F.coalesce("_as_padded", F.lit(True))).alias("_copies")
    deduplicated = aggregate_within_cells(
        standardized, lambda df: df.groupBy(*keys, "month").agg(raw_count)
    )
    return deduplicated.drop("month")


def stage_from_distinct(
    distinct: DataFrame, rules: Sequence[ValidationRule] = VALIDATION_RULES
) -> DataFrame:
    """Derive the output of ``staging.stage`` from a feed's ``distinct_rows``."""
    return with_month(
        distinct.filter(is_valid(rules) & F.isnull("_padding")).select(SALES_COLUMNS)
    )


def quarantine_from_distinct(
    distinct: DataFrame, rules: Sequence[ValidationRule], rejected_rows: int
) -> DataFrame:
    """Derive the output of ``staging.quarantine`` from a feed's ``distinct_rows``.

    Duplicates are restored in blocks to distribute a heavily duplicated row across tasks.
    """
    original_keys = {
        name: F.coalesce(F.col("_padding")[name], name) for name in UNIT_KEY
    }
    rejected = quarantine(distinct.filter("_copies > 0"), rules).withColumns(
        original_keys
    )
    blocks = rejected.selectExpr(
        "*", f"explode(sequence(_copies, 1, -{_BLOCK_COPIES})) AS _left"
    )
    copy_index = F.expr(f"explode(sequence(1, least(_left, {_BLOCK_COPIES})))")
    repartitioned = blocks.repartition(rejected_rows // _QUARANTINE_ROWS_PER_TASK + 1)
    return repartitioned.withColumn("_copy", copy_index).select(
        *SALES_COLUMNS, "reason"
    )


def profile_sales(
    raw: DataFrame,
    checks: Sequence[Check],
    rules: Sequence[ValidationRule] = VALIDATION_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute measure totals, row counts, and row and day-key check failures per cell.

    Raw rows are assigned to cells by their trimmed keys, with a null month if they have no date.
    Each ``by`` group is profiled independently.
    """
    return profile_distinct_rows(distinct_rows(raw, by), checks, rules, by)


def profile_distinct_rows(
    distinct: DataFrame,
    checks: Sequence[Check],
    rules: Sequence[ValidationRule],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same profile as ``profile_sales`` from a feed's ``distinct_rows``."""
    row_counters = _compute_row_counters(distinct, checks, rules, by)
    counters = row_counters.drop(*by, *DAY_KEY, *BASE_MEASURE_COLUMNS).columns
    # A cell has at most 31 day keys, so one conditional count per day avoids a shuffle by day key.
    staged_day = F.when(F.col("staged_rows") > 0, F.dayofmonth("order_date"))
    daily_counts_sql = ", ".join(
        f"count_if(_staged_day = {day})" for day in range(1, 32)
    )
    failing_days = {
        check.counter: F.expr(f"size(filter(_per_day, staged_rows -> {check.failing}))")
        for check in checks
        if check.scope is CheckScope.DAY_KEY
    }
    return (
        with_month(row_counters.withColumn("_staged_day", staged_day))
        .groupBy(*by, *CELL)
        .agg(
            *metric_totals(),
            *_sum_counters(counters),
            F.expr(f"array_remove(array({daily_counts_sql}), 0)").alias("_per_day"),
        )
        .withColumns(failing_days)
        .drop("_per_day")
    )


def check_against_plan(
    sales_profile: DataFrame, targets: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Join targets to a sales profile and add the cell-level check counters."""
    return attach_targets(sales_profile, targets).withColumns(
        _failure_indicators(checks, CheckScope.CELL)
    )


def profile_cells(
    raw: DataFrame,
    targets: DataFrame,
    checks: Sequence[Check] = CHECKS,
    rules: Sequence[ValidationRule] = VALIDATION_RULES,
) -> DataFrame:
    """Build the full profile of a feed and its targets, with one row per cell."""
    return check_against_plan(profile_sales(raw, checks, rules), targets, checks)


def summarize_profile(
    profile: DataFrame, checks: Sequence[Check] = CHECKS, by: Sequence[str] = ()
) -> DataFrame:
    """Sum a cell profile's row counts, ``kpi_rows`` and check counters, overall or per group."""
    return profile.groupBy(*by).agg(*summary_aggregates(checks))


def summary_aggregates(checks: Sequence[Check]) -> list[Column]:
    """Return the aggregate expressions used by ``summarize_profile``."""
    kpi_rows = F.expr("count(IF(staged_rows > 0, 1, NULL)) AS kpi_rows")
    return [
        *_sum_counters(ROW_COUNTS),
        kpi_rows,
        *_sum_counters([check.counter for check in checks]),
    ]


def build_check_results(
    totals: DataFrame, checks: Sequence[Check] = CHECKS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``summarize_profile`` output to one row per check, retaining the ``keep`` columns."""
    results = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            F.col(check.counter).alias("failed_rows"),
            (F.col(check.counter) == 0).alias("passed"),
        )
        for ordinal, check in enumerate(checks, start=1)
    ]
    return totals.select(F.inline(F.array(*results)), *keep)


def run_checks(
    raw: DataFrame,
    targets: DataFrame,
    checks: Sequence[Check] = CHECKS,
    rules: Sequence[ValidationRule] = VALIDATION_RULES,
) -> DataFrame:
    """Run the checks and return one result row per check."""
    return build_check_results(
        summarize_profile(profile_cells(raw, targets, checks, rules), checks), checks
    )


def failures_by_region(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Return failed checks by month and region. The counts sum to the ``run_checks`` totals."""
    keys = ["month", "region"]
    results = build_check_results(
        summarize_profile(profile_cells(raw, targets), by=keys), keep=keys
    )
    return results.filter(~F.col("passed")).select(
        *keys, "check_name", "severity", "failed_rows"
    )


def reconcile_row_counts(raw: DataFrame) -> DataFrame:
    """Return a single row with the raw row counts by outcome and the resulting KPI row count."""
    return summarize_profile(profile_sales(raw, checks=()), checks=())


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Run the blocking checks on each delivery independently."""
    counters = [check.counter for check in SENDER_CHECKS]
    records = deliveries.select("record_id", "delivery_id", *SALES_COLUMNS).distinct()
    return (
        profile_sales(records, SENDER_CHECKS, by=["delivery_id"])
        .withColumnRenamed("raw_rows", "records")
        .groupBy("delivery_id")
        .agg(*_sum_counters(["records", "rejected_rows", "staged_rows", *counters]))
        .withColumn("passed", all_checks_pass(SENDER_CHECKS))
    )


def all_checks_pass(checks: Sequence[Check]) -> Column:
    """Return a predicate that is true when every check has zero failures."""
    return reduce(and_, [F.col(check.counter) == 0 for check in checks])


def _compute_row_counters(
    distinct: DataFrame,
    checks: Sequence[Check],
    rules: Sequence[ValidationRule],
    by: Sequence[str],
) -> DataFrame:
    """Compute row and failure counts per distinct row. Measures are null unless it is staged."""
    raw_count = F.col("_copies")
    valid = is_valid(rules)
    is_staged = valid & F.col("_padding").isNull()
    staged_rows = _indicator(is_staged)
    counters = {
        "raw_rows": raw_count,
        "staged_rows": staged_rows,
        "rejected_rows": _indicator(~valid) * raw_count,
        "duplicate_rows": _indicator(valid) * raw_count - staged_rows,
        "unclassified_rows": _indicator(valid.isNull()) * raw_count,
    }
    weights = {
        CheckScope.RAW_ROW: raw_count,
        CheckScope.RAW_REPEAT: F.greatest(raw_count - 1, F.lit(0)),
        CheckScope.STAGED_ROW: staged_rows,
    }
    for scope, weight in weights.items():
        counters |= {
            name: failed * weight
            for name, failed in _failure_indicators(checks, scope).items()
        }
    return distinct.select(
        *by,
        *DAY_KEY,
        *[F.when(is_staged, F.col(name)).alias(name) for name in BASE_MEASURE_COLUMNS],
        *[count.alias(name) for name, count in counters.items()],
    )


def _failure_indicators(
    checks: Sequence[Check], scope: CheckScope
) -> dict[str, Column]:
    in_scope = [check for check in checks if check.scope is scope]
    return {check.counter: _indicator(F.expr(check.failing)) for check in in_scope}


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _sum_counters(counters: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counters]
