"""The data quality and reconciliation gates that a feed must pass before it is published."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame

from tallygate.functions.amounts import total
from tallygate.operators import quality
from tallygate.operators.kpis import apply_target_fanout
from tallygate.operators.reconciliation import TOLERANCE
from tallygate.operators.staging import VALIDATION_RULES, ValidationRule

PUBLISHED = "published"
_COUNT_FIELDS = [*quality.ROW_COUNTS, "kpi_rows"]


@dataclass(frozen=True)
class CheckResult:
    check_name: str
    severity: str
    failed_rows: int
    passed: bool


@dataclass(frozen=True)
class ReconciliationResult:
    staged_revenue: Decimal | None
    published_revenue: Decimal | None
    passed: bool


@dataclass(frozen=True)
class GateResults:
    """A feed's row counts and check results. Reconciliation requires a passing quality gate."""

    raw_rows: int
    staged_rows: int
    rejected_rows: int
    duplicate_rows: int
    unclassified_rows: int
    kpi_rows: int
    quality_checks: tuple[CheckResult, ...]
    reconciliation: ReconciliationResult | None = None

    @property
    def blocking_failures(self) -> list[CheckResult]:
        blocking = (
            check for check in self.quality_checks if check.severity == quality.BLOCKING
        )
        return [check for check in blocking if not check.passed]


class GateError(RuntimeError):
    """A gate failed, aborting the refresh before anything was written."""

    outcome: ClassVar[str]

    def __init__(self, cause: str, gate_results: GateResults):
        super().__init__(cause)
        self.findings = gate_results


class QualityGateError(GateError):
    """At least one blocking check failed."""

    outcome = "quality_failed"


class ReconciliationError(GateError):
    """KPI revenue does not reconcile with staged revenue."""

    outcome = "reconciliation_failed"


@dataclass(frozen=True)
class PublicationGates:
    """The conditions for publishing: no blocking check fails, and revenue reconciles."""

    rules: tuple[ValidationRule, ...] = VALIDATION_RULES
    checks: tuple[quality.Check, ...] = quality.CHECKS
    tolerance: Decimal = TOLERANCE

    def profile(self, distinct_sales: DataFrame, targets: DataFrame) -> DataFrame:
        """Aggregate distinct sales rows and targets into one row of quality metrics per cell."""
        sales_profile = quality.profile_distinct_rows(
            distinct_sales, self.checks, self.rules
        )
        return quality.check_against_plan(sales_profile, targets, self.checks)

    def totals(self) -> list[Column]:
        """Return the aggregates over a ``profile`` that both gates evaluate."""
        return [
            *quality.summary_aggregates(self.checks),
            total("revenue").alias("staged_revenue"),
            total(apply_target_fanout("revenue")).alias("published_revenue"),
        ]

    def judge(self, totals: Mapping[str, int | Decimal | None]) -> GateResults:
        """Check ``totals`` for quality, then reconciliation. Raise a ``GateError`` on failure."""
        check_results = tuple(
            CheckResult(check.name, check.severity, failed_rows, failed_rows == 0)
            for check, failed_rows in (
                (check, int(totals[check.counter])) for check in self.checks
            )
        )
        gate_results = GateResults(
            **{name: int(totals[name]) for name in _COUNT_FIELDS},
            quality_checks=check_results,
        )
        if failures := gate_results.blocking_failures:
            details = "; ".join(
                f"{check.check_name} ({check.failed_rows})" for check in failures
            )
            raise QualityGateError(f"blocking checks failed: {details}", gate_results)
        return self._reconciled(
            gate_results, totals["staged_revenue"], totals["published_revenue"]
        )

    def _reconciled(
        self, gate_results: GateResults, staged: Decimal, published: Decimal
    ) -> GateResults:
        if not gate_results.staged_rows:
            raise ReconciliationError(
                "no row was staged, so there is no revenue to publish",
                replace(
                    gate_results, reconciliation=ReconciliationResult(None, None, False)
                ),
            )
        passed = abs(published - staged) < self.tolerance
        gate_results = replace(
            gate_results, reconciliation=ReconciliationResult(staged, published, passed)
        )
        if not passed:
            raise ReconciliationError(
                f"revenue does not reconcile: {staged} is staged, {published} would be published",
                gate_results,
            )
        return gate_results


DEFAULT_GATES = PublicationGates()
