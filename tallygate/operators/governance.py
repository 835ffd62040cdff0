"""KPI catalog governance: catalog entries, KPI validation and change impact analysis."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import lookup
from tallygate.operators.kpis import attach_targets, apply_target_fanout
from tallygate.operators.measures import MEASURES, TARGET, Grain, Measure
from tallygate.schema import CELL, BASE_MEASURE_COLUMNS, MONEY_TOTAL

CATALOG_SCHEMA = """kpi string, definition string, owner string, grain string, lineage string,
    refresh_expectation string, validation_rule string"""
DEFINITIONS_SCHEMA = f"version string, formula string, {CATALOG_SCHEMA}"
CHANGE_LOG_SCHEMA = "kpi string, owner string, change string"
APPROVED, PROPOSED = "approved", "proposed"

_GRAINS = {Grain.DAY: "Date/Region/Department", Grain.MONTH: "Month/Region/Department"}


class CatalogError(ValueError):
    """Raised when a KPI is not in the catalog or is missing required metadata."""


def build_catalog_entries(
    catalog: Sequence[Measure] = MEASURES,
) -> list[dict[str, str]]:
    """Build a catalog entry for each KPI. Raises ``CatalogError`` if an entry is incomplete."""
    source_columns = {m.name: f"{m.source}.{m.name}" for m in catalog if m.source}
    entries = []
    for kpi in _get_kpis(catalog):
        lineage = [source_columns.get(name) for name in kpi.inputs]
        entry = {
            "kpi": kpi.title,
            "definition": kpi.definition,
            "owner": kpi.owner,
            "grain": _GRAINS[kpi.grain],
            "lineage": ",".join(sorted(lineage)) if all(lineage) else None,
            "refresh_expectation": kpi.refresh_expectation,
            "validation_rule": kpi.validation and kpi.validation.rule,
        }
        if missing := [
            field for field, text in entry.items() if not (text or "").strip()
        ]:
            raise CatalogError(f"{kpi.title} lacks its {', '.join(missing)}")
        entries.append(entry)
    return entries


def validate_kpis(
    candidate: DataFrame, cells: DataFrame, catalog: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Validate a candidate KPI table and return the checked and failed row counts per KPI.

    ``cells`` holds the expected cell totals with their targets attached.
    """
    expected = cells.select(
        *CELL, F.struct(*BASE_MEASURE_COLUMNS, TARGET.name).alias("truth")
    )
    outcomes = [
        F.struct(
            F.lit(kpi.title).alias("kpi"),
            F.count("*").alias("checked_rows"),
            F.count_if(~_meets_rule(kpi)).alias("failed_rows"),
        )
        for kpi in _get_kpis(catalog)
    ]
    totals = lookup(candidate, expected, CELL).agg(F.array(*outcomes).alias("outcomes"))
    return totals.select(F.inline("outcomes")).withColumn(
        "passed", F.col("failed_rows") == 0
    )


@dataclass(frozen=True)
class KpiProposal:
    """A proposed ``kpi`` definition to replace the catalog KPI of the same name.

    For an additive KPI, ``aggregate`` is the SQL that computes it from a cell's staged rows.
    """

    kpi: Measure
    aggregate: str | None = None

    def __post_init__(self) -> None:
        if self.kpi.name not in {kpi.name for kpi in _get_kpis(MEASURES)}:
            raise CatalogError(f"{self.kpi.name} is not a catalogued KPI")
        build_catalog_entries(self.catalog(PROPOSED))

    def catalog(self, version: str) -> list[Measure]:
        """Return all measures in the approved or proposed version of the catalog."""
        overrides = {self.kpi.name: self.kpi} if version == PROPOSED else {}
        return [overrides.get(measure.name, measure) for measure in MEASURES]

    def formula(self, kpi: Measure, version: str) -> str:
        if kpi.quotient:
            return " / ".join(kpi.quotient)
        is_changed = version == PROPOSED and kpi.name == self.kpi.name
        return self.aggregate if is_changed and self.aggregate else f"sum({kpi.name})"

    def definitions(self) -> list[dict[str, str]]:
        """Return the catalog entries and formulas for both versions."""
        return [
            {"version": version, "formula": self.formula(kpi, version), **entry}
            for version in (APPROVED, PROPOSED)
            for catalog in [self.catalog(version)]
            for kpi, entry in zip(_get_kpis(catalog), build_catalog_entries(catalog))
        ]

    def change_log(self) -> list[dict[str, str]]:
        """List the changed KPI and its dependents, with the owners who must approve the change."""
        return [
            {
                "kpi": kpi.title,
                "owner": kpi.owner,
                "change": (
                    "redefined" if kpi is self.kpi else f"follows {self.kpi.title}"
                ),
            }
            for kpi in self.catalog(PROPOSED)
            if self.kpi.name in (kpi.name, *kpi.inputs)
        ]


def compute_proposal_impact(
    staged: DataFrame, targets: DataFrame, proposal: KpiProposal
) -> DataFrame:
    """Return the KPI values a proposal changes per cell, computing both versions in one pass."""

    def kpi_value(kpi: Measure, version: str) -> Column:
        inputs = [
            F.col(c) if c == TARGET.name else apply_target_fanout(f"{version}_{c}")
            for c in kpi.inputs
        ]
        return kpi.of(*inputs) if kpi.quotient else inputs[0]

    aggregates = [
        F.expr(proposal.formula(kpi, version))
        .cast(MONEY_TOTAL)
        .alias(f"{version}_{kpi.name}")
        for version in (APPROVED, PROPOSED)
        for kpi in _get_kpis(proposal.catalog(version))
        if not kpi.quotient
    ]
    comparisons = [
        F.struct(
            F.lit(old.title).alias("kpi"),
            F.lit(old.owner).alias("owner"),
            kpi_value(old, APPROVED).cast("decimal(38,6)").alias("approved_value"),
            kpi_value(new, PROPOSED).cast("decimal(38,6)").alias("proposed_value"),
        )
        for old, new in zip(_get_kpis(MEASURES), _get_kpis(proposal.catalog(PROPOSED)))
        if proposal.kpi.name in (new.name, *new.inputs)
    ]
    cells = attach_targets(staged.groupBy(CELL).agg(*aggregates), targets)
    compared = cells.select(*CELL, F.inline(F.array(*comparisons)))
    return compared.filter("NOT approved_value <=> proposed_value")


def _get_kpis(catalog: Sequence[Measure]) -> list[Measure]:
    return [measure for measure in catalog if measure.name != TARGET.name]


def _meets_rule(kpi: Measure) -> Column:
    """Check a KPI value against the expected value from ``truth``. Null matches only null."""
    actual = F.col(kpi.name)
    inputs = [F.col("truth")[name] for name in kpi.inputs]
    is_equal = actual.eqNullSafe(kpi.of(*inputs) if kpi.quotient else inputs[0])
    if kpi.validation.tolerance is None:
        return is_equal
    # Cross-multiply instead of dividing to keep the comparison exact.
    numerator, denominator = inputs if kpi.quotient else (inputs[0], F.lit(1))
    abs_diff = F.abs(F.try_multiply(actual, denominator) - numerator)
    is_close = (denominator != 0) & (
        abs_diff <= F.abs(denominator) * kpi.validation.tolerance
    )
    return is_equal | F.coalesce(is_close, F.lit(False))
