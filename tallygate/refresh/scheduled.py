"""Scheduler entry points: refresh from an input folder to an output folder and return a status."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from tallygate.refresh.full import draft_publication, refresh_from_drop
from tallygate.refresh.gates import PUBLISHED, GateResults, GateError
from tallygate.sources.csv_drop import read_lines
from tallygate.sources.csv_files import read_source_folder
from tallygate.storage import SharedPath

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshStatus:
    """The outcome of a refresh, with the ``cause`` if a gate failed."""

    outcome: str
    findings: GateResults
    cause: str | None = None

    @property
    def published(self) -> bool:
        return self.outcome == PUBLISHED

    @property
    def exit_code(self) -> int:
        return 0 if self.published else 1

    def report(self) -> str:
        """Format the outcome, row counts, checks and reconciliation as a readable summary."""
        results = self.findings
        lines = [
            (
                f"Stopped: {self.cause}"
                if self.cause
                else f"Published {results.kpi_rows:,} KPI rows"
            ),
            f"{results.raw_rows:,} raw rows: {results.staged_rows:,} staged, "
            f"{results.rejected_rows:,} rejected, {results.duplicate_rows:,} duplicates, "
            f"{results.unclassified_rows:,} unclassified",
        ]
        for check in results.quality_checks:
            check_status = "ok" if check.passed else check.severity
            lines.append(f"{check_status:<9}{check.check_name}: {check.failed_rows:,}")
        if (totals := results.reconciliation) and results.staged_rows:
            lines.append(
                f"Revenue: {totals.staged_revenue:,} staged, {totals.published_revenue:,} in KPIs"
            )
        return "\n".join(lines)


def attempt_refresh(refresh_fn: Callable[[], GateResults]) -> RefreshStatus:
    """Run a refresh and log its outcome. Gate failures are returned as a status, not raised."""
    try:
        status = RefreshStatus(PUBLISHED, refresh_fn())
    except GateError as error:
        status = RefreshStatus(error.outcome, error.findings, str(error))
    logger.log(logging.INFO if status.published else logging.ERROR, status.report())
    return status


def run_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    refreshed_at: datetime | None = None,
) -> RefreshStatus:
    """Refresh from the three CSV sources in ``source_dir`` and publish to ``output_dir``."""
    started = time.monotonic()
    sources = read_source_folder(SharedPath(spark, source_dir))
    output = SharedPath(spark, output_dir)
    return attempt_refresh(
        lambda: draft_publication(sources, output).commit(started, refreshed_at)
    )


def run_drop_refresh(
    spark: SparkSession, drop_dir: str, output_dir: str
) -> RefreshStatus:
    """Refresh from a drop folder that has one subfolder of incoming files per feed."""
    started = time.monotonic()
    raw_lines = read_lines(SharedPath(spark, drop_dir))
    return attempt_refresh(
        lambda: refresh_from_drop(
            raw_lines, SharedPath(spark, output_dir), started=started
        )
    )
