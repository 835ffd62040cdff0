"""The full refresh: read the sources once and publish only if both gates pass."""

import time
from collections.abc import Callable, Mapping
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.concurrency import run_concurrently
from tallygate.observation import run_with_observation
from tallygate.operators import quality, reports
from tallygate.operators.grouping import sort_partitions_by_unit
from tallygate.operators.kpis import (
    KPI_DATASET,
    STAGED_VIEW,
    TARGETS_VIEW,
    compute_cell_kpis,
)
from tallygate.operators.measures import ANALYTICS, DATA_ENGINEERING
from tallygate.operators.security import grants
from tallygate.refresh.gates import DEFAULT_GATES, GateResults, PublicationGates
from tallygate.refresh.publication import (
    GRANTS_TABLE,
    KPI_EXTRACT,
    QUARANTINE_TABLE,
    Publication,
)
from tallygate.schema import SALES_COLUMNS
from tallygate.session import limit_task_input_size, scale_shuffle_partitions
from tallygate.sources.csv_drop import load_feeds
from tallygate.sources.feeds import FEEDS, Sources
from tallygate.sources.records import from_records
from tallygate.storage import SharedPath, Workspace, checkpoint

REFUSED_FILES_TABLE = "refused_files"
QUALITY_PANEL = "quality_panel"
# Maps each report to its source dataset and owning team.
REPORTS = {
    KPI_EXTRACT: (KPI_DATASET, ANALYTICS),
    "headline": (KPI_DATASET, ANALYTICS),
    "monthly_vs_target": (KPI_DATASET, ANALYTICS),
    "region_scorecard": (KPI_DATASET, ANALYTICS),
    "dashboard": (KPI_DATASET, ANALYTICS),
    QUALITY_PANEL: ("refresh_log", DATA_ENGINEERING),
}

# DataFrame builders by table name. Planning is deferred to the thread that writes each table.
Builders = Mapping[str, Callable[[], DataFrame]]


class DraftPublication(NamedTuple):
    """An uncommitted publication: its tables are written, but not the log that makes it current."""

    publication: Publication
    findings: GateResults
    seals: dict[str, dict]

    def commit(
        self, started: float, refreshed_at: datetime | None = None
    ) -> GateResults:
        """Write the provenance and log. ``started`` is the run's ``time.monotonic`` start time."""
        timestamp = (
            (refreshed_at or datetime.now(UTC))
            .astimezone(UTC)
            .isoformat(timespec="seconds")
        )
        run_metadata = {
            "first_month": self.seals[KPI_DATASET]["first_month"],
            "last_month": self.seals[KPI_DATASET]["last_month"],
            "refreshed_at": timestamp,
            "staged_rows": self.findings.staged_rows,
            "rejected_rows": self.findings.rejected_rows,
            "reconciled": self.findings.reconciliation.passed,
        }

        def write_provenance(report: str, dataset: str, owner: str) -> None:
            row_count = self.seals[report]["row_count"]
            report_metadata = {
                "report": report,
                "dataset": dataset,
                "owner": owner,
                "report_rows": row_count,
            }
            self.publication.write_provenance(report, report_metadata | run_metadata)

        spark = self.publication.folder.spark
        fingerprints = list(self.seals.values())
        run_concurrently(
            spark,
            [partial(write_provenance, name, *spec) for name, spec in REPORTS.items()],
        )
        self.publication.write_log(
            self.findings, fingerprints, timestamp, time.monotonic() - started
        )
        return self.findings


def refresh(
    sources: Sources,
    output: SharedPath,
    gates: PublicationGates = DEFAULT_GATES,
    refreshed_at: datetime | None = None,
) -> GateResults:
    """Publish the sources' KPIs to ``output``, or raise a ``GateError`` and write nothing.

    ``refreshed_at`` sets the publication timestamp and defaults to the current time.
    """
    started = time.monotonic()
    return draft_publication(sources, output, gates).commit(started, refreshed_at)


def refresh_from_drop(
    raw_lines: DataFrame,
    output: SharedPath,
    gates: PublicationGates = DEFAULT_GATES,
    started: float | None = None,
) -> GateResults:
    """Refresh from unparsed files, skipping malformed ones.

    Rejected files are recorded alongside the publications, so their senders can be notified even
    when a gate fails. Pass ``started`` if reading the lines began before this call.
    """
    started = started or time.monotonic()
    feed_dfs = load_feeds(raw_lines, FEEDS, output / REFUSED_FILES_TABLE)
    sources = Sources(*(df.drop("file_id", "line_no") for df in feed_dfs))
    return draft_publication(sources, output, gates).commit(started)


def draft_publication(
    sources: Sources, output: SharedPath, gates: PublicationGates = DEFAULT_GATES
) -> DraftPublication:
    """Run a refresh without writing the log that commits the publication.

    Each source is read exactly once, before the gates run. The published data therefore matches
    the validated data, even if a source changes during the run.
    """
    spark = output.spark
    with limit_task_input_size(spark), Workspace(spark, "refresh") as workspace:
        load_tasks = [
            lambda: workspace.store(
                sort_partitions_by_unit(sources.sales.select(SALES_COLUMNS))
            ),
            lambda: workspace.store(sources.targets),
            lambda: workspace.store(sources.access),
        ]
        sales, targets, access = run_concurrently(spark, load_tasks)
        with scale_shuffle_partitions(spark, sales.count()):
            distinct_sales = workspace.store(
                sort_partitions_by_unit(quality.distinct_rows(sales))
            )
            cell_profile, totals = run_with_observation(
                gates.profile(distinct_sales, targets), gates.totals(), checkpoint
            )
            gate_results = gates.judge(totals)
            rejected_count = gate_results.rejected_rows
            supporting_builders = {
                STAGED_VIEW: lambda: quality.stage_from_distinct(
                    distinct_sales, gates.rules
                ),
                QUARANTINE_TABLE: lambda: quality.quarantine_from_distinct(
                    distinct_sales, gates.rules, rejected_count
                ),
                TARGETS_VIEW: lambda: targets,
                GRANTS_TABLE: lambda: grants(access),
            }
            kpis = compute_cell_kpis(cell_profile.filter("staged_rows > 0"))
            return write_outputs(kpis, gate_results, supporting_builders, output)


def write_outputs(
    kpis: DataFrame,
    gate_results: GateResults,
    supporting_builders: Builders,
    output: SharedPath,
) -> DraftPublication:
    """Write validated KPI rows, their reports and the supporting tables as a new publication."""
    spark = output.spark
    publication = Publication.begin(output)
    period_aggregates = [
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    ]

    def write_table(name: str, build: Callable[[], DataFrame]) -> dict:
        return publication.write_table(
            name, build(), period_aggregates if name == KPI_DATASET else ()
        )

    def write_tables(builders: Builders) -> list[dict]:
        return run_concurrently(
            spark, [partial(write_table, *item) for item in builders.items()]
        )

    table_builders = {
        KPI_EXTRACT: lambda: kpis,
        KPI_DATASET: lambda: kpis,
        QUALITY_PANEL: lambda: _build_quality_panel(spark, gate_results),
        **supporting_builders,
    }
    write_tasks = [
        lambda: write_tables(reports.prepare_dashboard_builders(kpis)),
        lambda: write_tables(table_builders),
    ]
    fingerprints = {
        result["name"]: result
        for results in run_concurrently(spark, write_tasks)
        for result in results
    }
    return DraftPublication(publication, gate_results, fingerprints)


def _build_quality_panel(spark: SparkSession, gate_results: GateResults) -> DataFrame:
    summary = asdict(gate_results)
    records = [
        {"ordinal": ordinal, **check, **summary}
        for ordinal, check in enumerate(summary.pop("quality_checks"), start=1)
    ]
    schema = """ordinal int, check_name string, severity string, failed_rows bigint, passed boolean,
        raw_rows bigint, staged_rows bigint, rejected_rows bigint, duplicate_rows bigint,
        unclassified_rows bigint, kpi_rows bigint"""
    panel = reports.quality_panel(from_records(spark, records, schema))
    return panel.select("*", *reports.row_count_labels())
