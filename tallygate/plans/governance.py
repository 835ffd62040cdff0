"""Governance jobs for the KPI catalog, definition changes, issue tracking and certified data."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.concurrency import run_concurrently
from tallygate.operators import governance
from tallygate.operators.issues import issue_log, issues_by_owner
from tallygate.operators.joins import lookup
from tallygate.operators.kpis import attach_targets, cell_totals, compute_cell_kpis
from tallygate.operators.measures import REVENUE
from tallygate.operators.staging import stage
from tallygate.plans.access import CALLERS
from tallygate.plans.support import cast_output_types, publications
from tallygate.refresh.certified import CertifiedData
from tallygate.refresh.full import refresh
from tallygate.refresh.scheduled import attempt_refresh
from tallygate.sources.records import from_records
from tallygate.sources.stored_table import VersionedTable
from tallygate.sources.tables import Tables
from tallygate.storage import SharedPath, checkpoint, resolve_output_folder

REVENUE_WITH_ORDERS = governance.KpiProposal(
    replace(REVENUE, definition="Sum of recognized sales revenue on days with orders"),
    aggregate="sum(IF(order_count > 0, revenue, 0))",
)

_ROWS_BY_MONTH = """
    SELECT month,
           count_if(dataset = 'staged') AS staged_rows,
           count_if(dataset = 'rejected') AS rejected_rows,
           count_if(dataset = 'kpi') AS kpi_rows
    FROM (
        SELECT 'staged' AS dataset, month FROM stg_sales_ops
        UNION ALL SELECT 'rejected', date_format(order_date, 'yyyy-MM') FROM stg_rejected
        UNION ALL SELECT 'kpi', month FROM fact_kpi_monthly
        UNION ALL SELECT 'target', month FROM kpi_targets
    )
    GROUP BY month
"""
_ANSWER_SCHEMA = """user_email string, month string, certified_run int, staged_rows bigint,
    rejected_rows bigint, kpi_rows bigint, revenue double, profit double, order_count bigint,
    profit_margin double, revenue_per_order double, revenue_target double,
    revenue_attainment double"""


def kpi_catalog_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the KPI catalog and validate KPIs against its rules, with target revisions appended."""
    tables = Tables(spark, data_dir)
    entries = from_records(
        spark, governance.build_catalog_entries(), governance.CATALOG_SCHEMA
    )
    catalog = VersionedTable(
        resolve_output_folder(spark, output_dir) / "kpi_catalog"
    ).replace(entries)
    totals = cell_totals(stage(tables.sales))
    cells = checkpoint(attach_targets(totals, tables.targets_with_revisions))
    return catalog.read().join(
        governance.validate_kpis(compute_cell_kpis(cells), cells), "kpi"
    )


def kpi_definition_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    proposal: governance.KpiProposal = REVENUE_WITH_ORDERS,
) -> DataFrame:
    """Write the approved and proposed KPI definitions and return the values that would change."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "proposal"
    definitions = from_records(
        spark, proposal.definitions(), governance.DEFINITIONS_SCHEMA
    )
    changes = from_records(spark, proposal.change_log(), governance.CHANGE_LOG_SCHEMA)
    VersionedTable(folder / "definitions").replace(definitions)
    VersionedTable(folder / "change_log").replace(changes)
    return cast_output_types(
        governance.compute_proposal_impact(
            stage(tables.sales), tables.targets, proposal
        )
    )


def quality_issue_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each invalid row with its owner and mark it resolved once a valid record arrives."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    log_table = VersionedTable(folder / "issues").replace(
        issue_log(tables.sales, tables.deliveries)
    )
    VersionedTable(folder / "issues_by_owner").replace(
        issues_by_owner(log_table.read())
    )
    return cast_output_types(log_table.read())


def self_service_certified(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    emails: Sequence[str] = CALLERS,
) -> DataFrame:
    """Refresh without and then with deliveries, and query the last published run for each user."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    output, certified_run = publications(spark, folder.path), None
    for run_number, sales in enumerate(
        [tables.sales, tables.sales_with_deliveries], start=1
    ):
        if attempt_refresh(
            partial(refresh, tables.sources._replace(sales=sales), output)
        ).published:
            certified_run = run_number

    results = [from_records(spark, [], _ANSWER_SCHEMA)]
    if certified_run:
        user_datasets = [
            CertifiedData.current(output, email) for email in dict.fromkeys(emails)
        ]
        export_tasks = [
            partial(_export_months, data, certified_run, folder)
            for data in user_datasets
        ]
        results += run_concurrently(spark, export_tasks)
    return reduce(DataFrame.unionByName, results)


def _export_months(
    data: CertifiedData, certified_run: int, folder: SharedPath
) -> DataFrame:
    monthly_summary = lookup(
        data.sql(_ROWS_BY_MONTH), data.evaluate(by=["month"]), ["month"]
    )
    metadata_columns = {
        "user_email": F.lit(data.email),
        "certified_run": F.lit(certified_run),
    }
    user_folder = folder / "exports" / f"for-{quote(data.email, safe='@')}"
    return cast_output_types(
        data.export(monthly_summary.withColumns(metadata_columns), user_folder)
    )
