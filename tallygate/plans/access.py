"""Jobs that serve KPIs with row-level security and audit access grants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators import security
from tallygate.operators.staging import stage
from tallygate.plans.support import build_ungated_kpis, cast_output_types
from tallygate.session import limit_task_input_size
from tallygate.sources.secured_table import SecuredTable
from tallygate.sources.tables import Tables
from tallygate.storage import resolve_output_folder

# Default users: a regional manager, the head of finance, and a user with no grants.
CALLERS = (
    "online.lead@corp.example",
    "finance.chief@corp.example",
    "visitor@corp.example",
)


def rls_user_kpis(
    spark: SparkSession, data_dir: str, emails: Sequence[str] = CALLERS
) -> DataFrame:
    """Return the KPI rows for each user's granted regions, numbered in report order."""
    tables = Tables(spark, data_dir)
    return cast_output_types(
        security.get_kpis_for_users(build_ungated_kpis(tables), tables.access, emails)
    )


def rls_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user totals without exposing sales or targets from other regions."""
    tables = Tables(spark, data_dir)
    totals = security.compute_measures_by_user(
        stage(tables.sales), tables.targets, tables.access
    )
    return cast_output_types(totals)


def rls_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard per user, since the company-wide dashboard exposes every region."""
    tables = Tables(spark, data_dir)
    return security.build_dashboards_by_user(build_ungated_kpis(tables), tables.access)


def rls_entitlement_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write KPI rows keyed by user email, for tools that can only filter by email."""
    tables = Tables(spark, data_dir)
    table = SecuredTable(resolve_output_folder(spark, output_dir) / "entitlements")
    with limit_task_input_size(spark):
        table.replace(security.entitlements(build_ungated_kpis(tables), tables.access))
    return cast_output_types(table.read_all())


def rls_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check authorization for each logged request and aggregate the rows it can access."""
    tables = Tables(spark, data_dir)
    results = security.evaluate_access_requests(
        tables.requests, tables.access, stage(tables.sales)
    )
    return cast_output_types(results)


def rls_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid or duplicate grants, and regions that no user can access."""
    tables = Tables(spark, data_dir)
    return security.audit_access(tables.access, stage(tables.sales))


def rls_access_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each region request against the grants in effect at request time."""
    tables = Tables(spark, data_dir)
    return security.evaluate_access_as_of_request(
        tables.requests, tables.access, tables.access_changes
    )
