"""Row-level security that restricts each user to their granted regions.

Emails and regions must match exactly, wildcards are not supported, and access is denied by default.
These functions filter rows but do not authenticate users. The caller must verify the email, and
anyone with read access to the underlying files can bypass the filters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.amounts import total
from tallygate.operators.joins import lookup, salted_lookup
from tallygate.operators.kpis import cell_totals, report_order
from tallygate.operators.measures import (
    union_sales_and_targets,
    measure_aggregates,
    measure_columns,
)
from tallygate.operators.ordering import with_position, with_previous
from tallygate.operators.reports import dashboard, aggregate_by_region_month
from tallygate.schema import GRANT_KEY
from tallygate.storage import checkpoint


def grants(access: DataFrame) -> DataFrame:
    """Return the distinct (user, region) pairs in an access mapping, excluding any with nulls."""
    return access.select(GRANT_KEY).dropna().distinct()


def get_allowed_scopes(access: DataFrame) -> DataFrame:
    """Return each user's granted regions, plus a null region that represents all of them."""
    scope = F.explode(F.array("region", F.lit(None))).alias("region")
    scopes = access.dropna(subset=GRANT_KEY).select("user_email", scope).distinct()
    return scopes.withColumn("allowed", F.lit(True))


def filter_by_user_access(df: DataFrame, access: DataFrame, email: str) -> DataFrame:
    """Filter any DataFrame with a ``region`` column to the user's granted regions."""
    regions = access.filter(F.col("user_email") == F.lit(email)).select("region")
    return lookup(df, regions.dropna().distinct(), ["region"], "left_semi")


def kpis_for_user(kpis: DataFrame, access: DataFrame, email: str) -> DataFrame:
    """Return the KPI rows a user can access, in report order."""
    return filter_by_user_access(kpis, access, email).orderBy(report_order())


def entitlements(kpis: DataFrame, access: DataFrame) -> DataFrame:
    """Return each KPI row once per authorized user."""
    user_kpis = salted_lookup(
        kpis, grants(access), ["region"], ["month", "department"], "inner"
    )
    return user_kpis.select("user_email", *kpis.columns)


def get_kpis_for_users(
    kpis: DataFrame, access: DataFrame, emails: Sequence[str]
) -> DataFrame:
    """Return KPI rows for multiple users in one pass, numbered per user in report order."""
    user_grants = grants(access.filter(F.col("user_email").isin(list(emails))))
    user_kpis = lookup(kpis, user_grants, ["region"], "inner")
    numbered = with_position(user_kpis, ["user_email"], report_order())
    return numbered.select("user_email", "position", *kpis.columns)


def compute_measures_by_user(
    staged: DataFrame, targets: DataFrame, access: DataFrame
) -> DataFrame:
    """Compute all measures per user, restricting both sales and targets to granted regions."""
    region_totals = (
        union_sales_and_targets(staged, targets)
        .groupBy("region")
        .agg(*measure_aggregates())
    )
    return (
        lookup(grants(access), region_totals, ["region"])
        .groupBy("user_email")
        .agg(F.count("*").alias("regions"), *measure_aggregates())
        .select("user_email", "regions", *measure_columns())
    )


def build_dashboards_by_user(kpis: DataFrame, access: DataFrame) -> DataFrame:
    """Build an executive dashboard for each user from the KPI rows they can access."""
    user_kpis = lookup(
        grants(access), aggregate_by_region_month(kpis), ["region"], "inner"
    )
    return dashboard(user_kpis, per=["user_email"])


def evaluate_access_requests(
    requests: DataFrame, access: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return whether each request is allowed, with the count and totals of its visible rows.

    Totals are pre-aggregated by region for requests that specify one, and by user otherwise.
    Each request then joins to at most one aggregate row instead of the detail rows.
    """
    month_or_all = F.explode(F.array("month", F.lit(None)))
    cells = cell_totals(staged).withColumn("month", month_or_all)
    region_totals = checkpoint(
        cells.withColumn("visible_rows", F.lit(1))
        .groupBy("region", "month")
        .agg(*_request_aggregates())
    )
    all_region_requesters = (
        requests.filter(F.col("region").isNull()).select("user_email").distinct()
    )
    user_grants = lookup(
        grants(access), all_region_requesters, ["user_email"], "left_semi"
    )
    user_totals = (
        lookup(user_grants, region_totals, ["region"], "inner")
        .groupBy(F.col("user_email").alias("all_of"), "month")
        .agg(*_request_aggregates())
    )
    scope_totals = region_totals.unionByName(user_totals, allowMissingColumns=True)

    unique_requests = requests.select("request_id", *GRANT_KEY, "month").distinct()
    decisions = lookup(unique_requests, get_allowed_scopes(access), GRANT_KEY).fillna(
        {"allowed": False}
    )
    keyed = decisions.withColumn(
        "all_of", F.when(F.col("region").isNull(), F.col("user_email"))
    )
    return lookup(keyed, scope_totals, ["all_of", "region", "month"]).select(
        "request_id",
        "allowed",
        *[
            F.zeroifnull(F.when(F.col("allowed"), F.col(name))).alias(name)
            for name in ("visible_rows", "revenue", "order_count")
        ],
    )


def audit_access(access: DataFrame, staged: DataFrame) -> DataFrame:
    """Report incomplete, duplicate and unknown-region grants, and regions no user can access."""
    grant_counts = access.groupBy(GRANT_KEY).agg(F.count("*").alias("row_count"))
    region_counts = checkpoint(
        staged.groupBy("region").agg(F.count("*").alias("staged_rows"))
    )

    is_complete = F.col("user_email").isNotNull() & F.col("region").isNotNull()
    findings = F.array(
        F.when(~is_complete, "incomplete grant"),
        F.when(is_complete & (F.col("row_count") > 1), "repeated grant"),
        F.when(is_complete & F.col("staged_rows").isNull(), "unknown region"),
    )
    grant_findings = lookup(grant_counts, region_counts, ["region"]).select(
        F.explode(findings).alias("finding"), *GRANT_KEY, "row_count"
    )
    granted_regions = access.filter(is_complete).select("region").distinct()
    region_findings = region_counts.join(granted_regions, "region", "left_anti").select(
        F.lit("region without viewer").alias("finding"),
        "region",
        F.col("staged_rows").alias("row_count"),
    )
    return grant_findings.dropna(subset="finding").unionByName(
        region_findings, allowMissingColumns=True
    )


def evaluate_access_as_of_request(
    requests: DataFrame, access: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the point-in-time access decision and its change ID for each region request.

    Initial grants, changes and requests are unioned into one timeline per user and region, so the
    cost is linear in the number of events. A change applies to requests with the same timestamp.
    """
    request_events = requests.dropna(subset="region").select(
        "request_id", *GRANT_KEY, F.col("requested_at").alias("at")
    )
    initial_grants = grants(access).withColumn("is_granted", F.lit(True))
    grant_events = initial_grants.unionByName(
        changes.dropna(subset=GRANT_KEY), allowMissingColumns=True
    ).select(
        *GRANT_KEY,
        F.col("changed_at").alias("at"),
        F.struct("change_id", "is_granted").alias("change"),
    )
    timeline = request_events.distinct().unionByName(
        grant_events, allowMissingColumns=True
    )
    sort_order = [
        F.asc_nulls_first("at"),
        F.asc_nulls_last("change.change_id"),
        "request_id",
    ]
    decisions = with_previous(timeline, GRANT_KEY, sort_order, "change", "decision")
    return decisions.filter(F.col("change").isNull()).select(
        "request_id",
        F.coalesce("decision.is_granted", F.lit(False)).alias("allowed"),
        "decision.change_id",
    )


def _request_aggregates() -> list[Column]:
    return [
        F.sum("visible_rows").alias("visible_rows"),
        total("revenue").alias("revenue"),
        F.sum("order_count").alias("order_count"),
    ]
