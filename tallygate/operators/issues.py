"""Data quality issue log: invalid sales rows with their owning team and resolution status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators.deliveries import get_valid_records
from tallygate.operators.measures import DATA_ENGINEERING, FINANCE, SALES_OPS
from tallygate.operators.ordering import with_previous
from tallygate.operators.staging import (
    VALIDATION_RULES,
    ValidationRule,
    quarantine,
    standardize,
)
from tallygate.schema import DAY_KEY, SALES_COLUMNS

# Rules whose violations are logged as issues, in order of precedence.
ISSUE_RULES = (
    *VALIDATION_RULES,
    ValidationRule("unclassified", "revenue IS NOT NULL AND order_count IS NOT NULL"),
    ValidationRule("null keys", "region IS NOT NULL AND department IS NOT NULL"),
    ValidationRule("profit exceeds revenue", "profit IS NULL OR profit <= revenue"),
)
# Invalid measure values are assigned to the measure's owner, all other issues to data engineering.
OWNERS = {
    "negative Revenue": FINANCE,
    "profit exceeds revenue": FINANCE,
    "negative Orders": SALES_OPS,
}


def issue_log(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each distinct invalid row in the feed or deliveries, with its owner and status.

    An issue is resolved by the first valid record for its day key that arrives after it. Issues
    and records are unioned into one timeline, so the work is linear however many share a key.
    """
    records = deliveries.select(
        "record_id", F.col("received_at").alias("at"), *SALES_COLUMNS
    )
    invalid = quarantine(
        records.unionByName(sales, allowMissingColumns=True), ISSUE_RULES
    )
    issue = F.struct("record_id", F.col("at").alias("opened_at"), *SALES_COLUMNS)
    issues = standardize(invalid.distinct().withColumn("issue", issue))
    issues = issues.select(*DAY_KEY, "at", "issue", "reason")
    fix = F.struct(
        F.col("record_id").alias("resolved_by"), F.col("at").alias("resolved_at")
    )
    fixes = get_valid_records(deliveries).withColumnRenamed("received_at", "at")
    fixes = fixes.select(*DAY_KEY, "at", fix.alias("fix"))

    # Sort newest first, with issues before records on ties, so only later records resolve an issue.
    order_by = [
        F.desc_nulls_last("at"),
        F.desc_nulls_first("fix.resolved_by"),
        F.xxhash64("issue"),
    ]
    timeline = issues.unionByName(fixes, allowMissingColumns=True)
    with_next_fix = with_previous(
        timeline, DAY_KEY, order_by, "fix", "next_fix"
    ).dropna(subset="reason")
    owners = (
        F.when(F.col("reason") == reason, owner) for reason, owner in OWNERS.items()
    )
    return with_next_fix.select(
        "issue.*",
        F.col("reason").alias("problem"),
        F.coalesce(*owners, F.lit(DATA_ENGINEERING)).alias("owner"),
        F.when(F.isnull("next_fix"), "open").otherwise("resolved").alias("status"),
        "next_fix.*",
    )


def issues_by_owner(issues: DataFrame) -> DataFrame:
    """Count open and resolved issues per owner."""
    counts = [
        F.count_if(F.col("status") == s).alias(f"{s}_issues")
        for s in ("open", "resolved")
    ]
    return issues.groupBy("owner").agg(*counts)
