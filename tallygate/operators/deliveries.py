"""Validate and deduplicate late or corrected sales records, and find the resulting restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.amounts import total
from tallygate.functions.dates import month_key, utc_date
from tallygate.operators.joins import latest, lookup, with_possible_match
from tallygate.operators.staging import (
    VALIDATION_RULES,
    ValidationRule,
    quarantine,
    filter_valid_rows,
    with_month,
)
from tallygate.schema import CELL, DAY_KEY, BASE_MEASURE_COLUMNS, SALES_COLUMNS
from tallygate.storage import checkpoint

# Delivered records overwrite published figures without passing a quality gate, so they need
# stricter rules than staging. These rules classify every record as either valid or invalid.
DELIVERY_RULES = (
    *VALIDATION_RULES,
    ValidationRule("missing Revenue", "revenue IS NOT NULL"),
    ValidationRule("missing Orders", "order_count IS NOT NULL"),
    ValidationRule("missing Region", "region IS NOT NULL"),
    ValidationRule("missing Department", "department IS NOT NULL"),
    ValidationRule("Profit exceeds Revenue", "profit IS NULL OR profit <= revenue"),
)
ARRIVAL_ORDER = ["received_at", "record_id"]


def get_valid_records(deliveries: DataFrame) -> DataFrame:
    """Return the standardised records that are valid replacements for a day's figures."""
    return filter_valid_rows(deliveries, DELIVERY_RULES).select(
        *SALES_COLUMNS, *ARRIVAL_ORDER
    )


def unusable_records(deliveries: DataFrame) -> DataFrame:
    """Return the distinct invalid records with their rejection ``reason``."""
    return quarantine(deliveries, DELIVERY_RULES).distinct()


def with_received_month(records: DataFrame) -> DataFrame:
    """Add the UTC month of arrival, which is used to partition stored records."""
    return records.withColumn("received_month", month_key(utc_date("received_at")))


def get_latest_records(deliveries: DataFrame) -> DataFrame:
    """Return the most recently received valid record for each day key, with its month."""
    return with_month(latest(get_valid_records(deliveries), DAY_KEY, ARRIVAL_ORDER))


def find_restatements(staged: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return old and new totals for cells that deliveries add or change in reported months."""
    cells = checkpoint(_compare_cell_totals(staged, get_latest_records(deliveries)))
    was_reported = F.col("old_revenue").isNotNull()
    change_flags = [
        ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
        for name in BASE_MEASURE_COLUMNS
    ]
    reported_months = cells.filter(was_reported).select("month").distinct()
    changed_df = lookup(
        cells.filter(F.greatest(*change_flags)), reported_months, ["month"], "left_semi"
    )
    change_type = F.when(was_reported, "restated").otherwise("added").alias("change")
    return changed_df.select(*CELL, change_type, *cells.drop(*CELL).columns)


def _compare_cell_totals(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each cell's ``old_`` and ``new_`` totals, merging per day key in one aggregation.

    A cell with no updates is collapsed to a single day key, so it is shuffled as a single row.
    """
    keys = ["month", *DAY_KEY]
    flagged_df = with_possible_match(staged, updates, CELL, "touched")
    reported_df = flagged_df.withColumn(
        "order_date", F.when(F.col("touched"), F.col("order_date"))
    )

    def prefix_measures(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *keys,
            *[F.col(name).alias(f"{prefix}_{name}") for name in BASE_MEASURE_COLUMNS],
        )

    sum_exprs = [
        (F.sum if name == "order_count" else total)(f"{prefix}_{name}").alias(
            f"{prefix}_{name}"
        )
        for name in BASE_MEASURE_COLUMNS
        for prefix in ("old", "new")
    ]
    has_update = F.col("new_revenue").isNotNull()
    merged_measures = {
        f"new_{name}": F.when(has_update, F.col(f"new_{name}")).otherwise(
            F.col(f"old_{name}")
        )
        for name in BASE_MEASURE_COLUMNS
    }
    daily_totals = (
        prefix_measures(reported_df, "old")
        .unionByName(prefix_measures(updates, "new"), allowMissingColumns=True)
        .groupBy(keys)
        .agg(*sum_exprs)
    )
    return daily_totals.withColumns(merged_measures).groupBy(CELL).agg(*sum_exprs)
