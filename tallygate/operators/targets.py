"""Revenue target coverage checks and revision history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import first_day, is_valid_month_key, utc_midnight
from tallygate.functions.text import is_padded
from tallygate.operators.joins import latest, filter_possible_matches
from tallygate.operators.kpis import attach_targets, cell_totals, aggregate_targets
from tallygate.operators.ordering import with_position, with_previous
from tallygate.operators.staging import filter_valid_rows, with_month
from tallygate.schema import CELL, UNIT_KEY
from tallygate.storage import materialize


def find_cells_without_targets(staged: DataFrame, targets: DataFrame) -> DataFrame:
    """Return cells with sales but no target row. Any target row counts, regardless of amount."""
    sales_totals = cell_totals(staged).select(*CELL, "staged_rows", "revenue")
    return sales_totals.join(aggregate_targets(targets), CELL, "left_anti")


def prefilter_rows_without_targets(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Return valid rows for all cells without a target row, possibly with a few false positives.

    Only cell keys are shuffled, so this scales to a targets table too large to broadcast.
    """
    valid_rows = with_month(filter_valid_rows(raw))
    cells = attach_targets(valid_rows.select(CELL).distinct(), targets)
    unmatched_cells = materialize(cells.filter("target_rows = 0").select(CELL))
    return filter_possible_matches(valid_rows, unmatched_cells, CELL).select(
        raw.columns
    )


def audit_targets(targets: DataFrame, sales: DataFrame) -> DataFrame:
    """Return target cells with duplicates, invalid keys or amounts, or no match in ``sales``."""
    is_valid_amount = F.coalesce(F.col("revenue_target") > 0, F.lit(False))
    target_cells = targets.groupBy(CELL).agg(
        F.count("*").alias("target_rows"),
        F.bool_or(~is_valid_amount).alias("bad_amount"),
    )
    sales_cells = sales.select(CELL).distinct().withColumn("has_sales", F.lit(True))
    has_null_key = F.greatest(*[F.col(name).isNull() for name in CELL])
    return (
        target_cells.join(sales_cells, CELL, "left")
        .fillna({"has_sales": False})
        .withColumn(
            "bad_key",
            has_null_key | ~is_valid_month_key("month") | is_padded(*UNIT_KEY),
        )
        .filter("target_rows > 1 OR bad_key OR bad_amount OR NOT has_sales")
        .select(*CELL, "target_rows", "bad_key", "bad_amount", "has_sales")
    )


def build_target_history(targets: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell's target, with versions and validity periods.

    The original target has a null ``valid_from`` and the current version has a null ``valid_to``.
    A revision that leaves the amount unchanged does not create a new version.
    """
    original = aggregate_targets(targets).drop("target_rows")
    revised = latest(
        revisions.dropna(subset=CELL), [*CELL, "revised_at"], ["revision_id"]
    )
    entries = original.unionByName(revised, allowMissingColumns=True).select(
        *CELL, "revenue_target", "revision_id", F.col("revised_at").alias("valid_from")
    )
    # Wrap the amount in a struct to distinguish a null amount from having no previous row.
    amounts = entries.withColumn("amount", F.struct("revenue_target"))
    lagged = with_previous(amounts, CELL, ["valid_from"], "amount", "previous")
    changes = lagged.filter(~F.col("amount").eqNullSafe(F.col("previous"))).select(
        entries.columns
    )

    versions = with_position(changes, CELL, ["valid_from"], "version")
    end_times = versions.select(
        *CELL,
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    ).filter(F.col("version") > 0)
    return versions.join(end_times, [*CELL, "version"], "left").select(
        *CELL, "version", "revenue_target", "revision_id", "valid_from", "valid_to"
    )


def evaluate_targets_at_close(
    staged: DataFrame, targets: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Compare each revised cell's revenue with its month-end target and its latest target."""
    sort_key = F.struct("revised_at", "revision_id")
    is_before_close = F.col("revised_at") < utc_midnight(
        F.add_months(first_day("month"), 1)
    )
    revised = revisions.groupBy(CELL).agg(
        F.bool_or(is_before_close).alias("revised_in_time"),
        F.max_by("revenue_target", F.when(is_before_close, sort_key)).alias(
            "closing_revision"
        ),
        F.max_by("revenue_target", sort_key).alias("latest_target"),
    )
    target_at_close = F.when(
        F.col("revised_in_time"), F.col("closing_revision")
    ).otherwise(F.col("revenue_target"))
    revenue = F.col("revenue")
    return attach_targets(cell_totals(staged).join(revised, CELL), targets).select(
        *CELL,
        revenue,
        target_at_close.alias("target_at_close"),
        "latest_target",
        (revenue >= target_at_close).alias("met_at_close"),
        (revenue >= F.col("latest_target")).alias("met_latest"),
    )
