"""Diagnostics that locate the sales feed defects behind the data quality check results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.amounts import ratio, total
from tallygate.functions.dates import utc_date
from tallygate.functions.text import is_padded, trim_spaces
from tallygate.operators.joins import lookup, with_possible_match
from tallygate.operators.quality import SENDER_CHECKS, CheckScope
from tallygate.operators.spelling import with_nearest_name
from tallygate.operators.staging import is_valid, stage, with_month
from tallygate.schema import DAY_KEY, BASE_MEASURE_COLUMNS, SALES_COLUMNS, UNIT_KEY
from tallygate.storage import checkpoint


def find_blocking_rows(staged: DataFrame) -> DataFrame:
    """Return each staged row once for every blocking check that it fails.

    Counting day keys reuses staging's partitioning by cell, and only rows that may fail a check
    are shuffled again.
    """
    key_counts = staged.groupBy("month", *DAY_KEY).agg(
        F.count("*").alias("staged_rows")
    )
    duplicate_keys = key_counts.filter("staged_rows > 1").drop("month")
    row_predicates = [
        f"({check.failing})"
        for check in SENDER_CHECKS
        if check.scope is CheckScope.STAGED_ROW
    ]
    flagged_df = with_possible_match(staged, duplicate_keys, DAY_KEY, "may_conflict")
    candidates = flagged_df.filter(" OR ".join(["may_conflict", *row_predicates]))
    df = lookup(candidates, duplicate_keys, DAY_KEY).fillna({"staged_rows": 1})
    failed_checks = F.array(
        *[F.when(F.expr(check.failing), check.name) for check in SENDER_CHECKS]
    )
    return df.select(
        F.explode(failed_checks).alias("check_name"),
        *SALES_COLUMNS,
        F.col("staged_rows").alias("rows_at_key"),
    ).dropna(subset="check_name")


def count_defects_by_source(raw_df: DataFrame) -> DataFrame:
    """Count raw rows and their defects per month and source system."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    has_null_measure = F.greatest(
        *[F.col(name).isNull() for name in BASE_MEASURE_COLUMNS]
    )
    return (
        with_month(raw_df.groupBy(SALES_COLUMNS).count())
        .groupBy("month", "data_source")
        .agg(
            F.sum("count").alias("raw_rows"),
            count_rows_where(~is_valid()).alias("rejected_rows"),
            F.sum(F.col("count") - 1).alias("duplicate_rows"),
            count_rows_where(has_null_measure).alias("null_number_rows"),
            count_rows_where(is_padded(*UNIT_KEY)).alias("padded_rows"),
        )
        .withColumn("reject_rate", ratio("rejected_rows", "raw_rows", 4))
    )


def missing_days(sales: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_gap_days`` days in each unit's sales. Duplicates have no effect.

    No such gap fits between two dates in a bucket of ``min_gap_days`` days, so only the first and
    last trading day of each bucket need to be shuffled and compared.
    """
    bucket = F.floor(F.unix_date("order_date") / min_gap_days)
    bucket_bounds = sales.groupBy(*UNIT_KEY, bucket).agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )
    next_trading_day = F.lead("first_day").over(
        Window.partitionBy(UNIT_KEY).orderBy("first_day")
    )
    return bucket_bounds.select(
        *UNIT_KEY,
        F.date_add("last_day", 1).alias("gap_start"),
        F.date_sub(next_trading_day, 1).alias("gap_end"),
        (F.datediff(next_trading_day, "last_day") - 1)
        .cast("bigint")
        .alias("missing_days"),
    ).filter(F.col("missing_days") >= min_gap_days)


def find_misspelled_regions(raw_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the staged regions missing from ``targets``, each with the closest known region."""
    known_regions = (
        targets.select(trim_spaces("region").alias("region")).dropna().distinct()
    )
    by_region = stage(raw_df.dropna(subset="region")).groupBy("region")
    totals = by_region.agg(
        F.count("*").alias("staged_rows"), total("revenue").alias("revenue")
    )
    return with_nearest_name(
        checkpoint(totals.join(known_regions, "region", "left_anti")),
        known_regions,
        "region",
    )


def lateness_by_source(deliveries: DataFrame) -> DataFrame:
    """Compute arrival lag statistics per source system, in days since the trading day.

    The percentiles are exact, computed from a histogram with one row per source and lag.
    """
    received_date = utc_date("received_at")
    records = deliveries.dropna(subset="order_date").select(
        "record_id",
        "data_source",
        F.datediff(received_date, "order_date").cast("bigint").alias("lag"),
        (received_date > F.last_day("order_date")).alias("after_month"),
    )
    histogram = (
        records.distinct()
        .groupBy("data_source", "lag")
        .agg(
            F.count("*").alias("records"),
            F.count_if("after_month").alias("after_month"),
        )
    )
    source_window = Window.partitionBy("data_source")
    cumulative_df = histogram.withColumns(
        {
            "up_to": F.sum("records").over(source_window.orderBy("lag")),
            "of": F.sum("records").over(source_window),
        }
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("of") * percent, F.col("lag"))
        )

    return cumulative_df.groupBy("data_source").agg(
        F.sum("records").alias("records"),
        lag_percentile(50).alias("median_lag_days"),
        lag_percentile(95).alias("p95_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.sum("after_month").alias("after_month_records"),
    )
