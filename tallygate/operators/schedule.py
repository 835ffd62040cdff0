"""Simulate what each scheduled weekday refresh would have loaded from a growing feed.

To avoid restaging the feed for every run, each row and conflict is assigned to the first run
that includes it. A cumulative sum over the runs then gives the totals for each run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.amounts import total
from tallygate.functions.dates import MICROS_PER_HOUR, utc_date
from tallygate.operators.quality import (
    DUPLICATE_GRAIN,
    NULL_KEYS,
    PROFIT_OVER_REVENUE,
    SENDER_CHECKS,
    all_checks_pass,
)
from tallygate.operators.staging import is_valid, filter_valid_rows
from tallygate.schema import DAY_KEY, SALES_COLUMNS

# The refresh is scheduled for this hour, Monday to Friday.
RUN_HOUR_UTC = 11
_MIN_RUN_DATE = "DATE '0000-01-01'"


def next_run_date(timestamp: Column | str, hour: int = RUN_HOUR_UTC) -> Column:
    """Return the date of the first weekday run that starts at or after ``timestamp``."""
    offset_micros = (24 - hour) * MICROS_PER_HOUR - 1
    day = utc_date(F.timestamp_micros(F.unix_micros(timestamp) + offset_micros))
    return F.when(F.weekday(day) >= 5, F.next_day(day, "Mon")).otherwise(day)


def replay_schedule(
    raw: DataFrame, deliveries: DataFrame, hour: int = RUN_HOUR_UTC
) -> DataFrame:
    """Return cumulative totals and the quality gate result for each run with new deliveries."""
    feed = raw.withColumn("run_date", F.expr(_MIN_RUN_DATE)).unionByName(
        deliveries.select(
            *SALES_COLUMNS, next_run_date("received_at", hour).alias("run_date")
        )
    )
    raw_counts = feed.groupBy("run_date").agg(
        F.count("*").alias("raw_rows"), F.count_if(~is_valid()).alias("rejected_rows")
    )
    deltas = raw_counts.join(_count_new_rows_per_run(feed), "run_date", "left")

    # The unpartitioned window is safe: it has one row per weekday, regardless of feed size.
    window = Window.orderBy("run_date")
    metric_cols = [name for name in deltas.columns if name != "run_date"]
    last_good_run = F.max(F.when(F.col("gate_passed"), F.col("run_date"))).over(window)
    return (
        deltas.withColumns(
            {name: F.zeroifnull(F.sum(name).over(window)) for name in metric_cols}
        )
        .filter(f"run_date > {_MIN_RUN_DATE}")
        .withColumn("gate_passed", all_checks_pass(SENDER_CHECKS))
        .withColumn("last_good_run", last_good_run)
    )


def _count_new_rows_per_run(feed: DataFrame) -> DataFrame:
    """Aggregate the staged rows and blocking failures that first appear in each run."""
    row_checks = (NULL_KEYS, PROFIT_OVER_REVENUE)
    new_rows_by_key = (
        filter_valid_rows(feed)
        .groupBy(SALES_COLUMNS)
        .agg(F.min("run_date").alias("run_date"))
        .groupBy(*DAY_KEY, "run_date")
        .agg(
            F.count("*").alias("rows"),
            total("revenue").alias("revenue"),
            *[
                F.count_if(F.expr(check.failing)).alias(check.counter)
                for check in row_checks
            ],
        )
    )
    running_count = F.sum("rows").over(Window.partitionBy(DAY_KEY).orderBy("run_date"))
    is_new_conflict = (running_count > 1) & (running_count - F.col("rows") <= 1)
    return (
        new_rows_by_key.withColumn(DUPLICATE_GRAIN.counter, is_new_conflict.cast("int"))
        .groupBy("run_date")
        .agg(
            F.sum("rows").alias("staged_rows"),
            total("revenue").alias("staged_revenue"),
            *[F.sum(check.counter).alias(check.counter) for check in SENDER_CHECKS],
        )
    )
