"""Variance analysis against targets, the prior month and peers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.amounts import ratio, total
from tallygate.functions.dates import month_number
from tallygate.operators.joins import lookup
from tallygate.operators.kpis import cell_totals
from tallygate.operators.measures import MARGIN
from tallygate.schema import CELL, UNIT_KEY
from tallygate.storage import checkpoint


def find_shortfalls(kpis: DataFrame) -> DataFrame:
    """Return KPI rows with revenue below target, along with the shortfall amount."""
    shortfall = (F.col("revenue_target") - F.col("revenue")).alias("shortfall")
    return kpis.select(*CELL, "revenue", "revenue_target", shortfall).filter(
        "shortfall > 0"
    )


def find_top_shortfalls(kpis: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest shortfalls per month, with their share of the monthly total."""
    shortfalls = checkpoint(find_shortfalls(kpis))
    rank_window = Window.partitionBy("month").orderBy(F.desc("shortfall"), *UNIT_KEY)
    # Spark applies this limit in every task before the shuffle, so no task gets a whole month.
    ranked = shortfalls.withColumn("position", F.row_number().over(rank_window))
    top_shortfalls = ranked.filter(F.col("position") <= top_n)
    monthly_totals = shortfalls.groupBy("month").agg(
        total("shortfall").alias("month_shortfall")
    )
    return top_shortfalls.join(monthly_totals, "month").select(
        *CELL,
        F.col("position").cast("bigint"),
        "revenue",
        "revenue_target",
        "shortfall",
        ratio("shortfall", "month_shortfall", 4).alias("shortfall_share"),
    )


def find_miss_streaks(kpis: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months in which a unit missed target."""
    row_number = F.row_number().over(Window.partitionBy(UNIT_KEY).orderBy("month"))
    return (
        find_shortfalls(kpis)
        .withColumn("streak", month_number("month") - row_number)
        .groupBy(*UNIT_KEY, "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("months"),
            total("shortfall").alias("shortfall"),
        )
        .filter(F.col("months") >= min_months)
        .drop("streak")
    )


def compute_revenue_bridge(staged: DataFrame) -> DataFrame:
    """Decompose each region's month-over-month revenue change into four effects.

    ``opened`` and ``closed`` cover departments with sales in only one of the two months. For the
    others, ``volume_effect`` is the change in orders times the prior month's revenue per order,
    and ``per_order_effect`` is the residual.
    """
    exploded = cell_totals(staged).withColumn("months_on", F.explode(F.lit([0, 1])))

    def get_value_at_lag(column: str, lag_months: int) -> Column:
        return F.max(F.when(F.col("months_on") == lag_months, F.col(column)))

    comparison_month = (month_number("month") + F.col("months_on")).alias("step")
    departments = exploded.groupBy(comparison_month, *UNIT_KEY).agg(
        get_value_at_lag("month", 0).alias("month"),
        get_value_at_lag("revenue", 0).alias("now"),
        get_value_at_lag("revenue", 1).alias("before"),
        get_value_at_lag("order_count", 0).alias("orders_now"),
        get_value_at_lag("order_count", 1).alias("orders_before"),
    )
    revenue = F.col("now")
    prior_revenue = F.col("before")
    volume = ratio(
        (F.col("orders_now") - F.col("orders_before")) * prior_revenue,
        "orders_before",
        2,
    )
    volume_effect = F.zeroifnull(total(volume))
    return (
        departments.groupBy("step", "region")
        .agg(
            F.max("month").alias("month"),
            total(prior_revenue).alias("prior_revenue"),
            total(revenue).alias("revenue"),
            F.zeroifnull(total(F.when(prior_revenue.isNull(), revenue))).alias(
                "opened"
            ),
            F.zeroifnull(total(F.when(revenue.isNull(), -prior_revenue))).alias(
                "closed"
            ),
            volume_effect.alias("volume_effect"),
            (F.zeroifnull(total(revenue - prior_revenue)) - volume_effect).alias(
                "per_order_effect"
            ),
        )
        .dropna(subset=["prior_revenue", "revenue"])
        .select(
            "month",
            "region",
            "prior_revenue",
            "revenue",
            "opened",
            "closed",
            "volume_effect",
            "per_order_effect",
        )
    )


def compute_peer_benchmark(staged: DataFrame) -> DataFrame:
    """Rank each cell's margin among the cells of the same month and department.

    The number of regions per department is unbounded, so ranks are computed on the distinct
    margins (low cardinality at four decimal places) and then joined back to the cells.
    """
    peer_keys = ["month", "department"]
    eligible_cells = cell_totals(staged).filter("revenue > 0 AND profit IS NOT NULL")
    cells = checkpoint(
        eligible_cells.select(*CELL, "revenue", "profit", MARGIN.value())
    )
    margins = cells.groupBy(*peer_keys, MARGIN.name).agg(
        F.count("*").alias("cells"),
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
    )
    window = Window.partitionBy(peer_keys)
    running_count = F.sum("cells").over(window.orderBy(F.desc(MARGIN.name)))
    ranks = margins.select(
        *peer_keys,
        MARGIN.name,
        MARGIN.of(F.sum("profit").over(window), F.sum("revenue").over(window)).alias(
            "peer_margin"
        ),
        F.sum("cells").over(window).alias("peers"),
        (running_count - F.col("cells") + 1).alias("margin_rank"),
    )
    return lookup(
        cells.select(*CELL, MARGIN.name), ranks, [*peer_keys, MARGIN.name], "inner"
    )
