"""Recover a blocked feed by withdrawing the deliveries that fail the quality gate.

The result is equivalent to validating deliveries sequentially, each against the feed and the
previously accepted deliveries. Processing is set-based, though: all deliveries with no earlier
conflict are resolved at once, and only chains of conflicting deliveries need further iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.amounts import total
from tallygate.operators.joins import (
    lookup,
    filter_possible_matches,
    with_possible_match,
)
from tallygate.operators.quality import DUPLICATE_GRAIN, NULL_KEYS, PROFIT_OVER_REVENUE
from tallygate.operators.staging import filter_valid_rows
from tallygate.schema import DAY_KEY, BASE_MEASURE_COLUMNS, SALES_COLUMNS
from tallygate.session import limit_task_input_size
from tallygate.storage import Workspace, materialize

_DELIVERY = ["delivery_id"]


def validate_deliveries_in_order(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each delivery's ``withdrawn`` flag, ``failed_check``, and added rows and revenue.

    Deliveries are ordered by first arrival time, then by ID. A withdrawn delivery never causes
    another to be withdrawn, and exact duplicate rows never conflict.
    """
    with limit_task_input_size(sales.sparkSession), Workspace(
        sales.sparkSession, "recovery"
    ) as workspace:
        sort_key = F.struct(F.min("received_at").alias("at"), "delivery_id").alias(
            "turn"
        )
        delivery_order = deliveries.groupBy(_DELIVERY).agg(sort_key)
        delivery_keys = workspace.store(_summarize_delivery_keys(sales, deliveries))
        conflict_candidates, independent_keys = _split_by_potential_conflict(
            delivery_keys, workspace
        )
        conflict_candidates = workspace.store(
            lookup(conflict_candidates, delivery_order, _DELIVERY)
        )

        invalid_ids = (
            delivery_keys.filter("null_keys OR conflicts OR impossible")
            .select(_DELIVERY)
            .distinct()
        )
        valid_candidates = workspace.store(
            _exclude_deliveries(conflict_candidates, invalid_ids)
        )
        accepted = _exclude_deliveries(
            valid_candidates, _overruled(valid_candidates, workspace)
        )
        first_accepted = accepted.groupBy(DAY_KEY).agg(
            F.min(F.struct("turn", "version")).alias("owner")
        )
        results = _aggregate_delivery_results(
            lookup(conflict_candidates, first_accepted, DAY_KEY), independent_keys
        )
        return materialize(
            delivery_order.join(results, _DELIVERY, "left").select(
                "delivery_id",
                F.col("failed_check").isNotNull().alias("withdrawn"),
                "failed_check",
                *(
                    F.zeroifnull(name).alias(name)
                    for name in ("added_rows", "added_revenue")
                ),
            )
        )


def _versions(rows: DataFrame, by: list[str]) -> DataFrame:
    """Aggregate valid rows to one ``version`` (a struct of their values) per group and day key.

    Also flags keys that have conflicting versions or whose profit exceeds revenue.
    """
    version = F.struct(*BASE_MEASURE_COLUMNS, "data_source")
    return (
        filter_valid_rows(rows.select(*by, *SALES_COLUMNS))
        .groupBy(*by, *DAY_KEY)
        .agg(
            F.min(version).alias("version"),
            (F.min(version) != F.max(version)).alias("conflicts"),
            (F.count_if(F.expr(PROFIT_OVER_REVENUE.failing)) > 0).alias("impossible"),
        )
    )


def _summarize_delivery_keys(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Summarize each delivery by day key, flagging failures independent of other deliveries."""
    feed_versions = _versions(_prefilter_sales_by_delivered_keys(sales, deliveries), [])
    feed_lookup = feed_versions.select(
        *DAY_KEY, F.struct("version", "conflicts").alias("feed")
    )
    return lookup(_versions(deliveries, _DELIVERY), feed_lookup, DAY_KEY).selectExpr(
        *_DELIVERY,
        *DAY_KEY,
        "version",
        "impossible",
        f"{NULL_KEYS.failing} AS null_keys",
        "conflicts OR (feed.conflicts OR feed.version != version) IS TRUE AS conflicts",
        "feed IS NULL AS is_new",
    )


def _prefilter_sales_by_delivered_keys(
    sales: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return valid sales rows matching a delivered day key, with a few possible false positives."""
    sales_dates = F.broadcast(sales.select("order_date").distinct())
    late_records = filter_valid_rows(deliveries).join(
        sales_dates, "order_date", "left_semi"
    )
    return filter_possible_matches(filter_valid_rows(sales), late_records, DAY_KEY)


def _split_by_potential_conflict(
    delivery_keys: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may share a new day key and those unaffected by delivery order."""
    hashed = delivery_keys.withColumn("day_hash", F.xxhash64(*DAY_KEY))
    duplicate_hashes = workspace.store(
        hashed.filter("is_new").groupBy("day_hash").count().filter("count > 1")
    )
    flagged = with_possible_match(hashed, duplicate_hashes, ["day_hash"], "shared")
    may_conflict = F.col("is_new") & F.col("shared")
    return tuple(
        flagged.filter(condition).select(delivery_keys.columns)
        for condition in (may_conflict, ~may_conflict)
    )


def _overruled(delivery_keys: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the IDs of deliveries that conflict with an earlier accepted delivery.

    A delivery is accepted if it precedes the first conflicting version on each of its day keys.
    Deliveries that conflict with it are withdrawn, which may resolve others in the next iteration.
    """
    withdrawn_batches = [delivery_keys.select(_DELIVERY).limit(0)]
    while not (
        conflicts := workspace.store(_find_version_conflicts(delivery_keys))
    ).isEmpty():
        unresolved_ids = (
            conflicts.filter("turn >= first_dissent").select(_DELIVERY).distinct()
        )
        resolved_keys = (
            _exclude_deliveries(conflicts, unresolved_ids).select(DAY_KEY).distinct()
        )
        withdrawn_rows = lookup(
            conflicts.filter("dissents"), resolved_keys, DAY_KEY, "left_semi"
        )
        withdrawn_batches.append(
            workspace.store(withdrawn_rows.select(_DELIVERY).distinct())
        )
        delivery_keys = _exclude_deliveries(conflicts, withdrawn_batches[-1])
    return reduce(DataFrame.union, withdrawn_batches)


def _find_version_conflicts(delivery_keys: DataFrame) -> DataFrame:
    """Return rows of day keys with multiple versions, flagging those that differ from the first."""
    versions = delivery_keys.groupBy(*DAY_KEY, "version").agg(
        F.min("turn").alias("turn")
    )
    # Spark pushes down the rank limit, so each task shuffles at most two versions per key.
    arrival_rank = F.row_number().over(Window.partitionBy(DAY_KEY).orderBy("turn"))
    conflicting_keys = (
        versions.withColumn("arrival", arrival_rank)
        .filter("arrival <= 2")
        .groupBy(DAY_KEY)
        .agg(
            F.min_by("version", "turn").alias("earliest"),
            F.max(F.when(F.col("arrival") == 2, F.col("turn"))).alias("first_dissent"),
        )
        .dropna(subset="first_dissent")
    )
    delivery_versions = delivery_keys.select(*_DELIVERY, *DAY_KEY, "version", "turn")
    joined = lookup(delivery_versions, conflicting_keys, DAY_KEY, "inner")
    return joined.withColumn("dissents", F.expr("version != earliest")).drop("earliest")


def _aggregate_delivery_results(
    conflict_candidates: DataFrame, independent_keys: DataFrame
) -> DataFrame:
    resolved_flags = {
        "conflicts": F.expr(
            "conflicts OR owner.turn < turn AND owner.version != version"
        ),
        "is_new": F.expr("owner.turn = turn"),
    }
    delivery_keys = (
        conflict_candidates.withColumns(resolved_flags)
        .select(independent_keys.columns)
        .union(independent_keys)
    )
    failed_check = (
        F.when(F.bool_or("null_keys"), NULL_KEYS.name)
        .when(F.bool_or("conflicts"), DUPLICATE_GRAIN.name)
        .when(F.bool_or("impossible"), PROFIT_OVER_REVENUE.name)
    )
    is_accepted = failed_check.isNull()
    new_revenue = F.expr("IF(is_new, version.revenue, NULL)")
    return delivery_keys.groupBy(_DELIVERY).agg(
        failed_check.alias("failed_check"),
        F.when(is_accepted, F.count_if("is_new")).alias("added_rows"),
        F.when(is_accepted, total(new_revenue)).alias("added_revenue"),
    )


def _exclude_deliveries(delivery_keys: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    return lookup(delivery_keys, excluded_ids, _DELIVERY, "left_anti")
