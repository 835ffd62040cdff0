"""Skewed keys must be distributed across tasks without changing the results."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallygate.operators.joins import lookup, salted_lookup, skewed_lookup
from tallygate.operators.ordering import with_position, with_previous
from tallygate.plans import checks, metrics, reporting
from tallygate.sources.tables import SCHEMAS
from tallygate.streaming.live_table import foreach_update_batch, read_inbox
from tallygate.streaming.repeats import deduplicate_stream
from tests.support import to_multiset, get_executed_plan, make_dataframe, record

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark, settings):
    settings(LARGE_DATA_CONF)
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 500)
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def timeline(settings):
    settings(LARGE_DATA_CONF)
    rng = random.Random(0)
    groups = rng.choices(["hot", "a", "z", None], weights=[20, 1, 1, 4], k=2_000)
    rows = [
        (group, i, i if rng.random() < 0.004 else None)
        for i, group in enumerate(groups)
    ]
    return make_dataframe("name string, at int, value int", rng.sample(rows, len(rows)))


def get_largest_task_share(df) -> float:
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count("count")).collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_against_aggregate_uses_skew_join(skewed, how):
    joined = lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
    assert "skew=true" in get_executed_plan(
        joined.groupBy("key").agg(F.sum("id"), F.max("count"))
    )
    assert joined.where("key IS NULL AND count = 20000").count() == 20_000


def test_salted_lookup_splits_hot_key_without_aqe(skewed, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    counts = skewed.groupBy("key").count()
    unsalted = lookup(skewed, counts, ["key"])
    salted = salted_lookup(skewed, counts, ["key"], ["id"])
    assert (
        get_largest_task_share(salted) < 0.15 < 1 / 3 < get_largest_task_share(unsalted)
    )
    assert to_multiset(salted) == to_multiset(unsalted)


def test_skewed_lookup_splits_hot_key_from_single_input_partition(skewed, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = skewed.coalesce(1)
    counts = skewed.groupBy("key").count()
    joined = skewed_lookup(df, counts, ["key"])
    assert get_largest_task_share(joined) < 0.12
    assert to_multiset(joined) == to_multiset(lookup(df, counts, ["key"]))
    without_hot_key = skewed_lookup(
        df, make_dataframe("key bigint", [(None,)]), ["key"], "anti"
    )
    assert without_hot_key.count() == 40_000


@pytest.mark.parametrize("group", [["name"], []])
def test_with_position_matches_row_number(timeline, group):
    position = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("at")))
    expected = timeline.withColumn("position", position)
    assert to_multiset(with_position(timeline, group, [F.desc("at")])) == to_multiset(
        expected
    )


def test_with_previous_forward_fills_across_blocks_but_not_groups(timeline):
    window = (
        Window.partitionBy("name")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = timeline.withColumn("previous", F.last("value", True).over(window))
    assert to_multiset(
        with_previous(timeline, ["name"], ["at"], "value", "previous")
    ) == to_multiset(expected)


def test_stream_deduplication_aggregates_before_shuffle(folder):
    records = [record(1, "2026-01-06")] * 30_000 + [record(2, "2026-01-06")] * 2
    batches = []
    make_dataframe("sales_deliveries", records).write.parquet((folder / "inbox").path)
    deduplicated = deduplicate_stream(
        read_inbox(folder / "inbox", SCHEMAS["sales_deliveries"])
    )
    writer = foreach_update_batch(
        deduplicated, lambda batch, _: batches.append(to_multiset(batch))
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=(folder / "state").path
    )
    query.awaitTermination()
    assert batches == [dict.fromkeys(records, 1)]
    plan = query._jsq.explainInternal(False)
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_min", plan)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_top_shortfalls_applies_group_limit_before_shuffle(spark, small_sample):
    plan = get_executed_plan(reporting.report_top_shortfalls(spark, small_sample))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_quality_report_scans_each_table_once(spark, small_sample):
    assert (
        get_executed_plan(checks.quality_report(spark, small_sample)).count("FileScan")
        == 2
    )


def test_month_filter_is_pushed_down_as_date_range(spark, small_sample, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(metrics.kpi_filtered_slice(spark, small_sample))
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in plan
    assert "LessThanOrEqual(order_date,2025-03-31)" in plan
