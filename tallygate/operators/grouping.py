"""Partitioning by cell, so that downstream aggregations reuse a single shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import month_key
from tallygate.operators.joins import MOST_HEAVY_KEYS
from tallygate.schema import CELL, UNIT_KEY
from tallygate.session import get_shuffle_partitions, compute_task_count

# A normal cell has one row per day. At roughly this row count, it is too large for a single task.
SKEWED_CELL_ROWS = 5_000
_SAMPLE_FRACTION = 0.002
# High-cardinality columns go last in shuffled rows, so the others compress as a contiguous run.
_VARIED_COLUMNS = ["department", "region", "order_count", "revenue", "profit"]


def aggregate_within_cells(
    df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by cell and apply an aggregation that groups by the cell and additional keys.

    Nearly every sales row is its own group, so Spark's map-side partial aggregation would buffer
    a whole input split and spill it for no benefit. Only skewed cells take that path, which
    combines their duplicates early and distributes their remaining rows across all tasks.

    Skewed cells are detected eagerly from a sample of the keys. The sample affects only a row's
    execution path and the task count, never the result.
    """
    cell_hash = F.xxhash64(*CELL)
    counts = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .select(cell_hash.alias("cell"))
        .rollup("cell")
        .count()
    )
    large_cells = counts.filter(F.col("count") >= SKEWED_CELL_ROWS * _SAMPLE_FRACTION)
    skewed_counts = dict(large_cells.orderBy(F.desc("count")).take(MOST_HEAVY_KEYS + 1))
    # The rollup reports the grand total under a null key.
    unskewed_count = (
        skewed_counts.pop(None, 0) - sum(skewed_counts.values())
    ) / _SAMPLE_FRACTION
    if not skewed_counts:
        return aggregate(_repartition_by_cell(df, unskewed_count))
    is_skewed = cell_hash.isin(list(skewed_counts))
    unskewed = _repartition_by_cell(df.filter(~is_skewed), unskewed_count)
    return aggregate(unskewed).union(aggregate(df.filter(is_skewed)))


def _repartition_by_cell(df: DataFrame, row_count: float) -> DataFrame:
    """Repartition by cell, scaling the partition count with the input size.

    Small inputs are left to adaptive query execution (AQE). Large inputs get at least the session's
    shuffle partition count, since joining with the targets would otherwise reshuffle them. The
    month is dropped before the shuffle and derived from the date afterwards.
    """
    spark = df.sparkSession
    task_count = compute_task_count(row_count)
    shuffle_partitions = get_shuffle_partitions(spark)
    is_small = task_count <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    partition_args = [] if is_small else [max(task_count, shuffle_partitions)]
    projected = df.select(*df.drop("month", *_VARIED_COLUMNS).columns, *_VARIED_COLUMNS)
    month = month_key("order_date")
    return (
        projected.repartition(*partition_args, month, *UNIT_KEY)
        .withColumn("month", month)
        .select(df.columns)
    )


def sort_partitions_by_unit(df: DataFrame) -> DataFrame:
    """Cluster rows by unit within each partition to improve file and shuffle compression."""
    department_hash = F.shiftleft(F.hash("department").cast("bigint"), 32)
    return df.sortWithinPartitions(
        department_hash.bitwiseOR(F.hash("region").bitwiseAND(2**32 - 1))
    )
