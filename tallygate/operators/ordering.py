"""Row numbering and lag operations for groups that are too large for one task.

A window sends each group to a single task. These operators instead range-partition the rows into
sorted blocks of similar size, regardless of group boundaries, and propagate one summary row from
each block to the next. The block count never exceeds the number of shuffle partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallygate.functions.literals import typed_literal
from tallygate.operators.joins import lookup
from tallygate.storage import checkpoint

Order = Sequence[Column | str]


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must have no ties within a group."""
    blocks = _sort_into_blocks(df, group_by, order_by)
    block_stats = blocks.groupBy("_block").agg(F.count("*"), F.min("_index"))
    offsets, rows_before = {}, 0
    for block, size, first_index in sorted(block_stats.collect()):
        offsets[block] = rows_before + 1 - first_index
        rows_before += size
    offset_list = [offsets.get(block) for block in range(max(offsets, default=0) + 1)]
    offset_array = typed_literal(offset_list, "array<bigint>")
    numbered = blocks.select(
        *df.columns, (F.col("_index") + offset_array[F.col("_block")]).alias(output_col)
    )
    if not group_by:
        return numbered
    group_starts = numbered.groupBy(*group_by).agg(F.min(output_col).alias("_start"))
    row_number = (F.col(output_col) - F.col("_start") + 1).alias(output_col)
    return lookup(numbered, group_starts, group_by).select(*df.columns, row_number)


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` from the preceding rows in the same group."""
    blocks = _sort_into_blocks(df, group_by, order_by)
    block_keys = ["_block", *group_by]
    non_null_index = F.when(F.col(value_col).isNotNull(), F.col("_index"))
    carryover = (
        blocks.groupBy(block_keys)
        .agg(F.max_by(value_col, non_null_index).alias("_carried"))
        .withColumn(
            "_carried",
            F.last("_carried", True).over(_preceding_window(group_by, "_block")),
        )
        .filter(F.col("_carried").isNotNull())
    )
    within_block = blocks.withColumn(
        output_col,
        F.last(value_col, True).over(_preceding_window(block_keys, "_index")),
    )
    # Safe to broadcast: only one group can span a block's start, so at most one row per block.
    return lookup(within_block, F.broadcast(carryover), block_keys).select(
        *df.columns, F.coalesce(output_col, "_carried").alias(output_col)
    )


def _sort_into_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition rows into sorted blocks and index them consecutively within each block.

    The range boundaries come from sampling, so the result is checkpointed to keep them stable
    for downstream operations.
    """
    sort_keys = [*group_by, *order_by]
    index_columns = {
        "_block": F.spark_partition_id(),
        "_index": F.monotonically_increasing_id(),
    }
    return checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(index_columns)
    )


def _preceding_window(group_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
