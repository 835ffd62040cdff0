"""Sort-based exact deduplication using built-in Spark functions.

Rows are range-partitioned on sampled boundaries and sorted, spilling to disk if needed, so that
identical texts are adjacent. Runs of duplicates are delimited by comparing the full content.
Hashes are used only for partitioning, never to decide whether two texts are equal.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.storage import materialize

# Range partition keys are sampled to the driver, so they hold only a prefix of the text, plus its
# hash to distribute texts that share a prefix.
_SPLITTER_BYTES = 32
# Maximum number of skewed texts whose duplicates are salted into runs of about ``run_rows`` rows.
_MOST_HEAVY_TEXTS = 4096


def find_exact_duplicate_groups(
    documents: DataFrame,
    normalize: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
    run_rows: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are compared byte for byte after ``normalize``; null is treated as empty.
    Exactly one row per group is kept, even if ids are duplicated: the one with the smallest or
    largest id, according to ``keep``. A row with a null id is kept only if all ids in its group
    are null. Other columns are ignored.

    To mitigate skew, groups larger than ``run_rows`` are salted across some or all partitions.
    A second pass then sorts and compares the first row of each salted run to merge the runs.
    """
    sort_order = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = (normalize(text) if normalize else text).cast("binary")
    df = documents.select("doc_id", content.alias("content")).withColumns(
        {
            "lead": F.substring("content", 1, _SPLITTER_BYTES),
            "spread": F.xxhash64("content"),
        }
    )
    df = df.join(F.broadcast(_find_skewed_hashes(df, run_rows)), "spread", "left")
    salt = F.pmod(F.xxhash64("doc_id"), F.col("salts"))
    df = df.withColumn("salt", F.coalesce(salt, F.lit(0)))

    range_keys = ["lead", "spread", "salt"]
    runs_df = _compare_neighbours(
        df.repartitionByRange(*range_keys),
        [*range_keys, "content"],
        sort_order("doc_id"),
        F.lit(1),
    )
    is_first_in_salted_run = F.col("salts").isNotNull() & F.col("kept")
    runs_df = materialize(
        runs_df.select(
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            F.sha2("content", 256).alias("text_sha256"),
            "salt",
            F.col("salts").isNotNull().alias("is_heavy"),
            F.when(is_first_in_salted_run, F.col("content")).alias("content"),
        )
    )
    output_cols = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    skewed_df = _merge_runs(runs_df.filter("is_heavy"), sort_order("doc_id"))
    return (
        runs_df.filter("NOT is_heavy")
        .select(output_cols)
        .union(skewed_df.select(output_cols))
    )


def _find_skewed_hashes(rows: DataFrame, run_rows: int) -> DataFrame:
    """Return the hashes of the most frequent texts and the number of salt values for each."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = rows.groupBy("spread").count().filter(F.col("count") > run_rows)
    hot_keys_df = counts_df.orderBy(F.desc("count"), "spread").limit(_MOST_HEAVY_TEXTS)
    n_salts = F.least(F.ceil(F.col("count") / run_rows), F.lit(n_partitions))
    return hot_keys_df.select("spread", n_salts.alias("salts"))


def _compare_neighbours(
    rows: DataFrame, key: list[str], order: Column, size: Column
) -> DataFrame:
    """Add each ``key`` group's first id and total size to its rows, and flag the first as kept."""
    window = Window.partitionBy(*key).orderBy(order, "salt")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "keep_id": F.first("doc_id").over(unbounded_window),
            "group_size": F.sum(size).over(unbounded_window),
            "kept": F.row_number().over(window) == 1,
        }
    )


def _merge_runs(skewed_df: DataFrame, order: Column) -> DataFrame:
    join_keys = ["text_sha256", "salt"]
    groups = _compare_neighbours(
        skewed_df.filter("kept"), ["content"], order, F.col("group_size")
    )
    groups = groups.select(
        *join_keys, "keep_id", "group_size", F.col("kept").alias("in_first_run")
    )
    joined_df = skewed_df.select("doc_id", "kept", *join_keys).join(groups, join_keys)
    return joined_df.withColumn("kept", F.col("kept") & F.col("in_first_run"))
