"""Join small result columns onto wide rows without shuffling the wide side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.columns import unique_column_name
from tallygate.session import get_shuffle_partitions
from tallygate.storage import Workspace

_RUN_BITS = 12


class BucketedRowStore:
    """Rows written once to a bucketed table, with a unique surrogate key in the ``key`` column.

    Each run of consecutive rows is stored in one bucket. Results are bucketed the same way, so
    joining them back shuffles only the results, regardless of the row count.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        spark = rows.sparkSession
        self.key = key
        self._run = unique_column_name(rows, "run")
        self._work = Workspace(spark, "rows")
        self._buckets = max(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        keyed_df = rows.withColumn(key, F.monotonically_increasing_id())
        self._stored = self._in_buckets(keyed_df.select("*", self._run_of_key()))

    @property
    def rows(self) -> DataFrame:
        """The stored rows, including the surrogate key column."""
        return self._stored.drop(self._run)

    def with_results(self, results: DataFrame) -> DataFrame:
        """Add the non-key columns of ``results``, which must contain every key exactly once."""
        array_col = unique_column_name(self._stored, "results")
        result_cols = [name for name in results.columns if name != self.key]
        result_array = F.sort_array(
            F.collect_list(F.struct(self.key, *result_cols))
        ).alias(array_col)
        partitioned_df = results.select("*", self._run_of_key()).repartition(
            self._buckets, self._run
        )
        runs_df = self._in_buckets(partitioned_df.groupBy(self._run).agg(result_array))
        row_result = F.col(array_col)[
            F.col(self.key).bitwiseAND(2**_RUN_BITS - 1).cast("int")
        ]
        joined_df = self._stored.join(runs_df.hint("shuffle_hash"), self._run)
        enriched_df = joined_df.withColumns(
            {name: row_result[name] for name in result_cols}
        )
        return enriched_df.drop(self._run, self.key, array_col)

    def _run_of_key(self) -> Column:
        return F.shiftright(self.key, _RUN_BITS).alias(self._run)

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return self._work.store_in_buckets(rows, self._run, self._buckets)
