"""Build small DataFrames from Python records, such as quality gate results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.literals import typed_literal


def from_records(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Return one row per record. Missing fields are null and fields not in the schema are ignored.

    The rows are embedded in the query plan as a literal, so no Python worker is started.
    """
    records_array = typed_literal(list(records), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records_array))
