"""Skew-resistant deduplication for streams with heavily duplicated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Write the result with ``foreach_update_batch``.

    A streaming ``dropDuplicates`` shuffles every duplicate to the single task that holds its
    state, whereas an aggregation combines duplicates map-side. All rows in a batch get the same
    timestamp, even on retry, so a row is new as long as its min and max timestamps are equal.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(stream.columns).agg(is_new.alias("_is_new"))
    return flagged.filter("_is_new").drop("_is_new")
