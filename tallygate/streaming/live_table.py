"""Base class and helpers for starting, resuming and backfilling streaming tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallygate.session import is_local, overridden
from tallygate.storage import SharedPath, Workspace

BATCH_BYTES = 64 * 2**30

# State is never evicted, so use RocksDB to keep it on executor disk instead of the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = Lock()


class LiveTable(ABC):
    """A streaming table with output and checkpoints in one folder, from which restarts resume.

    Duplicate records are counted only once, so producers can safely retry.
    """

    def __init__(self, folder: SharedPath):
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers that maintain the table, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_dir = self.folder / "checkpoints"
        with _apply_state_defaults(stream.sparkSession):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=(checkpoint_dir / name).path
                )
                for name, writer in self.writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def foreach_update_batch(
    stream: DataFrame, func: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``func`` with each micro-batch's new or updated rows and its ID.

    A batch may be reprocessed after a crash. Each batch is materialized first so it can be reused
    and runs in the caller's session, where AQE is not disabled as it is in a stateful stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(stream.sparkSession, "batch") as workspace:
            func(workspace.store(batch_df), batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def read_inbox(
    input_dir: SharedPath, schema: StructType | str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory, splitting any backlog into size-limited batches."""
    reader = input_dir.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.schema(schema).parquet(input_dir.path)


def replay(
    table: LiveTable, history: DataFrame, time_column: str, batches: int = 3
) -> DataFrame:
    """Backfill a live table from historical rows, oldest first, and return its contents.

    The history is split into batches of similar size. The stream stops after each and resumes from
    its checkpoint for the next. An interrupted backfill is safe to rerun.
    """
    input_dir = table.folder / "inbox"
    event_time = F.unix_micros(time_column)
    percentiles = [(i + 1) / batches for i in range(batches)]
    *boundaries, _ = history.agg(F.percentile_approx(event_time, percentiles)).first()[
        0
    ] or [None]
    for lower, upper in pairwise([-(2**63), *sorted(set(boundaries)), 2**63 - 1]):
        history.filter(event_time.between(lower + 1, upper)).write.mode(
            "append"
        ).parquet(input_dir.path)
        table.catch_up(read_inbox(input_dir, history.schema))
    return table.read()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy them at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and 200 state stores would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _SETTINGS_LOCK:
        unset = {
            key: defaults[key] for key in defaults if spark.conf.get(key, None) is None
        }
        with overridden(spark, unset):
            yield
