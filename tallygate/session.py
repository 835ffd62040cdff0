"""Spark session setup and tuning for the CLI and tests."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # Adaptive execution sizes shuffle partitions and handles join skew; see ``operators.joins``.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single refresh compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sales grouping keys are nearly unique, so the small first-level hash map would only miss.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TASK_BYTES = 16 * 2**20
# Target rows per aggregation task. Each row uses up to 1 KB in hash tables and sort buffers.
TASK_ROWS = 400_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_THROUGHPUT_JVM = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them when the ``with`` block exits."""
    original = {key: spark.conf.get(key, None) for key in settings}
    overrides = {
        key: value for key, value in settings.items() if value != original[key]
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if original[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original[key])


def limit_task_input_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the target input size per task at ``TASK_BYTES``, keeping lower settings.

    Compressed sales rows expand about 20x when sorted or hashed, so tasks of Spark's default
    size would spill.
    """
    keys_over_limit = [
        key for key in _TASK_SIZES if _parse_byte_size(spark.conf.get(key)) > TASK_BYTES
    ]
    return overridden(spark, dict.fromkeys(keys_over_limit, str(TASK_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(_INITIAL_PARTITIONS, None) or default_partitions)


def compute_task_count(row_count: float) -> int:
    """Return the number of tasks needed for at most ``TASK_ROWS`` rows per task."""
    return math.ceil(row_count / TASK_ROWS)


def scale_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily raise the initial shuffle partition count if it is too low for ``row_count``.

    Adaptive execution coalesces small partitions, but never splits large ones for an aggregation.
    """
    task_count = compute_task_count(row_count)
    needs_more_partitions = get_shuffle_partitions(spark) < task_count
    return overridden(
        spark, {_INITIAL_PARTITIONS: str(task_count)} if needs_more_partitions else {}
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session, leaving master and resource configuration to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallygate")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with input splits small enough to use every core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.extraJavaOptions": _THROUGHPUT_JVM,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            **(settings or {}),
        }
    )
