"""Run vectorised Python in Spark tasks on size-limited slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygate.llm.columns import text_or_empty
from tallygate.storage import create_scratch_folder

# Limits memory regardless of Spark's batch size: working arrays use tens of bytes per text byte.
SLICE_BYTES = 2**20

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

_SHIPPED_APPLICATIONS: set[str] = set()
_SHIPPING_LOCK = Lock()


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` of text, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 16
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply ``func`` to ``text`` and return a struct column. Null text is treated as empty."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            _batch(func(texts[part]), arrow_schema) for part in iter_batch_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return F.arrow_udf(process_texts, spark_schema).asNondeterministic()(
        text_or_empty()
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields mappings of column name to values."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, spark_schema)


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    package = __name__.partition(".")[0]
    app_id = spark.sparkContext.applicationId
    with _SHIPPING_LOCK:
        if app_id in _SHIPPED_APPLICATIONS:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _sources(resources.files(package), package):
                archive.writestr(name, source)
        target = create_scratch_folder(spark, "code") / f"{package}-tasks.zip"
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
        _SHIPPED_APPLICATIONS.add(app_id)


def _sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
