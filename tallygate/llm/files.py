"""Manifest-based commits for binary files that tasks write to shared storage.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits the
rows of only one attempt to the manifest, and only files in the manifest are read. Output from
failed or speculative attempts is therefore never visible, and no renames are needed.
"""

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallygate.storage import SharedPath

_MANIFEST = "manifest"
_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class TaskDirectory:
    """A directory accessed from Spark tasks, on any file system that PyArrow supports."""

    uri: str

    def create(self, extension: str) -> tuple[str, pa.NativeFile]:
        """Create a uniquely named file and return its name and output stream."""
        name = (
            f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{extension}"
        )
        file_system, path = FileSystem.from_uri(self.uri)
        file_system.create_dir(path)
        return name, file_system.open_output_stream(
            f"{path}/{name}", None, buffer_size=2**20
        )

    def open(self, name: str) -> pa.NativeFile:
        return open_file(f"{self.uri.rstrip('/')}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, without decompressing it."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_stream(path, compression=None)


def write_manifest(files: DataFrame, folder: SharedPath) -> None:
    """Commit a set of files by writing each ``file`` name and ``file_bytes`` to the manifest.

    Fails if the folder already has a manifest.
    """
    files.write.parquet((folder / _MANIFEST).path)


def read_manifest(folder: SharedPath) -> DataFrame:
    """Read a committed manifest and repartition its entries across tasks."""
    if not (folder / _MANIFEST / "_SUCCESS").exists():
        raise FileNotFoundError(
            f"{folder.path} holds no completely written set of files"
        )
    return repartition_by_file_size(
        folder.spark.read.parquet((folder / _MANIFEST).path)
    )


def repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing based on total file size rather than the size of the listing."""
    n_files, n_bytes = files.selectExpr(
        "count(*)", "coalesce(sum(file_bytes), 0)"
    ).first()
    n_tasks = max(
        n_bytes // _BYTES_PER_TASK, files.sparkSession.sparkContext.defaultParallelism
    )
    return files.repartition(max(min(n_tasks, n_files), 1))
