"""Path utilities and job scratch space on the cluster's shared storage."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallygate.session import is_local, overridden

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_FAST_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._location).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of the file's path, size and modification time to detect rewrites."""
        status = self._file_system.getFileStatus(self._location)
        return f"{self.path} {status.getLen()} {status.getModificationTime()}"

    def move_to(self, target: SharedPath) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._location.suffix(".draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._location):
            raise OSError(f"could not create {self.path}")

    def new_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a unique subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_dir._location)
        self._file_system.deleteOnExit(temp_dir._location)
        return temp_dir

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered version directories, each committed by writing a marker file.

    Overwrites add a new version and never delete data. Readers therefore see either the old or
    the new version, and a failed write leaves only an uncommitted directory that readers ignore.
    """

    folder: SharedPath
    marker: str

    def all(self) -> list[SharedPath]:
        """Return all versions, including uncommitted ones, oldest first."""
        return [self._version(number) for number in sorted(self._numbers())]

    def complete(self) -> Iterator[SharedPath]:
        """Iterate over committed versions, newest first."""
        return (
            version
            for version in reversed(self.all())
            if (version / self.marker).exists()
        )

    def current(self) -> SharedPath:
        """Return the latest committed version."""
        for version in self.complete():
            return version
        raise FileNotFoundError(f"nothing is stored at {self.folder.path}")

    def next(self) -> SharedPath:
        """Return the path for the next version. Not safe for concurrent writers."""
        return self._version(max(self._numbers(), default=0) + 1)

    def _numbers(self) -> list[int]:
        names = self.folder.child_names()
        return [
            int(name[1:])
            for name in names
            if name.startswith("v") and name[1:].isdecimal()
        ]

    def _version(self, number: int) -> SharedPath:
        return self.folder / f"v{number:06d}"


class Workspace:
    """A scratch directory on shared storage for one operator's intermediate tables.

    Materialized tables survive executor loss and, unlike checkpoints, support column pruning and
    have size statistics. When used as a context manager, the directory is deleted on exit;
    otherwise it is kept until the application exits.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = create_scratch_folder(spark, prefix)
        self._numbers = itertools.count()

    def store(self, rows: DataFrame, dictionary: bool = True) -> DataFrame:
        """Materialize ``rows`` as Parquet and clean up the resulting shuffle files.

        High-cardinality data is faster to write with ``dictionary`` encoding disabled.
        """
        spark = self._folder.spark
        table_dir = self._folder / f"table-{next(self._numbers)}"
        options = {**_FAST_COMPRESSION_OPTIONS, "parquet.enable.dictionary": dictionary}
        with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.options(**options).parquet(table_dir.path)
        return spark.read.schema(rows.schema).parquet(table_dir.path)

    def store_in_buckets(
        self, rows: DataFrame, bucket_col: str, num_buckets: int
    ) -> DataFrame:
        """Materialize ``rows`` so identically bucketed tables join on ``bucket_col`` without a shuffle.

        Spark reads bucketing metadata only from the catalog, so the table is registered until loaded.
        """
        spark = self._folder.spark
        table_dir = self._folder / f"table-{next(self._numbers)}"
        table_name = f"tallygate_{uuid.uuid4().hex}"
        # The catalog would resolve a relative path against the warehouse directory.
        qualified_path = table_dir._file_system.makeQualified(
            table_dir._location
        ).toString()
        writer = rows.write.format("parquet").options(
            **_FAST_COMPRESSION_OPTIONS, path=qualified_path
        )
        with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
            writer.bucketBy(num_buckets, bucket_col).saveAsTable(table_name)
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system = self._folder._file_system
        scratch_dir = self._folder._location
        file_system.delete(scratch_dir, True)
        file_system.cancelDeleteOnExit(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table on shared storage, kept until the application exits."""
    return Workspace(rows.sparkSession, "rows").store(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so they survive executor loss."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_folder(spark: SparkSession, prefix: str) -> SharedPath:
    """Create a scratch directory on shared storage that is deleted when the application exits."""
    return SharedPath(spark, _get_checkpoint_root(spark)).new_temporary_folder(prefix)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> SharedPath:
    """Return ``output_dir`` if provided, otherwise a new scratch directory."""
    return (
        SharedPath(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "output")
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode has a default."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = (
            SharedPath(spark, tempfile.gettempdir())
            .new_temporary_folder("tallygate")
            .path
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root
