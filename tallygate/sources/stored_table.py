"""A versioned Parquet table that can be overwritten without affecting concurrent readers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallygate.storage import SharedPath, VersionedFolder

_VERSION_MARKER_FILE = "_version.json"


@dataclass(frozen=True)
class VersionedTable:
    """A table that writes each version as a full snapshot. Use ``KeyedTable`` for upserts."""

    folder: SharedPath
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return any(self._versions.complete())

    def replace(self, rows: DataFrame) -> VersionedTable:
        """Overwrite the table with ``rows``."""
        if self.partition_by:
            # Unlike ``repartition``, rebalancing spreads a skewed partition value across many tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        version = self._versions.next()
        rows.write.partitionBy(*self.partition_by).parquet(version.path)
        (version / _VERSION_MARKER_FILE).write_text(
            json.dumps({"schema": rows.schema.jsonValue()})
        )
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self._versions.current()
        schema = StructType.fromJson(
            json.loads((version / _VERSION_MARKER_FILE).read_text())["schema"]
        )
        return (
            self.folder.spark.read.schema(schema)
            .parquet(version.path)
            .select(schema.names)
        )

    def superseded(self) -> list[SharedPath]:
        """List version directories that ``read`` no longer uses. Cleanup is up to the table owner."""
        versions = self._versions.all()
        return versions[: versions.index(self._versions.current())]

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.folder, _VERSION_MARKER_FILE)
