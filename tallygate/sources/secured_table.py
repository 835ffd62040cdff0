"""A table of per-user rows, partitioned for fast lookups by user."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.storage import SharedPath, VersionedFolder

_BUCKET_COLUMN = "user_bucket"
_NUM_BUCKETS = 32
_SCHEMA_FILE = "_schema.json"


class SecuredTable:
    """A plain Parquet directory holding only current rows, readable by any tool at a fixed path.

    Rows are hashed by user into a fixed number of partitions and sorted by user within each file.
    New data is staged in a sibling directory, ``<name>_history``, where old data is also archived.
    Readers should be granted access to the table directory only.
    """

    def __init__(self, table_dir: SharedPath):
        self._folder = table_dir
        history_dir = SharedPath(
            table_dir.spark, f"{table_dir.path.rstrip('/')}_history"
        )
        self._history = VersionedFolder(history_dir, _SCHEMA_FILE)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table, revoking access to omitted rows. Requires a ``user_email`` column.

        A failed run leaves the old data, the new data or no table, but never a mix of versions.
        """
        if self._folder.exists() and not (self._folder / _SCHEMA_FILE).exists():
            raise FileExistsError(
                f"{self._folder.path} exists and is not a secured table"
            )
        rows = rows.withColumn(_BUCKET_COLUMN, _hash_bucket(F.col("user_email")))
        staging_dir = self._history.next()
        sorted_df = rows.hint("rebalance", _BUCKET_COLUMN).sortWithinPartitions(
            _BUCKET_COLUMN, "user_email"
        )
        sorted_df.write.partitionBy(_BUCKET_COLUMN).parquet(staging_dir.path)
        (staging_dir / _SCHEMA_FILE).write_text(rows.schema.json())
        if self._folder.exists():
            self._folder.move_to(self._history.next())
        staging_dir.move_to(self._folder)

    def read_all(self) -> DataFrame:
        """Read the rows for all users."""
        return self._read().drop(_BUCKET_COLUMN)

    def read_as(self, email: str) -> DataFrame:
        """Read one user's rows, scanning only that user's partition."""
        user_email = F.lit(email)
        matches_user = (F.col(_BUCKET_COLUMN) == _hash_bucket(user_email)) & (
            F.col("user_email") == user_email
        )
        return self._read().filter(matches_user).drop(_BUCKET_COLUMN)

    def superseded(self) -> list[SharedPath]:
        """List archived version directories. Cleanup is up to the table owner."""
        return self._history.all()

    def _read(self) -> DataFrame:
        schema = StructType.fromJson(
            json.loads((self._folder / _SCHEMA_FILE).read_text())
        )
        return self._folder.spark.read.schema(schema).parquet(self._folder.path)


def _hash_bucket(email: Column) -> Column:
    return F.pmod(F.hash(email), F.lit(_NUM_BUCKETS))
