"""Idempotent sinks that commit each micro-batch exactly once, even if retried after a crash."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.functions.dates import month_key
from tallygate.sources.keyed_table import KeyedTable
from tallygate.storage import SharedPath, VersionedFolder

_BATCH_FILE = "_batch.json"


class AppendSink:
    """An append-only table with one Parquet folder per micro-batch."""

    def __init__(self, folder: SharedPath):
        self._batches = VersionedFolder(folder, _BATCH_FILE)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        if any(self._batches.complete()) and self._last_batch()["batch_id"] >= batch_id:
            return
        folder = self._batches.next()
        batch_df.write.parquet(folder.path)
        commit_marker = {"batch_id": batch_id, "schema": batch_df.schema.jsonValue()}
        (folder / _BATCH_FILE).write_text(json.dumps(commit_marker))

    def read(self) -> DataFrame:
        schema = StructType.fromJson(self._last_batch()["schema"])
        paths = [folder.path for folder in self._batches.complete()]
        return self._batches.folder.spark.read.schema(schema).parquet(*paths)

    def _last_batch(self) -> dict:
        return json.loads((self._batches.current() / _BATCH_FILE).read_text())


class DailyTotalsSink:
    """Maintains running totals per ``day`` and ``group_column``, partitioned by month."""

    def __init__(self, folder: SharedPath, day: str, group_column: str):
        self._day = day
        self._table = KeyedTable(folder, [day, group_column], period="_month")

    def add(
        self, totals: DataFrame, batch_id: int, earliest: Collection[str] = ()
    ) -> None:
        """Merge in one batch's totals, using min for columns in ``earliest`` and sum otherwise."""
        totals = totals.withColumn("_month", month_key(self._day))
        if last_commit := self._table.note():
            if last_commit["batch_id"] >= batch_id:
                return
            keys = [*self._table.key, "_month"]
            agg_exprs = [
                (F.min if name in earliest else F.sum)(name).alias(name)
                for name in totals.drop(*keys).columns
            ]
            totals = (
                self._table.near(totals)
                .unionByName(totals)
                .groupBy(keys)
                .agg(*agg_exprs)
            )
        self._table.upsert(totals, {"batch_id": batch_id})

    def read(self) -> DataFrame:
        return self._table.read().drop("_month")
