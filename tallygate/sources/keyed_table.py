"""A Parquet table whose upsert cost scales with the change size rather than the table size."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.observation import run_with_observation
from tallygate.operators.joins import (
    lookup,
    filter_possible_matches,
    skewed_lookup,
    with_possible_match,
)
from tallygate.session import limit_task_input_size
from tallygate.storage import SharedPath, VersionedFolder, Workspace

PART_BYTES = 256 * 2**20
# Partitions are fully shuffled if their total size or average file size is below these thresholds.
SMALL_BYTES = 2**20
SMALL_FILE_BYTES = 16 * 2**10
_MARKER = "_parts.json"
_PART = "_part"


@dataclass(frozen=True)
class KeyedTable:
    """A copy-on-write table partitioned by a ``period`` column and a hash bucket.

    An upsert rewrites only the affected partitions, then commits a manifest that maps each
    partition to its version. Reads are therefore plain scans. The number of buckets at
    least doubles whenever the partitions outgrow ``PART_BYTES``.

    Rows that cannot match an upserted key are copied to new files without a shuffle. Only small
    or fragmented partitions are fully shuffled, which compacts their files.

    The key must determine the period and the ``bucket_by`` columns, which default to the key.
    Set ``repeated_keys`` for skewed data, where one key may have a very large number of stored rows.
    """

    folder: SharedPath
    key: Sequence[str]
    period: str | None = None
    bucket_by: Sequence[str] = ()
    repeated_keys: bool = False

    def exists(self) -> bool:
        return any(self._versions.complete())

    def replace(self, rows: DataFrame, note: Mapping | None = None) -> KeyedTable:
        """Overwrite the table with ``rows``."""
        self._write(self._parted(rows, 1), buckets=1, untouched={}, note=note)
        return self._split_large_parts()

    def upsert(self, rows: DataFrame, note: Mapping | None = None) -> KeyedTable:
        """Insert ``rows``, replacing all existing rows with the same keys. Matching is null-safe."""
        if not self.exists():
            return self.replace(rows, note)
        manifest = self._marker()
        partitions_metric = F.collect_set(self._part(manifest["buckets"])).alias(
            "parts"
        )
        with limit_task_input_size(self.folder.spark), Workspace(
            self.folder.spark, "upsert"
        ) as workspace:
            changes_df, metrics = run_with_observation(
                rows, [partitions_metric], workspace.store
            )
            affected_parts = set(metrics["parts"])
            untouched = {
                part: entry
                for part, entry in manifest["parts"].items()
                if part not in affected_parts
            }
            self._write(
                self._merged(manifest, affected_parts, changes_df),
                manifest["buckets"],
                untouched,
                note,
            )
        return self._split_large_parts()

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self._marker()
        return self._read(manifest, manifest["parts"])

    def near(self, wanted: DataFrame) -> DataFrame:
        """Read the partitions that the rows in ``wanted`` map to, pruning all others."""
        manifest = self._marker()
        return self._read(manifest, self._parts_of(wanted, manifest))

    def candidates(self, wanted: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Read like ``near``, filtering out most ``join_keys`` groups with no match in ``wanted``.

        The join keys must determine the partition. Each group is returned in full or not at all.
        """
        manifest = self._marker()
        parts = self._parts_of(wanted, manifest)
        existing_df = self._read(manifest, parts)
        if _total_partition_bytes(manifest, parts) < SMALL_BYTES:
            return existing_df
        return filter_possible_matches(
            existing_df, self._within_stored(wanted, manifest, parts), join_keys
        )

    def note(self) -> Mapping | None:
        """Return the last write's custom metadata, which is committed atomically with its rows."""
        return self._marker()["note"] if self.exists() else None

    def superseded(self) -> list[SharedPath]:
        """List version directories that ``read`` no longer uses. Cleanup is up to the table owner."""
        versions = self._versions.all()
        referenced = {name for name, _ in self._marker()["parts"].values()}
        older_versions = versions[: versions.index(self._versions.current())]
        return [version for version in older_versions if version.name not in referenced]

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.folder, _MARKER)

    @property
    def _order(self) -> Column:
        """Sort key that clusters similar rows for better compression."""
        return F.hash(*(self.bucket_by or self.key))

    def _marker(self) -> dict:
        return json.loads((self._versions.current() / _MARKER).read_text())

    def _part(self, buckets: int) -> Column:
        period = F.col(self.period).cast("string") if self.period else F.lit(None)
        sanitized_period = F.regexp_replace(
            F.coalesce(period, F.lit("none")), r"[^\w-]", "-"
        )
        bucket = F.pmod(F.xxhash64(*(self.bucket_by or self.key)), F.lit(buckets))
        return F.concat_ws("_", sanitized_period, bucket)

    def _parted(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn(_PART, self._part(buckets))

    def _gathered(self, rows: DataFrame, buckets: int) -> DataFrame:
        sorted_df = rows.sortWithinPartitions(self._order)
        return self._parted(sorted_df, buckets).hint("rebalance", _PART)

    def _parts_of(self, rows: DataFrame, manifest: dict) -> set[str]:
        return {
            part
            for (part,) in rows.select(self._part(manifest["buckets"]))
            .distinct()
            .collect()
        }

    def _within_stored(
        self, rows: DataFrame, manifest: dict, parts: set[str]
    ) -> DataFrame:
        """Filter out rows in new partitions, since they cannot match any existing row."""
        return rows.filter(
            self._part(manifest["buckets"]).isin(sorted(parts & set(manifest["parts"])))
        )

    def _merged(
        self, manifest: dict, affected_parts: set[str], changes_df: DataFrame
    ) -> DataFrame:
        existing_df = self._read(manifest, affected_parts)
        buckets = manifest["buckets"]
        keys_df = self._within_stored(changes_df, manifest, affected_parts).select(
            *self.key
        )
        join = skewed_lookup if self.repeated_keys else lookup

        def apply_changes(rows: DataFrame) -> DataFrame:
            return self._gathered(
                join(rows, keys_df, self.key, "anti").unionByName(changes_df), buckets
            )

        compaction_threshold = max(
            SMALL_BYTES, SMALL_FILE_BYTES * len(existing_df.inputFiles())
        )
        if _total_partition_bytes(manifest, affected_parts) < compaction_threshold:
            return apply_changes(existing_df)
        flagged_df = with_possible_match(existing_df, keys_df, self.key, "_at_risk")
        unmatched_df = flagged_df.filter("NOT _at_risk").drop("_at_risk")
        candidates_df = flagged_df.filter("_at_risk").drop("_at_risk")
        return self._parted(unmatched_df, buckets).unionByName(
            apply_changes(candidates_df)
        )

    def _read(self, manifest: dict, wanted: Collection[str]) -> DataFrame:
        paths = [
            (self.folder / version / f"{_PART}={part}").path
            for part, (version, _) in manifest["parts"].items()
            if part in wanted
        ]
        return self.folder.spark.read.schema(
            StructType.fromJson(manifest["schema"])
        ).parquet(*paths)

    def _write(
        self, rows: DataFrame, buckets: int, untouched: dict, note: Mapping | None
    ) -> None:
        """Write the next version without a shuffle. ``rows`` must include the partition column."""
        version = self._versions.next()
        schema = rows.drop(_PART).schema
        with limit_task_input_size(self.folder.spark):
            sorted_df = rows.sortWithinPartitions(_PART, self._order)
            sorted_df.write.partitionBy(_PART).parquet(version.path, compression="zstd")
        written_parts = [
            name.partition("=")[2] for name in version.child_names() if "=" in name
        ]
        mean_bytes = version.size() // max(len(written_parts), 1)
        parts = untouched | dict.fromkeys(written_parts, (version.name, mean_bytes))
        manifest = {"schema": schema.jsonValue(), "buckets": buckets, "parts": parts}
        (version / _MARKER).write_text(json.dumps({**manifest, "note": note}))

    def _split_large_parts(self) -> KeyedTable:
        manifest = self._marker()
        periods = {part.rpartition("_")[0] for part in manifest["parts"]}
        bytes_per_period = sum(size for _, size in manifest["parts"].values()) / max(
            len(periods), 1
        )
        if bytes_per_period > manifest["buckets"] * PART_BYTES:
            buckets = math.ceil(2 * bytes_per_period / PART_BYTES)
            self._write(
                self._gathered(self.read(), buckets), buckets, {}, manifest["note"]
            )
        return self


def _total_partition_bytes(manifest: dict, parts: Collection[str]) -> int:
    return sum(size for part, (_, size) in manifest["parts"].items() if part in parts)
