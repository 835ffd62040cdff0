"""Stored sales, targets and grants, kept up to date by upserting changes.

Each stored row records the change that last wrote it, and only a newer change replaces it. Merges
are therefore idempotent: changes can be applied in any order, in any number of batches and more
than once, and an interrupted merge is safe to retry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.operators.deliveries import (
    ARRIVAL_ORDER,
    unusable_records,
    get_latest_records,
    with_received_month,
)
from tallygate.operators.joins import latest, lookup
from tallygate.operators.kpis import aggregate_targets
from tallygate.operators.security import grants
from tallygate.schema import CELL, DAY_KEY, GRANT_KEY, UNIT_KEY
from tallygate.session import limit_task_input_size
from tallygate.sources.keyed_table import KeyedTable
from tallygate.sources.stored_table import VersionedTable
from tallygate.storage import SharedPath, materialize

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


class SalesStore:
    """Staged sales, upserted by day key. A delivered record replaces all rows for its key."""

    def __init__(self, folder: SharedPath):
        self.table = KeyedTable(
            folder / "sales", DAY_KEY, "month", UNIT_KEY, repeated_keys=True
        )
        self.unusable = KeyedTable(
            folder / "unusable_records", ["record_id"], "received_month"
        )

    def load(self, staged: DataFrame) -> None:
        """Overwrite the sales table with the staged rows."""
        self.table.replace(
            staged.withColumns(
                {"status": F.lit(KEPT), **_null_version_columns(ARRIVAL_ORDER)}
            )
        )

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Quarantine invalid records, then upsert and return the latest record for each day key."""
        self.unusable.upsert(with_received_month(unusable_records(deliveries)))
        with limit_task_input_size(deliveries.sparkSession):
            latest_records = materialize(get_latest_records(deliveries))
        existing_rows = self.table.candidates(latest_records, DAY_KEY)
        changes = _filter_newer_changes(
            latest_records, existing_rows, DAY_KEY, ARRIVAL_ORDER
        )
        status = F.when(F.col("stored.status").isin(KEPT, UPDATED), UPDATED).otherwise(
            INSERTED
        )
        self.table.upsert(changes.withColumn("status", status).drop("stored"))
        return latest_records


class TargetStore:
    """Targets with exactly one row per cell, so joins cannot fan out and inflate revenue."""

    _ORDER = ("revised_at", "revision_id")

    def __init__(self, folder: SharedPath):
        self.table = KeyedTable(folder / "targets", CELL)

    def load(self, targets: DataFrame) -> None:
        """Overwrite the table with the maximum target for each cell."""
        cell_targets = aggregate_targets(targets).drop("target_rows")
        self.table.replace(cell_targets.withColumns(_null_version_columns(self._ORDER)))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert the latest target revision for each cell."""
        latest_revisions = latest(revisions.dropna(subset=CELL), CELL, self._ORDER)
        changes = _filter_newer_changes(
            latest_revisions, self.table.near(latest_revisions), CELL, self._ORDER
        )
        self.table.upsert(changes.drop("stored"))


class AccessStore:
    """Active grants and the latest change for each (user, region) pair.

    A revoked pair is deleted from the grants table. Its change is kept as a tombstone, so that an
    older, late-arriving grant cannot restore it.
    """

    _ORDER = ("changed_at", "change_id")

    def __init__(self, folder: SharedPath):
        self.table = VersionedTable(folder / "grants")
        self._decisions = KeyedTable(folder / "access_decisions", GRANT_KEY)

    def load(self, access: DataFrame) -> None:
        """Load the initial access mapping. Previously merged changes still apply to it."""
        self._store(grants(access).withColumn("change_id", F.lit(None).cast("bigint")))

    def merge(self, changes: DataFrame) -> None:
        """Add the granted pairs and delete the revoked ones."""
        latest_changes = latest(
            changes.dropna(subset=GRANT_KEY), GRANT_KEY, self._ORDER
        )
        if self._decisions.exists():
            existing_rows = self._decisions.near(latest_changes)
            latest_changes = _filter_newer_changes(
                latest_changes, existing_rows, GRANT_KEY, self._ORDER
            ).drop("stored")
        self._decisions.upsert(latest_changes)
        self._store(self.table.read())

    def _store(self, grants_df: DataFrame) -> None:
        if self._decisions.exists():
            decisions = self._decisions.read()
            granted = decisions.filter("is_granted").select(grants_df.columns)
            grants_df = lookup(
                grants_df, decisions.select(GRANT_KEY), GRANT_KEY, "left_anti"
            ).unionByName(granted)
        self.table.replace(grants_df)


def _null_version_columns(order_columns: Sequence[str]) -> dict[str, Column]:
    """Return null timestamp and ID columns for initial rows. Nulls sort before any change."""
    timestamp_column, id_column = order_columns
    return {
        timestamp_column: F.lit(None).cast("timestamp"),
        id_column: F.lit(None).cast("bigint"),
    }


def _filter_newer_changes(
    changes: DataFrame,
    existing_rows: DataFrame,
    keys: list[str],
    order_columns: Sequence[str],
) -> DataFrame:
    """Return changes newer than their key's existing row, with that row attached as ``stored``.

    Existing rows are deduplicated by key before the join to avoid skew.
    """
    latest_existing = latest(existing_rows, keys, order_columns).select(
        *keys, F.struct("*").alias("stored")
    )
    existing_version = F.struct(*[f"stored.{name}" for name in order_columns])
    return lookup(changes, latest_existing, keys).filter(
        F.struct(*order_columns) > existing_version
    )
