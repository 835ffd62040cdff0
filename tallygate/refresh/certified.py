"""Self-service queries on the certified datasets: the latest data that passed both gates."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators import kpis, measures
from tallygate.operators.kpis import (
    KPI_DATASET,
    REJECTED_VIEW,
    STAGED_VIEW,
    TARGETS_VIEW,
)
from tallygate.operators.security import filter_by_user_access
from tallygate.refresh.publication import (
    GRANTS_TABLE,
    KPI_EXTRACT,
    PROVENANCE_FILE,
    QUARANTINE_TABLE,
    Publication,
)
from tallygate.storage import SharedPath, VersionedFolder

# Broadcast a user's grants up to this row count; larger sets use a shuffle join.
_MAX_BROADCAST_GRANTS = 1_000_000
# Maps each analyst-facing view name to its published table.
_TABLES_BY_VIEW = {
    STAGED_VIEW: STAGED_VIEW,
    REJECTED_VIEW: QUARANTINE_TABLE,
    KPI_DATASET: KPI_DATASET,
    TARGETS_VIEW: TARGETS_VIEW,
}


@dataclass(frozen=True)
class CertifiedData:
    """A full refresh's publication with row-level security applied for one user.

    Access is based on the grants stored in the publication; no source table is read. The caller
    is responsible for authenticating the email.
    """

    publication: Publication
    email: str

    @classmethod
    def current(cls, output: SharedPath, email: str) -> CertifiedData:
        if publication := Publication.current(output):
            return cls(publication, email)
        raise FileNotFoundError(f"nothing has been published to {output.path}")

    @cached_property
    def datasets(self) -> dict[str, DataFrame]:
        """The user's staged, rejected, KPI and target rows, keyed by SQL view name."""
        read_table = self.publication.table
        grants = self.publication.table(GRANTS_TABLE)
        user_grants = grants.filter(F.col("user_email") == F.lit(self.email))
        # Without the hint, Spark would plan on the full grants table's size and shuffle the sales.
        if user_grants.count() <= _MAX_BROADCAST_GRANTS:
            user_grants = F.broadcast(user_grants)
        return {
            view: filter_by_user_access(read_table(name), user_grants, self.email)
            for view, name in _TABLES_BY_VIEW.items()
        }

    def expose_views(self) -> None:
        """Register the datasets as SQL views, replacing any other user's views in the session."""
        kpis.register_views(self.datasets)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the datasets."""
        return kpis.ask(query, self.datasets)

    def evaluate(
        self,
        by: Sequence[str] = (),
        wanted: Sequence[measures.Measure] = measures.MEASURES,
        filters: Mapping[str, Sequence] | None = None,
    ) -> DataFrame:
        """Evaluate approved measures for any grouping and filter."""
        staged = self.datasets[STAGED_VIEW]
        targets = self.datasets[TARGETS_VIEW]
        return measures.evaluate(staged, targets, by, wanted, filters)

    def export(self, df: DataFrame, folder: SharedPath) -> DataFrame:
        """Write a result and its provenance as the folder's next version, then read it back."""
        version_dir = VersionedFolder(folder, PROVENANCE_FILE).next()
        df.write.parquet(version_dir.path)
        extract_provenance = self.publication.provenance(KPI_EXTRACT)
        provenance = {
            "user_email": self.email,
            "publication": self.publication.folder.path,
            "datasets": list(_TABLES_BY_VIEW),
            **{
                key: extract_provenance[key]
                for key in ("owner", "refreshed_at", "reconciled")
            },
        }
        (version_dir / PROVENANCE_FILE).write_text(json.dumps(provenance, indent=2))
        return folder.spark.read.schema(df.schema).parquet(version_dir.path)
