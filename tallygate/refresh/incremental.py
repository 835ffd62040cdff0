"""Incrementally update a stored KPI table by recomputing only the cells that deliveries affect."""

import logging

from pyspark.sql import DataFrame

from tallygate.operators.kpis import (
    KPI_DATASET,
    attach_targets,
    cell_totals,
    compute_cell_kpis,
    monthly_kpis,
)
from tallygate.operators.reconciliation import reconcile
from tallygate.refresh.gates import ReconciliationResult
from tallygate.refresh.merges import SalesStore
from tallygate.schema import CELL
from tallygate.sources.keyed_table import KeyedTable
from tallygate.sources.stored_table import VersionedTable
from tallygate.storage import SharedPath

logger = logging.getLogger(__name__)


class KpiStore:
    """The KPI table and its underlying sales. Publication gates do not apply to this store."""

    def __init__(self, folder: SharedPath, targets: DataFrame):
        self.sales = SalesStore(folder)
        self.table = KeyedTable(folder / KPI_DATASET, CELL, "month")
        self.reconciliation = VersionedTable(folder / "reconciliation")
        self._targets = targets

    def load(self, staged: DataFrame) -> None:
        """Overwrite the sales with the staged rows and rebuild the KPI table."""
        self.sales.load(staged)
        self.table.replace(monthly_kpis(self.sales.table.read(), self._targets))

    def apply(self, deliveries: DataFrame) -> None:
        """Merge deliveries into the sales and recompute the affected cells.

        Cells are recomputed even if their records were already merged, so a run that was
        interrupted between the two steps can be completed by retrying it.
        """
        latest_records = self.sales.merge(deliveries)
        candidate_cells = cell_totals(self.sales.table.candidates(latest_records, CELL))
        affected_cells = candidate_cells.join(
            latest_records.select(CELL).distinct(), CELL, "left_semi"
        )
        self.table.upsert(
            compute_cell_kpis(attach_targets(affected_cells, self._targets))
        )

    def reconcile(self) -> ReconciliationResult:
        """Compare the stored KPI revenue with the stored sales, then save and log the result."""
        self.reconciliation.replace(
            reconcile(self.sales.table.read(), self.table.read())
        )
        result = ReconciliationResult(*self.reconciliation.read().first())
        logger.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
        return result
