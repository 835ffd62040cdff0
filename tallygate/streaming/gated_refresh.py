"""Incremental refresh per micro-batch of deliveries, using the full refresh's two gates."""

import hashlib
import time
from decimal import Decimal
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallygate.concurrency import run_concurrently
from tallygate.operators.joins import lookup, filter_possible_matches
from tallygate.operators.kpis import compute_cell_kpis
from tallygate.operators.quality import distinct_rows
from tallygate.operators.security import grants
from tallygate.operators.staging import quarantine, standardize, with_month
from tallygate.refresh.full import write_outputs
from tallygate.refresh.gates import DEFAULT_GATES, GateResults, PublicationGates
from tallygate.refresh.publication import GRANTS_TABLE, QUARANTINE_TABLE, Publication
from tallygate.refresh.scheduled import RefreshStatus, attempt_refresh
from tallygate.schema import CELL, SALES_COLUMNS, UNIT_KEY
from tallygate.session import limit_task_input_size
from tallygate.sources.feeds import ACCESS
from tallygate.sources.keyed_table import KeyedTable
from tallygate.sources.records import from_records
from tallygate.sources.stored_table import VersionedTable
from tallygate.sources.tables import SCHEMAS
from tallygate.storage import SharedPath, Workspace, checkpoint
from tallygate.streaming.live_table import LiveTable, foreach_update_batch
from tallygate.streaming.sinks import AppendSink

_ATTEMPT_SCHEMA = """
    batch_id bigint, outcome string, cause string, raw_rows bigint, staged_rows bigint,
    current_publication string, published_kpi_rows bigint, published_revenue decimal(28,2)
"""
_RECORD_IDS = ["record_id", "delivery_id"]


class GatedRefresh(LiveTable):
    """Publishes the base feed, then republishes it with all deliveries whenever both gates pass.

    The feed is stored once, partitioned by month and bucketed by unit. Each micro-batch reads only
    the affected buckets, re-profiles its cells and applies the delta to the gates' running totals.
    After a bad delivery, the last successful publication stays current until that delivery is
    withdrawn. The sales and target files are reloaded at stream start if either has changed.
    Without an access mapping, publications contain no grants.
    """

    def __init__(
        self,
        folder: SharedPath,
        sales: DataFrame,
        targets: DataFrame,
        access: DataFrame | None = None,
        gates: PublicationGates = DEFAULT_GATES,
    ):
        super().__init__(folder)
        self._sales = sales
        self._targets = targets
        self._gates = gates
        self._access = (
            from_records(folder.spark, [], ACCESS.schema) if access is None else access
        )
        self._output = folder / "publications"
        self._base = KeyedTable(folder / "base", CELL, "month", UNIT_KEY)
        self._records = KeyedTable(folder / "records", ["record_id"], "month", UNIT_KEY)
        self._cells = KeyedTable(folder / "cells", CELL, "month", UNIT_KEY)
        self._rejected_base = VersionedTable(folder / "rejected_base")
        self._rejected_records = AppendSink(folder / "rejected_records")
        self._withdrawn = KeyedTable(folder / "withdrawn", ["delivery_id"])
        self._attempts = AppendSink(folder / "attempts")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        fingerprint = self._basis()
        if (self._cells.note() or {}).get("basis") != fingerprint:
            self._load(fingerprint)
        return {"refresh": foreach_update_batch(stream, self._receive)}

    def read(self) -> DataFrame:
        """Return one row per micro-batch with its outcome and the publication current after it."""
        return self._attempts.read()

    def publication(self) -> Publication | None:
        """Return the latest publication that passed both gates."""
        return Publication.current(self._output)

    def withdraw(self, deliveries: DataFrame) -> RefreshStatus:
        """Exclude the given ``delivery_id`` values from the feed and attempt a refresh.

        Call this only while the stream is stopped. An interrupted withdrawal must be rerun.
        """
        started = time.monotonic()
        ids = checkpoint(deliveries.select("delivery_id").distinct())
        self._withdrawn.upsert(ids)
        self._profile_again(
            lookup(self._records.read(), ids, ["delivery_id"], "left_semi")
        )
        return attempt_refresh(partial(self._publish, started))

    def _basis(self) -> str:
        """Return a fingerprint of all inputs to the stored cells, excluding deliveries."""
        files = sorted([*self._sales.inputFiles(), *self._targets.inputFiles()])
        file_stamps = [
            SharedPath(self.folder.spark, unquote(file)).stamp() for file in files
        ]
        return hashlib.sha256(repr([self._gates, *file_stamps]).encode()).hexdigest()

    def _load(self, basis: str) -> None:
        """Load and validate the base feed. Cells are written last to mark the load as complete."""
        spark = self.folder.spark
        started = time.monotonic()
        if not self._records.exists():
            self._store_records(
                from_records(spark, [], SCHEMAS["sales_deliveries"]), batch_id=-1
            )
        with limit_task_input_size(spark), Workspace(spark, "cells") as workspace:
            writes = [
                lambda: self._base.replace(_key_by_cell(self._sales)),
                lambda: self._rejected_base.replace(
                    quarantine(self._sales, self._gates.rules)
                ),
            ]
            run_concurrently(spark, writes)
            feed = self._feed(self._base.read(), self._records.read())
            cells = workspace.store(
                self._gates.profile(distinct_rows(feed), self._targets)
            )
            totals = self._totals(cells)
            attempt_refresh(partial(self._publish_cells, cells, totals, started))
            self._cells.replace(
                cells, {"basis": basis, "totals": _serialize_totals(totals)}
            )

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        self._store_records(batch_df.distinct(), batch_id)
        self._profile_again(_key_by_cell(batch_df))
        status = attempt_refresh(partial(self._publish, started))
        attempt = {
            "batch_id": batch_id,
            "outcome": status.outcome,
            "cause": status.cause,
            "raw_rows": status.findings.raw_rows,
            "staged_rows": status.findings.staged_rows,
        }
        if publication := self.publication():
            log_record = publication.log_record()
            attempt["current_publication"] = publication.folder.name
            attempt["published_kpi_rows"] = log_record["kpi_rows"]
            attempt["published_revenue"] = log_record["reconciliation"][
                "published_revenue"
            ]
        self._attempts.add(
            from_records(self.folder.spark, [attempt], _ATTEMPT_SCHEMA), batch_id
        )

    def _store_records(self, records: DataFrame, batch_id: int) -> None:
        self._rejected_records.add(quarantine(records, self._gates.rules), batch_id)
        self._records.upsert(_key_by_cell(records, *_RECORD_IDS))

    def _profile_again(self, changed_records: DataFrame) -> None:
        """Recompute the affected cells and upsert them atomically with the updated totals."""
        spark = self.folder.spark
        metadata = self._cells.note()
        with limit_task_input_size(spark), Workspace(spark, "cells") as workspace:
            affected_keys = workspace.store(changed_records.select(CELL).distinct())
            tables = self._base, self._records, self._cells
            reads = [partial(table.candidates, affected_keys, CELL) for table in tables]
            base, records, old_cells = run_concurrently(spark, reads)
            months = affected_keys.agg(F.collect_set("month")).first()[0]
            month_targets = self._targets.filter(F.col("month").isin(months))
            targets = filter_possible_matches(month_targets, affected_keys, CELL)
            profile = self._gates.profile(
                distinct_rows(self._feed(base, records)), targets
            )
            # The left join gives a cell emptied by a withdrawal a null row to replace its old one.
            new_cells = workspace.store(lookup(affected_keys, profile, CELL))
            cell_dfs = new_cells, lookup(old_cells, affected_keys, CELL, "left_semi")
            added, removed = run_concurrently(
                spark, [partial(self._totals, df) for df in cell_dfs]
            )
            totals = {
                name: Decimal(total) + added[name] - removed[name]
                for name, total in metadata["totals"].items()
            }
            self._cells.upsert(
                new_cells, {**metadata, "totals": _serialize_totals(totals)}
            )

    def _feed(self, base: DataFrame, records: DataFrame) -> DataFrame:
        return base.select("raw.*").union(self._in_force(records).select("raw.*"))

    def _totals(self, cells: DataFrame) -> dict[str, Decimal]:
        totals = cells.agg(*self._gates.totals()).first().asDict()
        return {name: Decimal(total or 0) for name, total in totals.items()}

    def _publish(self, started: float) -> GateResults:
        totals = {
            name: Decimal(total) for name, total in self._cells.note()["totals"].items()
        }
        return self._publish_cells(self._cells.read(), totals, started)

    def _publish_cells(
        self, cells: DataFrame, totals: dict, started: float
    ) -> GateResults:
        gate_results = self._gates.judge(totals)
        rejected_base = self._rejected_base.read()
        rejected_records = self._in_force(self._rejected_records.read().distinct())
        auxiliary_tables = {
            QUARANTINE_TABLE: lambda: rejected_base.union(
                rejected_records.select(rejected_base.columns)
            ),
            GRANTS_TABLE: lambda: grants(self._access),
        }
        kpis = compute_cell_kpis(cells.filter("staged_rows > 0"))
        return write_outputs(kpis, gate_results, auxiliary_tables, self._output).commit(
            started
        )

    def _in_force(self, records: DataFrame) -> DataFrame:
        if not self._withdrawn.exists():
            return records
        return lookup(records, self._withdrawn.read(), ["delivery_id"], "left_anti")


def _key_by_cell(rows: DataFrame, *keep: str) -> DataFrame:
    """Key sales rows by standardized cell, preserving the original values in a ``raw`` struct."""
    with_raw = rows.withColumn("raw", F.struct(*SALES_COLUMNS))
    return with_month(standardize(with_raw)).select(*CELL, *keep, "raw")


def _serialize_totals(totals: dict[str, Decimal]) -> dict[str, str]:
    return {name: str(total) for name, total in totals.items()}
